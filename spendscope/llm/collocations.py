"""Collocation extraction: rank each language's phrases by cohesion.

A phrase's score is the minimum over all its two-way splits. Each split scores P(phrase | left part)
times P(phrase | right part) (da Silva and Lopes, 1999). Both parts are at least as frequent as the
phrase, so the frequent-phrase table contains every count needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    split,
    struct,
    when,
    zeroifnull,
)

from spendscope.llm.phrase_counts import find_frequent_phrases, store_blocks
from spendscope.llm.tables import SideTable, top_n_per_group, write_aside

UNKNOWN_LANGUAGE = "und"
# A phrase is common if it accounts for at least 1/N of all occurrences, so at most N are common.
MAX_COMMON_PHRASES = 200_000


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Return the top phrases per ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ASCII letters are lowercased, and phrases never span punctuation or line breaks. Candidates have
    2 to ``max_words`` words and a count ``a`` of at least ``min_count``. ``l`` and ``r`` are the
    counts of the two parts at the split with the lowest `cohesion_score` (the first on ties), and
    ``n`` is the language's total word count. A candidate is dropped if a longer one containing it
    has at least ``nested_percent`` percent of its count. The rest are ranked by score, then count,
    then the byte order of the phrase.

    Texts are not truncated, and duplicate rows are each counted. Null or empty texts contribute
    nothing, and a null or missing ``lang`` defaults to `UNKNOWN_LANGUAGE`. Other columns are
    ignored, and empty input returns an empty result.
    """
    if max_words < 2:
        raise ValueError("a collocation has at least two words")
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    blocks = store_blocks(docs, make_valid_utf8(coalesce(lang, lit(UNKNOWN_LANGUAGE))))
    phrase_counts = find_frequent_phrases(blocks, max_words, min_count)
    candidates = phrase_counts.filter(col("phrase").contains(" ")).select(
        "lang", "phrase", col("count").alias("a"), split("phrase", " ").alias("words")
    )
    min_score_split = F.min(
        when(col("k").isNotNull(), struct("score", "k", "a", "l", "r"))
    )
    scored = (
        _score_splits(candidates, phrase_counts)
        .unionByName(
            _explode_subphrases(candidates, max_words), allowMissingColumns=True
        )
        .groupBy("lang", "phrase")
        .agg(min_score_split.alias("cut"), zeroifnull(F.max("around")).alias("around"))
        .filter(100 * col("around") < greatest(nested_percent * col("cut.a"), lit(1)))
        .select("lang", "phrase", "cut.*")
    )
    word_totals = SideTable.of(blocks.groupBy("lang").agg(F.sum("n_words").alias("n")))
    top_phrases = top_n_per_group(
        scored, "lang", [desc("score"), desc("a"), "phrase"], top
    )
    ranked = word_totals.join(
        write_aside(top_phrases, "collocations"), ["lang"], "inner"
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def cohesion_score(
    phrase_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Return floor(10^6 * phrase_count^2 / (left_count * right_count)), exact for counts < 10^16."""
    phrase_count, left_count, right_count = (
        c.cast("decimal(19, 0)") for c in (phrase_count, left_count, right_count)
    )
    return call_function(
        "div", phrase_count * phrase_count * 1_000_000, left_count * right_count
    )


def _score_splits(candidates: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    """Split each candidate after every word position ``k`` and add ``l``, ``r`` and ``score``.

    Only common parts can appear in many candidates. They are resolved first against a small lookup
    table, so the join with the full table, which grows with the corpus and is never broadcast, has
    no skewed keys.
    """
    common_threshold = (
        phrase_counts.agg(F.sum("count")).first()[0] or 0
    ) / MAX_COMMON_PHRASES
    common_phrases = SideTable.of(
        phrase_counts.filter(col("count") >= common_threshold)
    )

    def with_part_count(
        splits: DataFrame, count_col: str, n_words_expr: str
    ) -> DataFrame:
        join_keys = ["lang", "part"]
        parts = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words_expr})")
        )
        joined = common_phrases.narrowed(
            lambda df: df.toDF(*join_keys, count_col)
        ).join(parts, join_keys)
        unmatched = joined.filter(isnull(count_col)).drop(count_col)
        rare_matches = unmatched.join(
            phrase_counts.toDF(*join_keys, count_col).hint("merge"), join_keys
        )
        return joined.dropna(subset=count_col).unionByName(rare_matches).drop("part")

    splits = candidates.selectExpr(
        "lang",
        "phrase",
        "a",
        "size(words) AS size",
        "explode(sequence(1, size(words) - 1)) AS k",
    )
    # Each lookup scans its input twice, so materialize the first to avoid recomputing it.
    counted_splits = with_part_count(
        write_aside(with_part_count(splits, "l", "k"), "cuts"), "r", "k - size"
    )
    return counted_splits.withColumn("score", cohesion_score(*map(col, "alr")))


def _explode_subphrases(candidates: DataFrame, max_words: int) -> DataFrame:
    """Emit each candidate's shorter multi-word subphrases, with its own count as ``around``."""
    words, size = col("words"), F.size("words")
    subphrases = [
        when(
            (length < size) & (offset + length <= size),
            F.slice(words, offset + 1, length),
        )
        for length in range(2, max_words)
        for offset in range(max_words - length + 1)
    ]
    exploded = explode(array(*subphrases).cast("array<array<string>>")).alias("part")
    return (
        candidates.select("lang", "a", exploded)
        .dropna()
        .select(
            "lang", array_join("part", " ").alias("phrase"), col("a").alias("around")
        )
    )
