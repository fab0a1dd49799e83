"""Score document quality with weak supervision, using only built-in functions.

No single rule rejects a document. Each rule is a labeling function that votes or abstains.
`LabelModel` estimates the rules' reliability from their agreement, and each document is scored by
its probability of being good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from spendscope.llm.columns import null_to_empty
from spendscope.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from spendscope.llm.tables import write_aside

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that applies thresholds to a text metric.

    ``flaw`` is a SQL expression over `text_statistics`, where higher values mean worse text. The
    rule abstains if the value is null or between the two thresholds.
    """

    name: str
    flaw: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        metric = expr(self.flaw)
        bad_vote = when(metric >= self.bad_from, BAD)
        return bad_vote.when(metric <= self.good_up_to, GOOD).otherwise(ABSTAIN)


# Web text heuristics based on Rae et al. (2021) and Raffel et al. (2020), without word lists.
QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.05, 0.2),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.1, 0.25),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", 0.1, 0.2
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars - n_non_letters)", 0.2, 0.5
    ),
    QualityRule(
        "punctuation_runs", "try_divide(n_punctuation_runs, n_words)", 0.05, 0.2
    ),
    QualityRule("word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 3, 3.5),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.2, 0.45),
    QualityRule(
        "repeated_lines", "if(n_lines > 3, n_dup_lines / n_lines, null)", 0.15, 0.45
    ),
    QualityRule(
        "few_distinct_words",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.15,
        0.25,
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> tuple[DataFrame, LabelModel]:
    """Score each document and return the scored rows together with the fitted label model.

    Each row has the `text_statistics` columns, plus:

    - ``base_failed``: the text has fewer than ``min_words`` words (including null or empty text), or
      more than ``max_repeat_percent`` percent of its words are in repeated trigrams.
    - ``kept``: the text is not ``base_failed`` and its ``quality`` is at least ``min_quality``.
    - ``quality``: the probability that the text is good.
    - ``objections``: the names of the rules that voted `BAD`.

    Duplicate rows each contribute to the fit and get the same result. Other columns are ignored, and
    empty input produces an empty result.
    """
    statistics = write_aside(text_statistics(docs), "text-statistics")
    votes = [rule.vote() for rule in rules]
    model = LabelModel.fit(statistics, votes)
    quality = model.posterior(votes)
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    failed_rules = (when(vote == BAD, rule.name) for rule, vote in zip(rules, votes))
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= min_quality),
        "quality": quality,
        "objections": concat_ws(",", *failed_rules),
    }
    return statistics.withColumns(result_columns), model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and counts over its full text, all 0 for null or empty text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once. These are
    found by sorting each text's trigrams, which takes O(n log n) and needs no shuffle.
    """
    text = null_to_empty("text")
    flat_text = F.col("flat")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        "doc_id",
        trim(regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*", " ")).alias("flat"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias(
            "lines"
        ),
    ).withColumn("words", array_remove(split(flat_text, " "), ""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(flat_text, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(replace(flat_text, lit(" "))),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_non_letters": count_matches(r"[^\p{L}\p{M} ]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), flat_text), lit(r" [^\p{L} ]++(?![^ ])")
        ),
        "n_punctuation_runs": count_matches(r"[!?#*$%&|<>~^]{2,}"),
    }
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(words))
    return with_trigrams.select(
        "doc_id", *(col.cast("long").alias(name) for name, col in counts.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    shifted = (F.slice(words, 1 + n, n_trigrams).alias(f"word_{n}") for n in range(3))
    trigrams = arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("place"))
    return when(n_trigrams >= 2, sort_array(trigrams))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(n: Column) -> Column:
        matches = [
            trigrams[n][f"word_{k}"] == trigrams[n - 1][f"word_{k}"] for k in range(3)
        ]
        return matches[2] & matches[1] & matches[0]

    dup_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    pairs = transform(
        dup_indices, lambda n: array(trigrams[n - 1]["place"], trigrams[n]["place"])
    )
    word_positions = transform(
        array_distinct(flatten(pairs)), lambda n: array(n, n + 1, n + 2)
    )
    return when(trigrams.isNull(), 0).otherwise(
        size(array_distinct(flatten(word_positions)))
    )
