"""Remove exact and near-duplicate lines across a corpus.

Identical lines are aggregated map-side before the shuffle, so even a line that appears in a third
of all documents collapses to one row. Distinct lines are assigned to MinHash buckets, candidates
are verified by exact Jaccard index, and union-find groups them into connected components. Only
built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    from_json,
    ifnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from spendscope.llm.columns import null_to_empty
from spendscope.llm.line_components import find_line_components
from spendscope.llm.minhash import JaccardSimilarity
from spendscope.llm.tables import SideTable, write_aside, materialize_hashes
from spendscope.llm.union_find import replace_with_roots

NEARLY_EQUAL = JaccardSimilarity()

_ROW = ["rank", "text_hash"]
_PLACE = [*_ROW, "place"]
_LAST_RANK = 2**63 - 1
_ENTRIES_PER_SHARD = 2**14
# Sample one line in this many. A bucket big enough to fill a shard is almost surely sampled twice.
_LINES_PER_PROBE = 2**9


def drop_duplicate_lines(
    docs: DataFrame, similarity: JaccardSimilarity = NEARLY_EQUAL
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row.

    Lines are split on line feeds, compared without truncation and identified by a 64-bit hash. One
    line is kept per component of similar lines: the first occurrence in the document with the
    smallest id. Null ids sort last, and ties are broken by text hash. Rows with the same id and
    text get the same result. Blank lines are always kept, null text stays null, and a document
    whose lines are all removed becomes empty. Other columns are ignored, and empty input produces
    an empty result.
    """
    occurrences = _explode_lines(docs)
    distinct_lines = occurrences.groupBy("line_id").agg(
        first("line").alias("line"), count("*").alias("n")
    )
    band_cols = {
        f"bucket_{band}": col("buckets")[band] for band in range(similarity.n_bands)
    }
    bucketed = (
        similarity.with_buckets(distinct_lines).withColumns(band_cols).drop("buckets")
    )
    lines = materialize_hashes(bucketed, "line-buckets")
    members = _find_bucket_collisions(lines, list(band_cols))
    candidates, texts = _fetch_candidates(occurrences, lines, members)
    return _apply_removals(
        docs,
        _build_removal_table(
            candidates, find_line_components(members, texts, similarity)
        ),
    )


def _with_row_keys(docs: DataFrame) -> DataFrame:
    rank = coalesce(col("doc_id").cast("long"), lit(_LAST_RANK))
    return docs.select(
        "doc_id", "text", rank.alias("rank"), xxhash64("text").alias("text_hash")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        _with_row_keys(docs)
        .select(*_ROW, posexplode(split("text", "\n")).alias("place", "line"))
        .filter((F.ascii("line") > ord(" ")) | col("line").rlike(r"\S"))
        .withColumn("line_id", xxhash64("line"))
    )


def _find_bucket_collisions(lines: DataFrame, band_cols: list[str]) -> DataFrame:
    """Return the members of buckets with more than one line. Most buckets have only one.

    Hot buckets are detected from a sample and counted with a group-by, which benefits from map-side
    aggregation. All other buckets are counted by sorting. Counts are exact in both cases.
    """
    entries = lines.select("line_id", explode(array(*band_cols)).alias("bucket"))
    sample = entries.filter(col("line_id") % _LINES_PER_PROBE == 0)
    hot_buckets = SideTable.of(
        sample.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    hot_entries, cold_entries = (
        hot_buckets.join_few(entries, ["bucket"], how)
        for how in ("left_semi", "left_anti")
    )
    n_shards = 1 + lines.count() * len(band_cols) // _ENTRIES_PER_SHARD
    collisions = SideTable.of(
        hot_entries.groupBy("bucket")
        .count()
        .union(_count_duplicate_buckets(cold_entries, n_shards))
    )
    return SideTable.of(collisions.join_few(entries, ["bucket"], "inner")).table


def _count_duplicate_buckets(entries: DataFrame, n_shards: int) -> DataFrame:
    """Count each repeated bucket. Each task shuffles one row per shard instead of one per entry."""
    return (
        entries.groupBy(pmod("bucket", lit(n_shards)))
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
        .selectExpr("buckets", "posexplode(buckets) AS (at, bucket)")
        .filter("bucket = get(buckets, at - 1)")
        .groupBy("bucket")
        .agg((count("*") + 1).alias("count"))
    )


def _fetch_candidates(
    occurrences: DataFrame, lines: DataFrame, members: DataFrame
) -> tuple[DataFrame, SideTable]:
    """Fetch all possible duplicates' positions and the MinHash candidates' texts in one scan."""
    candidates = members.select("line_id", lit(True).alias("is_candidate"))
    exact_duplicates = lines.filter("n > 1").select("line_id", lit(False))
    lookup_ids = (
        candidates.union(exact_duplicates)
        .groupBy("line_id")
        .agg(bool_or("is_candidate"))
    )
    matched = SideTable.of(lookup_ids.toDF(*candidates.columns)).join_few(
        occurrences, ["line_id"], "inner", spread_by=_PLACE
    )
    candidate_text = when(col("is_candidate"), col("line")).alias("line")
    materialized = write_aside(
        matched.select("line_id", *_PLACE, candidate_text), "suspect-lines"
    )
    texts = materialized.select("line_id", "line").dropna().dropDuplicates(["line_id"])
    return materialized.drop("line"), SideTable.of(texts)


def _build_removal_table(candidates: DataFrame, roots: SideTable) -> SideTable:
    """Return the line positions to remove per document as JSON, keeping each component's first."""
    with_roots = replace_with_roots(candidates, "line_id", roots)
    position = struct(*_PLACE)
    first_positions = with_roots.groupBy("line_id").agg(
        *(F.min(position)[c].alias(f"first_{c}") for c in _PLACE)
    )
    return SideTable.of(
        SideTable.of(first_positions)
        .join(with_roots, ["line_id"])
        .filter(position != struct(*(col(f"first_{c}").alias(c) for c in _PLACE)))
        .groupBy(*_ROW)
        .agg(to_json(collect_set("place")).alias("removed"))
    )


def _apply_removals(docs: DataFrame, removals: SideTable) -> DataFrame:
    keyed_docs = _with_row_keys(docs).withColumn("task", spark_partition_id())
    split_docs = removals.join(keyed_docs, _ROW, spread_by=["task"]).select(
        "doc_id",
        "text",
        split(null_to_empty("text"), "\n").alias("lines"),
        from_json(ifnull("removed", lit("[]")), "array<int>").alias("removed"),
    )
    lines = col("lines")
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), "removed")
    deduped_text = array_join(transform(kept_positions, lambda pos: lines[pos]), "\n")
    return split_docs.select(
        "doc_id",
        when(size("removed") > 0, deduped_text).otherwise(col("text")).alias("text"),
        when(col("text") != "", size(lines)).otherwise(0).cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
    )
