"""Find exact connected components of similar lines in MinHash buckets without listing all pairs.

Each bucket member is first verified against a central member, the *pivot*. This resolves a bucket
of variants of one line in linear time. It also yields each line's symmetric difference from the
pivot, a small shingle set from which the exact Jaccard index of any two members can be derived.

Only *outsiders*, lines not yet in their pivot's component, need further comparisons. An outsider
can match another line only if it shares about half of that line's difference. Pivots with many
outsiders therefore use prefix filtering: two lines become a candidate pair only if their
differences share a rare shingle (based on Xiao, Wang, Lin and Yu, 2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from spendscope.llm.minhash import JaccardSimilarity
from spendscope.llm.tables import SideTable, write_aside, materialize_hashes
from spendscope.llm.union_find import replace_with_roots, union_find
from spendscope.operators.joins import share_out
from spendscope.workspace import get_shuffle_partitions

# Ranking a line's difference costs about as much as verifying the line against this many others.
FEW_OUTSIDERS = 100

_LINES_PER_SHARE = 5000
_LINES_PER_TASK = 2000
# Caps a pivot's list of common shingles at this multiple of the pivot's own size.
_COMMON_LIST_FACTOR = 8
_LINE = ["pivot", "line_id"]


def find_line_components(
    members: DataFrame, texts: SideTable, similarity: JaccardSimilarity
) -> SideTable:
    """Return `union_find` roots over verified edges, connecting every similar pair in a bucket.

    ``members`` is a materialized table of ``bucket``, its line ``count`` and ``line_id``.
    ``texts`` maps each ``line_id`` to its ``line``.
    """
    pivot_diffs = _compare_to_pivots(members, texts, similarity)
    total_size = col("size") + col("pivot_size")
    matches = pivot_diffs.filter(similarity.allows(col("distance"), total_size))
    roots = union_find(matches.select(*_LINE).toDF("a", "b"))

    unresolved = _find_unresolved_lines(pivot_diffs, roots)
    if not unresolved.n_rows:
        return roots
    has_many_outsiders = col("n_outsiders") > FEW_OUTSIDERS
    lines = unresolved.join(pivot_diffs, _LINE, "inner", spread_by=_LINE)
    small_groups = lines.filter(~has_many_outsiders)
    large_groups = lines.filter(has_many_outsiders)
    edges = _verified(_pair_cross_component_lines(small_groups), similarity)
    if n_large_group_lines := unresolved.table.filter(has_many_outsiders).count():
        # Size partitions by row count, since each line is small but explodes into many shingles.
        repartitioned = large_groups.repartition(
            1 + n_large_group_lines // _LINES_PER_TASK, *_LINE
        )
        edges = edges.union(
            _verified(_pair_by_rare_shingles(repartitioned, similarity), similarity)
        )
    return union_find(edges, known=roots)


def _compare_to_pivots(
    members: DataFrame, texts: SideTable, similarity: JaccardSimilarity
) -> DataFrame:
    """Return both sizes, the symmetric difference and its size (``distance``) per line and pivot."""
    non_pivots = (
        _select_pivots(members)
        .join(members, ["bucket"])
        .filter(col("line_id") != col("pivot"))
    )
    pairs = SideTable.of(
        non_pivots.select("pivot", col("line_id").alias("member")).distinct()
    )
    exploded = pairs.table.withColumn("line_id", explode(array("pivot", "member")))
    is_pivot = (col("line_id") == col("pivot")).alias("is_first")
    lines = texts.join(exploded, ["line_id"], "inner").select(
        "pivot", "member", is_pivot, "line"
    )
    # Pairs are small but expensive to compare, so Spark must not coalesce their partitions by size.
    repartitioned = lines.repartition(
        get_shuffle_partitions(members.sparkSession), "pivot", "member"
    )
    diffs = similarity.compared(repartitioned).toDF(
        *_LINE, "pivot_size", "size", "difference"
    )
    return materialize_hashes(
        diffs.withColumn("distance", F.size("difference")), "line-differences"
    )


def _select_pivots(members: DataFrame) -> SideTable:
    """Select the line with the most collisions in each bucket, usually the variants' original."""
    collisions = SideTable.of(
        members.groupBy("line_id").agg(F.sum("count").alias("company"))
    )
    pivot = F.max(struct("company", "line_id"))["line_id"].alias("pivot")
    return SideTable.of(
        collisions.join(members, ["line_id"]).groupBy("bucket").agg(pivot)
    )


def _find_unresolved_lines(pivot_diffs: DataFrame, roots: SideTable) -> SideTable:
    """Return the lines, each with its ``root``, of pivots whose lines span multiple components.

    A shingle is common for a pivot if it is in the difference of at least ``common_from`` lines.
    """
    lines = pivot_diffs.selectExpr(
        *_LINE,
        "distance / pivot_size AS change",
        "line_id AS root",
        "pivot AS pivot_root",
    )
    with_roots = replace_with_roots(
        replace_with_roots(lines, "root", roots), "pivot_root", roots
    ).selectExpr(*_LINE, "change", "root", "root != pivot_root AS is_outsider")
    n_outsiders = when(F.min("root") != F.max("root"), count_if("is_outsider"))
    pivot_stats = with_roots.groupBy("pivot").agg(
        n_outsiders.alias("n_outsiders"),
        ceil(count("*") / _LINES_PER_SHARE).alias("n_shares"),
        ceil(F.sum("change") / _COMMON_LIST_FACTOR).alias("common_from"),
    )
    unresolved_pivots = SideTable.of(pivot_stats.dropna())
    return SideTable.of(
        unresolved_pivots.join(with_roots.drop("change"), ["pivot"], "inner")
    )


def _pair_cross_component_lines(lines: DataFrame) -> DataFrame:
    """Pair outsiders ``x`` with lines ``y`` from other components, using a salted join."""
    outsiders = lines.filter("is_outsider").selectExpr(
        "*", "explode(sequence(1, n_shares)) share"
    )
    salted = lines.selectExpr("*", "1 + pmod(line_id, n_shares) AS share")
    pairs = outsiders.alias("x").join(
        salted.alias("y").hint("merge"), ["pivot", "share"]
    )
    return pairs.filter(
        "x.root != y.root AND (x.line_id < y.line_id OR NOT y.is_outsider)"
    )


def _pair_by_rare_shingles(
    lines: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair outsiders ``x`` with candidate lines ``y`` by their rarest shared shingle.

    Outsiders are joined to components before individual lines, so pairs within a component are
    never generated. An outsider joins the pivot's component on any prefix shingle, but the many
    other components only on its rare shingles. A component is pruned if even its best line cannot
    reach the threshold. The join is salted to spread the lines of a hot shingle across tasks.
    """
    distance = col("distance")
    remaining = col("remaining")
    size = col("size")
    is_outsider = col("is_outsider")
    join_keys = ["pivot", "shingle", "outside"]
    prefixes = _explode_prefix_shingles(
        _rank_differing_shingles(lines), similarity
    ).withColumns(
        {
            "excess": similarity.excess(distance, size),
            "at_best": similarity.excess(distance - 2 * remaining, size),
        }
    )
    is_rare = _may_beat_pivot(remaining, similarity)
    # In a matching outsider pair, the one with lower excess has enough overlap to match a line of
    # equal excess, so indexing this shorter prefix is sufficient.
    in_index_prefix = similarity.allows(distance - remaining, size)
    indexed = prefixes.filter(when(is_outsider, in_index_prefix).otherwise(is_rare))
    probe_sides = when(is_rare, lit([False, True])).otherwise(lit([False]))
    probes = prefixes.filter(is_outsider).withColumn("outside", explode(probe_sides))
    salted_index, salted_probes = share_out(
        indexed.withColumn("outside", is_outsider),
        probes,
        join_keys,
        "line_id",
        _LINES_PER_SHARE,
    )
    salted_index = salted_index.withColumnRenamed("root", "other")
    component_bounds = salted_index.groupBy(*join_keys, "share", "other").agg(
        *(F.min(name).alias(f"least_{name}") for name in ("excess", "at_best"))
    )
    candidates = (
        salted_probes.join(component_bounds.hint("merge"), [*join_keys, "share"])
        .filter(
            "root != other AND excess + least_at_best <= 0 AND at_best + least_excess <= 0"
        )
        .alias("x")
        .join(salted_index.alias("y").hint("merge"), [*join_keys, "share", "other"])
        .filter(
            _meets_similarity_threshold(least("x.remaining", "y.remaining"), similarity)
        )
        .selectExpr("pivot", "x.line_id AS a", "y.line_id AS b")
        .distinct()
        .alias("pair")
    )
    for side, id_col in zip("xy", "ab"):
        join_condition = expr(
            f"{side}.pivot = pair.pivot AND {side}.line_id = {id_col}"
        )
        candidates = candidates.join(lines.alias(side).hint("merge"), join_condition)
    return candidates


def _rank_differing_shingles(lines: DataFrame) -> DataFrame:
    """Replace each line's difference with ``ranked``: the shingles others share, rarest first.

    Variants of a line tend to lack the same few shingles. These common shingles are ranked once per
    pivot and intersected with each line's difference. Only the rest are joined individually.
    """
    shingles = lines.select(
        *_LINE, "common_from", explode("difference").alias("shingle")
    )
    is_common = (count("*") >= F.max("common_from")).alias("is_common")
    counts = shingles.groupBy("pivot", "shingle").agg(
        count("*").alias("count"), is_common
    )
    shared_shingles = SideTable.of(counts.filter("count > 1"))

    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    common_by_pivot = shared_shingles.table.filter("is_common").groupBy("pivot")
    common_lists = SideTable.of(
        common_by_pivot.agg(to_json(rarest_first).alias("common"))
    )
    rare_lists = (
        shared_shingles.narrowed(lambda df: df.filter("NOT is_common"))
        .join(shingles, ["pivot", "shingle"], "inner")
        .groupBy(*_LINE)
        .agg(rarest_first.alias("rare"))
    )
    with_rare = lines.join(rare_lists.hint("merge"), _LINE, "left")
    common_expr = (
        "array_intersect(from_json(ifnull(common, '[]'), 'array<long>'), difference)"
    )
    return common_lists.join(
        with_rare, ["pivot"], spread_by=_LINE, keys_as_in=lines
    ).selectExpr(
        *lines.drop("difference").columns,
        f"concat(ifnull(rare, array()), {common_expr}) AS ranked",
    )


def _explode_prefix_shingles(
    lines: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Emit one row per ``shingle`` that could be the rarest one a line shares with a similar line.

    ``remaining`` is the number of the line's ranked shingles from that position onward.
    """

    def is_in_prefix(_: Column, pos: Column) -> Column:
        remaining = col("n_ranked") - pos
        # Each skipped shingle adds to the pair's distance, as does any extra size of the other line.
        n_skipped = col("distance") - remaining
        can_match = similarity.allows(n_skipped, 2 * col("size") + n_skipped)
        return can_match & (col("is_outsider") | _may_beat_pivot(remaining, similarity))

    passthrough_cols = lines.drop("ranked").columns
    prefixes = lines.withColumn("n_ranked", F.size("ranked")).select(
        *passthrough_cols,
        "n_ranked",
        posexplode(F.filter("ranked", is_in_prefix)).alias("place", "shingle"),
    )
    with_remaining = prefixes.selectExpr(
        *passthrough_cols, "n_ranked - place AS remaining", "shingle"
    )
    return write_aside(with_remaining, "ranked-shingles")


def _may_beat_pivot(overlap: Column, similarity: JaccardSimilarity) -> Column:
    """Check if ``overlap`` shared shingles put a line as close to an outsider as the pivot is."""
    return similarity.allows(
        col("distance") - 2 * overlap, col("size") - col("pivot_size")
    )


def _meets_similarity_threshold(
    overlap: Column, similarity: JaccardSimilarity
) -> Column:
    """Check if ``x`` and ``y`` are similar when their differences share ``overlap`` shingles."""
    distance = col("x.distance") + col("y.distance") - 2 * overlap
    return similarity.allows(distance, col("x.size") + col("y.size"))


def _verified(pairs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    max_overlap = least("x.distance", "y.distance")
    overlap = F.size(array_intersect("x.difference", "y.difference"))
    matches = pairs.filter(
        _meets_similarity_threshold(max_overlap, similarity)
        & _meets_similarity_threshold(overlap, similarity)
    )
    return matches.selectExpr("x.line_id AS a", "y.line_id AS b")
