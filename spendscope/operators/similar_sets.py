"""Exact Jaccard set similarity join, using prefix filtering to avoid an all-pairs comparison.

Each set's items are ranked by ascending frequency. Two sets that meet the threshold must share an
item in their prefixes (Xiao, Wang, Lin and Yu, 2008), so only such pairs with compatible sizes are
verified. An item found in nearly all sets ranks last, and generates candidates only for sets that
have no rarer item in common.

``members`` must be a materialized table of distinct, non-null ``name`` and ``item`` pairs. To
handle skew, both the items of a large set and the sets of a frequent item are split across tasks.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    least,
    pmod,
    row_number,
    when,
    xxhash64,
)

from spendscope.operators.joins import LookupTable, share_out
from spendscope.workspace import materialize, get_shuffle_partitions

# Target rows per salt bucket when a join splits the sets of one item or the items of one set.
ROWS_PER_SHARE = 5000


def find_linking_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a subset of `find_similar_pairs` that yields the same connected components.

    Duplicate sets are paired only with their representative, which replaces them in other pairs.
    """
    representatives = find_set_representatives(members)
    duplicates = representatives.narrowed(
        lambda df: df.filter(col("name") != col("first"))
    )
    deduplicated = materialize(duplicates.join(members, ["name"], "left_anti"))
    return find_similar_pairs(deduplicated, threshold).union(duplicates.table)


def find_set_representatives(members: DataFrame) -> LookupTable:
    """Map each ``name`` to ``first``, the smallest name among sets with identical items.

    Sets are grouped by size and digest. A group's sets are equal if their union is no larger than
    each set. On a hash collision, every set in the group is its own representative.
    """
    key = ["size", "digest"]
    digests = LookupTable.of(
        members.groupBy("name").agg(count("*"), _digest()).toDF("name", *key)
    )
    first_name = when(count_distinct("item") == col("size"), F.min("name")).alias(
        "first"
    )
    groups = LookupTable.of(
        digests.join(members, ["name"]).groupBy(*key).agg(first_name)
    )
    grouped = groups.join(digests.table, key)
    return LookupTable.of(
        grouped.select("name", coalesce("first", "name").alias("first"))
    )


def find_similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return set name pairs ``a``, ``b`` whose Jaccard similarity is at least ``threshold``."""
    ranked = rank_items(members)
    candidates = materialize(generate_candidate_pairs(ranked, threshold))
    # Join each candidate pair to the smaller set's items, then semi-join against the larger set.
    smaller, larger = (ranked.selectExpr(f"name AS {side}", "item") for side in "ab")
    smaller, candidates = share_out(smaller, candidates, ["a"], "item", ROWS_PER_SHARE)
    return (
        LookupTable.of_stored(larger)
        .join(
            candidates.join(smaller.hint("merge"), ["a", "share"]),
            ["b", "item"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .count()
        .filter(_meets_jaccard_threshold(col("count"), col("sizes"), threshold))
        .select("a", "b")
    )


def rank_items(members: DataFrame) -> DataFrame:
    """Return members whose item occurs in multiple sets, with the set ``size`` and ``remaining``.

    ``remaining`` counts the set's items from the current one onward, in ascending frequency order.
    Items of equal frequency are hashed into slices that are ranked independently, so only the
    slice counts of a set are shuffled to a single task.
    """
    frequencies = LookupTable.of(members.groupBy("item").count())
    slice_id = pmod(xxhash64("item"), get_shuffle_partitions(members.sparkSession))
    sliced = frequencies.join(members, ["item"]).withColumn("slice", slice_id)

    key = ["name", "count", "slice"]
    set_window = Window.partitionBy("name")
    cumsum = F.sum("n").over(set_window.orderBy(desc("count"), "slice"))
    slices = sliced.groupBy(*key).agg(count("*").alias("n"))
    slices = slices.withColumns(
        {"size": F.sum("n").over(set_window), "commoner": cumsum - col("n")}
    )
    remaining = col("commoner") + row_number().over(
        Window.partitionBy(*key).orderBy("item")
    )
    shared_items = sliced.filter(col("count") > 1).join(slices.hint("merge"), key)
    return materialize(
        shared_items.select("name", "item", "size", remaining.alias("remaining"))
    )


def generate_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that pass the prefix and positional filters, with the smaller set as ``a``."""
    size = col("size")
    remaining = col("remaining")
    smaller = ranked.filter(_meets_jaccard_threshold(remaining, 2 * size, threshold))
    larger = ranked.filter(
        _meets_jaccard_threshold(remaining, size + remaining, threshold)
    )
    larger, smaller = share_out(larger, smaller, ["item"], "name", ROWS_PER_SHARE)
    size_sum = col("x.size") + col("y.size")
    return (
        smaller.alias("x")
        .join(larger.alias("y").hint("merge"), ["item", "share"])
        .filter("(x.size, x.name) < (y.size, y.name)")
        .filter(
            _meets_jaccard_threshold(
                least("x.remaining", "y.remaining"), size_sum, threshold
            )
        )
        .select(
            col("x.name").alias("a"), col("y.name").alias("b"), size_sum.alias("sizes")
        )
        .distinct()
    )


def _digest() -> Column:
    """Return an order-independent hash of a set's items."""
    return bit_xor(xxhash64("item"))


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the threshold, given their intersection size and summed sizes."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (size_sum - overlap) * threshold.numerator
    )
