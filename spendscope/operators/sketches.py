"""Approximate aggregates over addressable markets, using mergeable sketches.

Markets overlap, so exact distinct counts and quantiles would replicate each transaction to every
contract that serves it. Instead, each signature's transactions are sketched once and only the
bounded-size sketches are replicated. Input transactions must already be cleaned.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    try_divide,
    when,
    xxhash64,
)

from spendscope.operators.ledger import sum_counts
from spendscope.operators.matrix import count_signatures
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.schemas import AMOUNT_TYPE
from spendscope.workspace import materialize

# 2**14 HyperLogLog registers: a standard error of 0.8% in 16 KiB at most.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error of at most about 0.1% and uses under 100 KiB.
QUANTILE_PRECISION = 3000


def market_breadth(
    transactions: DataFrame,
    distinct_columns: Mapping[str, str],
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Compute each contract's exact ``market_rows`` and approximate distinct counts over them.

    ``distinct_columns`` maps each output name to the column whose non-null values are counted.
    """
    sketches = (
        test.of(transactions)
        .groupBy("addkey")
        .agg(
            count("*").alias("n_rows"),
            *(
                _distinct_sketch(column).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
    )
    return (
        _contract_keys(training.of(transactions))
        .join(sketches, "addkey", "left")
        .groupBy("contract_name")
        .agg(
            sum_counts("n_rows").alias("market_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in distinct_columns
            ),
        )
    )


def market_quantiles(
    transactions: DataFrame,
    quantiles: Mapping[str, float],
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Compute ``n_amounts`` and approximate ``quantiles`` per contract with amounts in its market.

    Every estimate is an observed amount. The sketch is randomised, so for markets with more than
    `QUANTILE_PRECISION` amounts the estimate may vary between nearby values from run to run.
    """
    cents = (col("dollars_obligated") * 100).cast("long")
    sketches = (
        test.of(transactions)
        .filter(col("dollars_obligated").isNotNull())
        .groupBy("addkey")
        .agg(
            count("*").alias("n_amounts"),
            kll_sketch_agg_bigint(cents, QUANTILE_PRECISION).alias("cents"),
        )
    )
    markets = (
        _contract_keys(training.of(transactions))
        .join(sketches, "addkey")
        .groupBy("contract_name")
        .agg(
            F.sum("n_amounts").alias("n_amounts"),
            kll_merge_agg_bigint("cents", QUANTILE_PRECISION).alias("cents"),
        )
    )
    return markets.select(
        "contract_name",
        "n_amounts",
        *(
            _dollars_at_quantile(col("cents"), rank).alias(name)
            for name, rank in quantiles.items()
        ),
    )


def find_frequent_signatures(transactions: DataFrame, min_share: float) -> DataFrame:
    """Return the keys that occur in at least ``min_share`` of transactions, with their ``total``.

    The totals are exact. A sketch is unnecessary because each task's partial counts per key are
    no larger than a sketch would be, and they are merged in parallel.
    """
    counts = materialize(count_signatures(transactions))
    share = try_divide("total", counts.agg(F.sum("total")).scalar())
    return counts.filter(col("addkey").isNotNull() & (share >= min_share))


def _contract_keys(training_df: DataFrame) -> DataFrame:
    contract_rows = training_df.filter(col("contract_name").isNotNull())
    return contract_rows.select("contract_name", "addkey").distinct()


def _distinct_sketch(column: str) -> Column:
    # Hash values first, because the sketch would otherwise ignore empty strings as it does nulls.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_PRECISION)


def _dollars_at_quantile(cents_sketch: Column, rank: float) -> Column:
    cents = kll_sketch_get_quantile_bigint(cents_sketch, lit(rank))
    return (cents.cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)
