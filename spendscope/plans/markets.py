"""Queries for addressable market breakdowns, comparisons and sensitivity analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendscope.operators import markets, overlap, sensitivity, sketches
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans.inputs import read_cleaned_archive, read_injected_signatures

COMMON_CATEGORY_GROUP = "GWCM"
BACKTEST_YEARS = Period.fiscal(2015, 2017)


def addressable_by_channel(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Split each contract's market by channel: the contract itself, other contracts or none."""
    return markets.market_by_channel(
        read_cleaned_archive(spark, data_dir, keep_flags), training, test
    )


def category_addressable_market(
    spark: SparkSession,
    data_dir: str,
    group: str = COMMON_CATEGORY_GROUP,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Compute the portion of each contract's market within one category group."""
    in_group = col("level_1_category_group") == group
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return markets.market_in_category(transactions, in_group, training, test)


def market_by_vendor_flag(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Break down each contract's spend and market by vendor flag, such as small or women-owned."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return markets.market_by_vendor_flag(transactions, training, test)


def agency_unique_market(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Compute each managing agency's market, deduplicated across the contracts in its portfolio."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return markets.market_by_managing_agency(transactions, training, test)


def top_leakage_agencies(
    spark: SparkSession,
    data_dir: str,
    top: int = 5,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Return the funding agencies with the most off-contract spend in each contract's market."""
    return markets.top_leakage_by_contract(
        read_cleaned_archive(spark, data_dir, keep_flags), top, training, test
    )


def unaddressed_spend(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Sum by product code the test spend that no contract, or no best-in-class one, could serve."""
    return markets.unaddressed_spend_by_product(
        read_cleaned_archive(spark, data_dir, keep_flags), training, test
    )


def contract_overlap(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Compute the signatures and market shared by each pair of contracts."""
    return overlap.pairwise_overlap(
        read_cleaned_archive(spark, data_dir, keep_flags), training, test
    )


def contract_overlap_clusters(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: Fraction = overlap.MIN_JACCARD,
    training: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Cluster near-duplicate contracts that are candidates for consolidation."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return overlap.overlap_clusters(transactions, min_jaccard, training)


def greedy_portfolio_cover(
    spark: SparkSession,
    data_dir: str,
    max_picks: int = 10,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Greedily select up to ``max_picks`` contracts to maximise coverage of addressable spend."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return overlap.greedy_cover(transactions, max_picks, training, test)


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = BACKTEST_YEARS,
    keep_flags: bool = False,
) -> DataFrame:
    """Compute, per year, how much of each contract's spend the previous three years predicted."""
    return sensitivity.backtest(
        read_cleaned_archive(spark, data_dir, keep_flags), period.fiscal_years
    )


def injection_impact(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Measure the impact of manually injected signatures on each contract's market."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    injections = read_injected_signatures(spark, data_dir)
    return sensitivity.market_with_injections(transactions, injections, training, test)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Compute each contract's market at increasing minimum signature frequencies."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return sensitivity.market_by_threshold(transactions, training=training, test=test)


def signature_granularity(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Compare each contract's market under the full signature and coarser signatures."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return sensitivity.market_by_granularity(transactions, training, test)


def approx_market_breadth(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Estimate the number of distinct vendors and awards in each contract's market."""
    distinct_columns = {"n_vendors": "vendor_name", "n_awards": "reference_piid"}
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return sketches.market_breadth(transactions, distinct_columns, training, test)


def approx_addressable_quantiles(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per contract's market, to show if a few awards dominate."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return sketches.market_quantiles(transactions, quantiles, training, test)
