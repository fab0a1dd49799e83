"""Queries about schedule awards and the agreements and orders placed under them."""

from pyspark.sql import DataFrame, SparkSession

from spendscope.functions.signatures import SIGNATURE_COLUMNS
from spendscope.operators import awards, matrix
from spendscope.operators.awards import (
    AWARD_ID_COLUMN,
    CAPTURED_COLUMNS,
    PARENT_ID_COLUMN,
    SCHEDULE_PATTERN,
)
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans.inputs import read_cleaned_archive, read_raw_archive

FOLLOW_UP = Period(TRAINING_PERIOD.first, TEST_PERIOD.last)


def capture_awards(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SCHEDULE_PATTERN,
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Return the transactions in ``period`` whose own award ID matches ``pattern``."""
    matched_transactions = awards.filter_by_award_pattern(
        read_raw_archive(spark, data_dir), pattern, period, AWARD_ID_COLUMN
    )
    return matched_transactions.select(*CAPTURED_COLUMNS)


def capture_dependent_awards(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SCHEDULE_PATTERN,
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Return the transactions in ``period`` whose direct parent award ID matches ``pattern``."""
    matched_transactions = awards.filter_by_award_pattern(
        read_raw_archive(spark, data_dir), pattern, period, PARENT_ID_COLUMN
    )
    return matched_transactions.select(*CAPTURED_COLUMNS)


def award_pattern_matrix(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SCHEDULE_PATTERN,
    period: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Build the ordered signature matrix of matching awards, including those with no contract."""
    matched_transactions = awards.filter_by_award_pattern(
        read_cleaned_archive(spark, data_dir, keep_flags), pattern, period
    )
    return matrix.with_signature_position(
        matrix.build_signature_matrix(matched_transactions)
    )


def transactions_for_awards(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SCHEDULE_PATTERN,
    period: Period = TRAINING_PERIOD,
    follow_up: Period = FOLLOW_UP,
) -> DataFrame:
    """Return all transactions of the awards matched in a period, including later modifications."""
    archive = read_raw_archive(spark, data_dir)
    matched_transactions = awards.filter_by_award_pattern(archive, pattern, period)
    return awards.filter_by_award_ids(
        follow_up.of(archive), matched_transactions
    ).select(
        "txn_id",
        AWARD_ID_COLUMN,
        "date_signed",
        "contract_name",
        *SIGNATURE_COLUMNS,
        "dollars_obligated"
    )


def schedule_addressable_market(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SCHEDULE_PATTERN,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Compute the addressable market of schedule awards, the orders under them, and both."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return awards.market_by_award_pattern(transactions, pattern, training, test)


def dependent_award_closure(
    spark: SparkSession, data_dir: str, pattern: str = SCHEDULE_PATTERN
) -> DataFrame:
    """Resolve each agreement or order to its root schedule award by transitive closure."""
    return awards.award_closure(read_raw_archive(spark, data_dir), pattern)
