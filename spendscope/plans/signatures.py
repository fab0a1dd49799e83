"""Queries about signature matrices and signature frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendscope.jobs.rolling_matrix import roll_forward, publish_matrix
from spendscope.operators import matrix, sketches
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans.inputs import read_cleaned_archive
from spendscope.plans.portfolios import DEFAULT_CONTRACT
from spendscope.sources.injections import read_injections
from spendscope.sources.store import TableStore

# Signature of drug purchases from a small-business pharmaceutical manufacturer.
DEFAULT_SIGNATURE = "6505_325412_SBG_FALSE_FALSE_FALSE_FALSE"


def addressability_matrix(
    spark: SparkSession,
    data_dir: str,
    contract: str = DEFAULT_CONTRACT,
    training: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Build the ordered signature matrix of one contract for the training period."""
    transactions = training.of(read_cleaned_archive(spark, data_dir, keep_flags))
    return matrix.with_signature_position(
        _build_training_matrix(transactions, contract)
    )


def addressable_transactions(
    spark: SparkSession,
    data_dir: str,
    contract: str = DEFAULT_CONTRACT,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Return the test transactions that match one contract's training signatures."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    training_matrix = _build_training_matrix(training.of(transactions), contract)
    return matrix.filter_addressable(test.of(transactions), training_matrix)


def inject_signatures(
    spark: SparkSession,
    data_dir: str,
    injections: str,
    training: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Append the signatures in the ``injections`` CSV to all contracts' training signatures."""
    training_matrix = _build_training_matrix(
        training.of(read_cleaned_archive(spark, data_dir, keep_flags))
    )
    return matrix.append_injections(training_matrix, read_injections(spark, injections))


def frequency_filter(
    spark: SparkSession,
    data_dir: str,
    minimum: float = 0.001,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Return each matrix row's share of test transactions and whether it meets ``minimum``."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    training_matrix = _build_training_matrix(training.of(transactions))
    return matrix.with_proportion(training_matrix, test.of(transactions), minimum)


def signature_frequency(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Count training transactions per signature, ranked by ascending frequency."""
    return matrix.rank_signatures_by_frequency(
        training.of(read_cleaned_archive(spark, data_dir, keep_flags))
    )


def signature_proportion(
    spark: SparkSession,
    data_dir: str,
    addkey: str = DEFAULT_SIGNATURE,
    training: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Return one signature's share of the training transactions."""
    return matrix.signature_share(
        training.of(read_cleaned_archive(spark, data_dir, keep_flags)), addkey
    )


def contract_signature_frequency(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Return each signature's share of each contract, to separate core business from one-offs."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return matrix.contract_signature_shares(training.of(transactions))


def approx_frequent_signatures(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    keep_flags: bool = False,
) -> DataFrame:
    """Return the frequent signatures (heavy hitters) in the full archive, with estimated counts."""
    frequent_signatures = sketches.find_frequent_signatures(
        read_cleaned_archive(spark, data_dir, keep_flags), min_share
    )
    return frequent_signatures.withColumnRenamed("total", "estimated_rows")


def master_matrix_roll_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int = 2017,
    keep_flags: bool = False,
) -> DataFrame:
    """Roll the stored matrix forward to ``last_year`` and report added and dropped signatures.

    If the output folder has no matrix, one is first built from the default training period.
    """
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    transactions = transactions
    store = TableStore(spark, output_dir)
    if "matrix" not in store.latest():
        publish_matrix(transactions, TRAINING_PERIOD.fiscal_years, store)
    return roll_forward(transactions, last_year, store)


def _build_training_matrix(
    transactions: DataFrame, contract: str | None = None
) -> DataFrame:
    contract_col = col("contract_name")
    predicate = (
        contract_col.isNotNull() if contract is None else contract_col == contract
    )
    return matrix.build_signature_matrix(transactions.filter(predicate))
