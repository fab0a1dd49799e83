"""Streaming queries that process all available input and return the resulting table.

When rerun with the same ``output_dir``, they process only new files, at most
``files_per_batch`` per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from spendscope.learning import svm
from spendscope.learning.cohort import DRUG_PURCHASES, LINEAR_FEATURES
from spendscope.operators.portfolio import is_best_in_class, portfolio_signatures
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans.inputs import (
    ARCHIVE_TABLE,
    FEED_TABLE,
    read_cleaned_archive,
    read_raw_archive,
)
from spendscope.schemas import CHANGE_SCHEMA, TRANSACTION_SCHEMA
from spendscope.sources.deltas import read_current_rows
from spendscope.sources.store import TableStore
from spendscope.sources.tables import table_path
from spendscope.streaming.batches import FILES_PER_BATCH, read_parquet_stream
from spendscope.streaming.corrections import maintain_addressable_spend
from spendscope.streaming.scoring import score_changes
from spendscope.streaming.totals import maintain_matrix, maintain_monthly_spend


def stream_master_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally maintain every contract's signatures, with their counts and dates."""
    transaction_stream = _read_transaction_stream(spark, data_dir, files_per_batch)
    job = maintain_matrix(transaction_stream, TableStore(spark, output_dir))
    return read_current_rows(job.catch_up(), "matrix")


def stream_monthly_vaccine_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate drug and vaccine spend by signing month, updating totals for late-arriving data."""
    transaction_stream = _read_transaction_stream(spark, data_dir, files_per_batch)
    job = maintain_monthly_spend(transaction_stream, TableStore(spark, output_dir))
    return read_current_rows(job.catch_up(), "monthly_spend")


def stream_addressable_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    files_per_batch: int = FILES_PER_BATCH,
    keep_flags: bool = False,
) -> DataFrame:
    """Aggregate addressable change-feed spend per best-in-class contract, applying corrections."""
    store = TableStore(spark, output_dir)
    transactions = training.of(read_cleaned_archive(spark, data_dir, keep_flags))
    bic_signatures = portfolio_signatures(transactions, is_best_in_class())
    change_stream = _read_change_stream(spark, data_dir, files_per_batch)
    return (
        maintain_addressable_spend(change_stream, bic_signatures, store, test)
        .catch_up()
        .read("totals")
    )


def stream_vaccine_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict a vaccine probability for each incoming drug purchase using the saved classifier.

    If the output folder has no classifier, one is first trained on the archive and saved.
    """
    store = TableStore(spark, output_dir)
    if "classifier" not in store.latest():
        examples = DRUG_PURCHASES.examples(
            read_raw_archive(spark, data_dir), LINEAR_FEATURES
        )
        with store.publish() as release:
            svm.fit_calibrated(examples, LINEAR_FEATURES).save(release)
    classifier = svm.SvmClassifier.load(store.latest())
    change_stream = _read_change_stream(spark, data_dir, files_per_batch)
    return score_changes(change_stream, classifier, store).catch_up().read("scores")


def _read_transaction_stream(
    spark: SparkSession, data_dir: str, n_files: int
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, ARCHIVE_TABLE), TRANSACTION_SCHEMA, n_files
    )


def _read_change_stream(spark: SparkSession, data_dir: str, n_files: int) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, FEED_TABLE), CHANGE_SCHEMA, n_files
    )
