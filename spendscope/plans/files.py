"""Queries that read their input from an explicit ``path``, either a file or a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spendscope.jobs import ingest
from spendscope.jobs.legacy import prepare_extracts
from spendscope.jobs.portfolio import report_from_exports
from spendscope.learning import selection
from spendscope.operators.joins import join_column_tables
from spendscope.periods import LEGACY_YEARS, TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans.portfolios import DEFAULT_AGENCY
from spendscope.plans.preparation import WATCHED_PRODUCT_CODES
from spendscope.sources.buckets import read_bucketed
from spendscope.sources.delimited import (
    LEGACY_CSV_FORMAT,
    LEGACY_TSV_FORMAT,
    FileNameExtractor,
    read_lines,
)
from spendscope.sources.extracts import read_extract
from spendscope.sources.files import base_name
from spendscope.sources.store import TableStore, resolve_output_folder
from spendscope.streaming.batches import FILES_PER_BATCH
from spendscope.streaming.exports import ExportTable


def ingest_export(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    name_of: FileNameExtractor = base_name,
) -> DataFrame:
    """Publish cleaned TSV exports with signature keys, and return their training and test rows."""
    return ingest.ingest_export(
        path, TableStore(spark, output_dir), training, test, name_of
    )


def export_to_portfolio_report(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    agency: str = DEFAULT_AGENCY,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    name_of: FileNameExtractor = base_name,
) -> DataFrame:
    """Build and publish an agency's portfolio report from raw exports in one restartable job."""
    return report_from_exports(
        path, TableStore(spark, output_dir), agency, training, test, name_of
    )


def stream_ingest_export(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    name_of: FileNameExtractor = base_name,
) -> DataFrame:
    """Incrementally ingest new export files from a directory and return a summary of every file."""
    table = ExportTable(spark, resolve_output_folder(spark, output_dir))
    writer = table.ingest(path, name_of, files_per_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.file_accounts()


def load_csv_table(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    name: str = "legacy_csv",
    name_of: FileNameExtractor = base_name,
) -> DataFrame:
    """Publish and register legacy CSV files as a table, quarantining malformed lines."""
    lines = read_lines(spark.read, path, LEGACY_CSV_FORMAT, name_of)
    return ingest.load_table(lines, TableStore(spark, output_dir), name)


def load_tsv_table(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    name: str = "legacy_tsv",
    name_of: FileNameExtractor = base_name,
) -> DataFrame:
    """Publish and register unquoted legacy TSV files as a table, quarantining malformed lines."""
    lines = read_lines(spark.read, path, LEGACY_TSV_FORMAT, name_of)
    return ingest.load_table(lines, TableStore(spark, output_dir), name)


def load_legacy_extract(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    name: str = "legacy_extract",
    windows_line_ends: bool = False,
    name_of: FileNameExtractor = base_name,
) -> DataFrame:
    """Publish and register multi-line legacy extracts, quarantining malformed records."""
    records = read_extract(spark, path, "\r\n" if windows_line_ends else "\n", name_of)
    return ingest.load_table(records, TableStore(spark, output_dir), name)


def legacy_extract_to_yearly_tables(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    period: Period = LEGACY_YEARS,
    codes: Iterable[str] = WATCHED_PRODUCT_CODES,
    windows_line_ends: bool = False,
    name_of: FileNameExtractor = base_name,
) -> DataFrame:
    """Publish legacy extracts by fiscal year, plus a product subset, and return record counts."""
    store = TableStore(spark, output_dir)
    line_sep = "\r\n" if windows_line_ends else "\n"
    return prepare_extracts(path, store, period, codes, line_sep, name_of)


def assemble_columns(
    spark: SparkSession, paths: Iterable[str], key: str = "row_index"
) -> DataFrame:
    """Left join narrow Parquet tables onto the first one using a unique key.

    Tables bucketed by the key with the same number of buckets are joined without a shuffle.
    """
    return join_column_tables([read_bucketed(spark, path, key) for path in paths], key)


def rank_importance(spark: SparkSession, path: str) -> DataFrame:
    """Rank features using the importance history that a study published to ``path``."""
    return selection.rank_importance(TableStore(spark, path).read("importance_history"))
