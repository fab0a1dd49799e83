"""Readers for the input tables, each stored in ``data_dir`` as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators.prepare import clean
from spendscope.schemas import LEGACY_COLUMNS
from spendscope.sources.tables import read_parquet, read_transactions, table_path

ARCHIVE_TABLE = "contract_actions"
FEED_TABLE = "action_feed"
LEGACY_TABLE = "legacy_actions"
INJECTIONS_TABLE = "signature_injections"


def read_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction archive without cleaning it."""
    return read_transactions(spark, table_path(data_dir, ARCHIVE_TABLE))


def read_cleaned_archive(
    spark: SparkSession, data_dir: str, keep_flags: bool = False
) -> DataFrame:
    """Read the transaction archive and apply `clean` to derive flag tokens and signature keys."""
    return clean(read_raw_archive(spark, data_dir), keep_flags)


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions and corrections received after the archive snapshot."""
    return read_transactions(spark, table_path(data_dir, FEED_TABLE))


def legacy_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously ingested transactions from the legacy system."""
    return read_parquet(spark, table_path(data_dir, LEGACY_TABLE), LEGACY_COLUMNS)


def read_injected_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the signatures added manually by analysts."""
    return read_parquet(spark, table_path(data_dir, INJECTIONS_TABLE))
