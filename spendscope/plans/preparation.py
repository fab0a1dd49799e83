"""Queries that load, clean, filter and audit transactions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from spendscope.functions.dates import parse_day
from spendscope.functions.money import spend
from spendscope.functions.signatures import FLAG_COLUMNS
from spendscope.jobs import archive, ingest
from spendscope.operators import audits, prepare
from spendscope.operators.joins import join_column_tables
from spendscope.periods import (
    ARCHIVE_YEARS,
    LEGACY_YEARS,
    TEST_PERIOD,
    TRAINING_PERIOD,
    Period,
)
from spendscope.plans.inputs import (
    ARCHIVE_TABLE,
    read_change_feed,
    read_cleaned_archive,
    legacy_extract,
    read_raw_archive,
)
from spendscope.sources.buckets import read_bucketed, write_column_tables
from spendscope.sources.extracts import ROW_NUMBER
from spendscope.sources.store import TableStore, resolve_output_folder
from spendscope.sources.tables import (
    load_cached_table,
    table_path,
    write_by_fiscal_year,
)

WATCHED_PERIOD = Period.fiscal(2016)
WATCHED_PRODUCT_CODES = ("6505", "7510", "R425", "0610")


def load_parquet_table(
    spark: SparkSession, data_dir: str, name: str = "archive"
) -> DataFrame:
    """Load and cache the archive under a table name for repeated queries."""
    return load_cached_table(spark, table_path(data_dir, ARCHIVE_TABLE), name)


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ARCHIVE_YEARS,
    recode: bool = False,
) -> DataFrame:
    """Publish a period of the archive, with signature keys, as a training set.

    Each fiscal year of the training set also serves as a test set.
    """
    store = TableStore(spark, output_dir)
    return ingest.ingest_archive(
        table_path(data_dir, ARCHIVE_TABLE), store, period, recode
    )


def partition_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive partitioned by fiscal year; return each partition's row count and spend.

    Queries that use the new ``output_dir`` as their ``data_dir`` benefit from partition pruning.
    """
    path = table_path(resolve_output_folder(spark, output_dir), ARCHIVE_TABLE)
    partitioned_archive = write_by_fiscal_year(read_raw_archive(spark, data_dir), path)
    return partitioned_archive.groupBy("fiscal_year").agg(
        count("*").alias("n_rows"), spend().alias("spend")
    )


def split_legacy_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each legacy column as a bucketed table, then rejoin the tables without a shuffle."""
    folder = resolve_output_folder(spark, output_dir)
    paths = write_column_tables(legacy_extract(spark, data_dir), folder, ROW_NUMBER)
    return join_column_tables(
        [read_bucketed(spark, path, ROW_NUMBER) for path in paths], ROW_NUMBER
    )


def archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into a stored copy of the archive; return rows with their outcome."""
    store = TableStore(spark, output_dir)
    merged_archive = archive.upsert(
        read_change_feed(spark, data_dir), store, read_raw_archive(spark, data_dir)
    )
    return merged_archive.drop("change_id")


def signature_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's flag tokens and signature key."""
    return read_cleaned_archive(spark, data_dir).select(
        "txn_id", *FLAG_COLUMNS, "addkey"
    )


def fill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's flags and signature key, filling null flags without recoding."""
    transactions = prepare.with_key(
        prepare.fill_flags(read_raw_archive(spark, data_dir))
    )
    return transactions.select("txn_id", *FLAG_COLUMNS, "addkey")


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return the training and test transactions, with the columns that market reports use."""
    return prepare.split_periods(
        read_cleaned_archive(spark, data_dir), training, test
    ).select(
        "txn_id",
        "period",
        "date_signed",
        "contract_name",
        "addkey",
        "dollars_obligated",
    )


def flag_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor flag's raw values, with their tokens, to reveal flags lost in recoding."""
    return audits.count_flag_values(read_raw_archive(spark, data_dir))


def archive_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and spend that market reports omit or double-count, by fiscal year."""
    return audits.quality_by_fiscal_year(read_raw_archive(spark, data_dir))


def legacy_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each legacy transaction is in the archive and whether the amounts match."""
    return audits.reconcile(
        legacy_extract(spark, data_dir), read_raw_archive(spark, data_dir)
    )


def legacy_fiscal_year_slices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the legacy extract by fiscal year and return each year's row count and date range."""
    store = TableStore(spark, output_dir)
    slices = ingest.slice_fiscal_years(
        legacy_extract(spark, data_dir), store, LEGACY_YEARS
    )
    return audits.date_range_by_fiscal_year(
        slices, parse_day(col("signeddate")), LEGACY_YEARS
    )


def signing_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy extract's earliest and latest signing dates and its undated row count."""
    return audits.date_range(
        legacy_extract(spark, data_dir), parse_day(col("signeddate"))
    )


def distinct_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product codes in the legacy extract, including null."""
    return legacy_extract(spark, data_dir).select("prod_or_serv_code").distinct()


def parse_signing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy row's signing date, fiscal year and parse status."""
    parsed_extract = prepare.with_signing_date(legacy_extract(spark, data_dir))
    return parsed_extract.select("row_index", "signed_on", "fiscal_year", "status")


def filter_date_range(
    spark: SparkSession, data_dir: str, period: Period = WATCHED_PERIOD
) -> DataFrame:
    """Return the legacy rows signed in the given period."""
    return prepare.filter_by_signing_period(legacy_extract(spark, data_dir), period)


def filter_product_codes(
    spark: SparkSession, data_dir: str, codes: Iterable[str] = WATCHED_PRODUCT_CODES
) -> DataFrame:
    """Return the legacy rows with one of the given product codes."""
    return prepare.filter_by_product_codes(legacy_extract(spark, data_dir), codes)
