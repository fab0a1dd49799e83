"""Jobs that ingest raw files into typed Parquet tables.

Each input is parsed once and written as a partitioned table. Published tables are views over those
partitions, so separating rejected rows or splitting by period needs no extra pass over the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from spendscope.functions.dates import fiscal_year, parse_day
from spendscope.operators.prepare import clean, filter_by_signing_period, with_key
from spendscope.periods import (
    ARCHIVE_YEARS,
    LEGACY_YEARS,
    TEST_PERIOD,
    TRAINING_PERIOD,
    Period,
)
from spendscope.schemas import TRANSACTION_COLUMNS
from spendscope.sources.delimited import (
    ACCEPTED,
    EXPORT_FORMAT,
    REJECT_COLUMNS,
    REJECTED,
    FileNameExtractor,
    read_lines,
)
from spendscope.sources.files import base_name
from spendscope.sources.store import Release, TableStore
from spendscope.sources.tables import read_transactions, register_view

CLEANED_COLUMNS = (*TRANSACTION_COLUMNS, "addkey")


def load_table(parsed_df: DataFrame, store: TableStore, table_name: str) -> DataFrame:
    """Publish parsed lines as ``table_name`` and ``rejected``, and register the former as a view.

    ``parsed_df`` is the output of `read_lines` or `read_extract`.
    """
    data_columns = [
        column
        for column in parsed_df.columns
        if column not in ("status", *REJECT_COLUMNS)
    ]
    with store.publish() as release:
        release.write_parts("lines", parsed_df, by=col("status"))
        release.define("rejected", of="lines", parts=[REJECTED], columns=REJECT_COLUMNS)
        release.define(table_name, of="lines", parts=[ACCEPTED], columns=data_columns)
    return register_view(release.read(table_name), table_name)


def ingest_export(
    path: str,
    store: TableStore,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    name_extractor: FileNameExtractor = base_name,
) -> DataFrame:
    """Publish tab-separated exports with `write_export` and return the training and test rows.

    Every run starts from the raw files, so flags are never recoded twice.
    """
    with store.publish() as release:
        write_export(
            release,
            read_lines(store.spark.read, path, EXPORT_FORMAT, name_extractor),
            training,
            test,
        )
    train_df, test_df = (
        release.read(table).withColumn("period", lit(table))
        for table in ("training", "test")
    )
    return train_df.unionByName(test_df)


def write_export(
    release: Release, parsed_df: DataFrame, training: Period, test: Period
) -> None:
    """Write cleaned ``transactions``, their ``training`` and ``test`` splits, and ``rejected``."""
    partition_key = (
        when(col("status") != ACCEPTED, col("status"))
        .when(training.contains() & test.contains(), "both")
        .when(training.contains(), "training")
        .when(test.contains(), "test")
        .otherwise("neither")
    )
    release.write_parts("lines", clean(parsed_df), by=partition_key)
    release.define("rejected", of="lines", parts=[REJECTED], columns=REJECT_COLUMNS)
    for table, partitions in {
        "transactions": ["training", "test", "both", "neither"],
        "training": ["training", "both"],
        "test": ["test", "both"],
    }.items():
        release.define(table, of="lines", parts=partitions, columns=CLEANED_COLUMNS)


def ingest_archive(
    path: str, store: TableStore, period: Period = ARCHIVE_YEARS, recode: bool = False
) -> DataFrame:
    """Publish and return the archive rows in ``period``, with signature keys, as ``training``.

    Its fiscal year partitions are the yearly test sets: ``store.read("training", parts=[2016])``.
    Flags are left unchanged by default; set ``recode`` if they still hold raw values.
    """
    prepare = clean if recode else with_key
    keyed_df = prepare(period.of(read_transactions(store.spark, path)))
    with store.publish() as release:
        release.write_parts(
            "training",
            keyed_df.withColumn("fiscal_year", fiscal_year()),
            by=col("fiscal_year"),
        )
    return release.read("training")


def slice_fiscal_years(
    extract_df: DataFrame, store: TableStore, period: Period = LEGACY_YEARS
) -> DataFrame:
    """Publish and return legacy rows in ``period`` as ``slices``, partitioned by fiscal year."""
    year = fiscal_year(parse_day(col("signeddate")))
    with store.publish() as release:
        release.write_parts(
            "slices", filter_by_signing_period(extract_df, period), by=year
        )
    return release.read("slices")
