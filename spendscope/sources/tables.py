"""Helpers for reading and writing Parquet tables and registering temporary views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from spendscope.functions.dates import fiscal_year, parse_day
from spendscope.periods import PARTITION_COLUMN_METADATA
from spendscope.schemas import TRANSACTION_COLUMNS, require_columns
from spendscope.sources.files import HadoopFolder


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet file or folder and validate that it has ``required_columns``."""
    df = spark.read.parquet(path)
    require_columns(df.columns, required_columns, path)
    return df


def read_transactions(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str] = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Read raw transactions from Parquet, casting string or timestamp signing dates to dates.

    Partitions such as ``fiscal_year=2016`` are assumed to hold the transactions signed in that
    fiscal year, as written by `write_by_fiscal_year`. Period filters then use partition pruning.
    """
    df = cast_signing_date(read_parquet(spark, path, required_columns))
    if "fiscal_year" in df.columns and HadoopFolder(spark, path).last_match(
        "fiscal_year=*"
    ):
        return df.withMetadata("fiscal_year", PARTITION_COLUMN_METADATA)
    return df


def write_by_fiscal_year(transactions: DataFrame, path: str) -> DataFrame:
    """Write and return a new archive, partitioned by fiscal year and sorted by award ID.

    Period filters can then prune partitions, and anchored ID patterns skip files and row groups.
    """
    sort_keys = ["fiscal_year", "reference_piid", "txn_id"]
    df = transactions.withColumn("fiscal_year", fiscal_year()).repartitionByRange(
        *sort_keys
    )
    df.sortWithinPartitions(*sort_keys).write.partitionBy("fiscal_year").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cast_signing_date(table: DataFrame) -> DataFrame:
    """Convert ``date_signed`` from its stored type to a date in a batch or streaming DataFrame."""
    raw = col("date_signed")
    is_string = isinstance(table.schema["date_signed"].dataType, StringType)
    return table.withColumn(
        "date_signed", parse_day(raw) if is_string else raw.cast("date")
    )


def register_view(table: DataFrame, name: str) -> DataFrame:
    """Register ``table`` as temporary view ``name``, dropping and uncaching any previous one."""
    spark = table.sparkSession
    spark.catalog.dropTempView(name)
    table.createTempView(name)
    return spark.table(name)


def load_cached_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Register a Parquet table as a view and eagerly cache it in executor memory and on disk.

    Queries on ``name`` then read the source files only to recompute partitions after executor loss.
    """
    # Spark reuses a cache for every identical read. This option, which Parquet ignores, makes the
    # plan distinct, so other readers of the path keep predicate pushdown and see new files.
    register_view(spark.read.option("cachedAs", name).parquet(path), name)
    spark.sql("CACHE TABLE IDENTIFIER(:name)", args={"name": name})
    return spark.table(name)
