"""ETL from the legacy system's CSV extracts to tables partitioned by fiscal year."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from spendscope.functions.dates import fiscal_year, parse_day
from spendscope.operators.prepare import filter_by_product_codes
from spendscope.periods import Period
from spendscope.schemas import LEGACY_COLUMNS
from spendscope.sources.delimited import (
    REJECT_COLUMNS,
    REJECTED,
    SKIPPED,
    FileNameExtractor,
)
from spendscope.sources.extracts import read_extract
from spendscope.sources.files import base_name, fingerprint
from spendscope.sources.store import Release, TableStore

UNDATED_PARTITION = "undated"
OUT_OF_PERIOD_PARTITION = "outside"


def prepare_extracts(
    path: str,
    store: TableStore,
    period: Period,
    product_codes: Iterable[str],
    line_sep: str = "\n",
    name_extractor: FileNameExtractor = base_name,
) -> DataFrame:
    """Atomically publish ``records``, ``rejected``, ``selected`` and ``inventory``.

    ``records`` has one partition per fiscal year of ``period``, such as ``FY2016``, plus
    `UNDATED_PARTITION` and `OUT_OF_PERIOD_PARTITION`. ``selected`` holds the period's records that
    match ``product_codes``. Returns the inventory, which counts each record once by slice and
    product code. A restart with the same files and period skips parsing if the interrupted run had
    completed it.
    """
    product_codes = list(product_codes)
    year_partitions = [f"FY{year}" for year in period.fiscal_years]

    def parse_extracts() -> None:
        _write_slices(
            release, read_extract(store.spark, path, line_sep, name_extractor), period
        )

    with store.publish() as release:
        release.step(
            "parse", [fingerprint(store.spark, path), period, line_sep], parse_extracts
        )
        release.define("rejected", "slices", [REJECTED], REJECT_COLUMNS)
        release.define(
            "records",
            "slices",
            [*year_partitions, UNDATED_PARTITION, OUT_OF_PERIOD_PARTITION],
            LEGACY_COLUMNS,
        )
        release.write(
            "selected",
            filter_by_product_codes(
                release.read("records", year_partitions), product_codes
            ),
        )
        release.write(
            "inventory",
            _build_inventory(release.read("slices"), year_partitions, product_codes),
        )
    return release.read("inventory")


def _write_slices(release: Release, records_df: DataFrame, period: Period) -> None:
    signed_date = col("signed_on")
    slice_name = (
        when(col("status") == REJECTED, REJECTED)
        .when(signed_date.isNull(), UNDATED_PARTITION)
        .when(period.contains(signed_date), concat(lit("FY"), fiscal_year(signed_date)))
        .otherwise(OUT_OF_PERIOD_PARTITION)
    )
    dated_df = records_df.withColumn("signed_on", parse_day(col("signeddate")))
    partition_key = when(col("status") == SKIPPED, SKIPPED).otherwise(col("slice"))
    release.write_parts(
        "slices", dated_df.withColumn("slice", slice_name), by=partition_key
    )


def _build_inventory(
    slices_df: DataFrame, year_partitions: list[str], product_codes: list[str]
) -> DataFrame:
    is_accepted = col("slice") != REJECTED
    product_code, signed_date = (
        when(is_accepted, col(name)) for name in ("prod_or_serv_code", "signed_on")
    )
    is_selected = col("slice").isin(year_partitions) & col("prod_or_serv_code").isin(
        product_codes
    )
    return (
        slices_df.filter(col("status") != SKIPPED)
        .groupBy("slice", product_code.alias("prod_or_serv_code"))
        .agg(
            count("*").alias("n_records"),
            F.min(signed_date).alias("first_date"),
            F.max(signed_date).alias("last_date"),
        )
        .withColumn("selected", is_selected.eqNullSafe(True))
    )
