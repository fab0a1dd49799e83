"""Data profiling and quality checks for raw transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from spendscope.functions.dates import fiscal_year, parse_day
from spendscope.functions.money import spend
from spendscope.functions.signatures import (
    CODE_COLUMNS,
    FLAG_COLUMNS,
    encode_flag,
    signature_key,
)
from spendscope.operators.joins import LookupTable
from spendscope.operators.ledger import sum_counts
from spendscope.periods import Period
from spendscope.workspace import create_local_df


def date_range(df: DataFrame, day: Column) -> DataFrame:
    """Return one row with the ``first_date``, ``last_date`` and ``undated_rows`` of ``day``."""
    return df.select(day.alias("day")).agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count_if(col("day").isNull()).alias("undated_rows"),
    )


def date_range_by_fiscal_year(df: DataFrame, day: Column, period: Period) -> DataFrame:
    """Return ``n_rows``, ``first_date`` and ``last_date`` for each fiscal year of ``period``."""
    years = create_local_df(
        df.sparkSession, "fiscal_year int", fiscal_year=period.fiscal_years
    )
    days = df.select(day.alias("day")).filter(period.contains(col("day")))
    return (
        days.withColumn("fiscal_year", fiscal_year("day"))
        .unionByName(years, allowMissingColumns=True)
        .groupBy("fiscal_year")
        .agg(
            count("day").alias("n_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def count_flag_values(transactions: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the encoded ``token`` for each vendor ``flag`` and ``raw_value``."""
    raw_value = col("raw_value")
    token = coalesce(
        *(
            when(col("flag") == flag, encode_flag(flag, raw_value))
            for flag in FLAG_COLUMNS
        )
    )
    return (
        transactions.groupBy(*FLAG_COLUMNS)
        .count()
        .unpivot("count", list(FLAG_COLUMNS), "flag", "raw_value")
        .groupBy("flag", "raw_value", token.alias("token"))
        .agg(F.sum("count").alias("n_rows"))
    )


def summarize_missing_values(
    transactions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report each column's null rows, their spend, and the rows where it is the only null."""
    null_checks = {name: col(name).isNull() for name in columns}
    has_single_null = sum(is_null.cast("int") for is_null in null_checks.values()) == 1
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count_if(is_null).alias("missing_rows"),
            spend(where=is_null).alias("missing_spend"),
            count_if(is_null & has_single_null).alias("sole_cause_rows"),
        )
        for name, is_null in null_checks.items()
    )
    return transactions.agg(array(*column_stats).alias("rows")).select(inline("rows"))


def quality_by_fiscal_year(transactions: DataFrame) -> DataFrame:
    """Summarize rows and spend that reports omit (null key or amount) or double-count.

    A duplicate matches an earlier row on every column except ``txn_id``. Rows are compared by
    SHA-256 digest, so long descriptions are read in full but never shuffled.
    """
    has_null_key = col("keyless")
    amount = col("dollars_obligated")
    n_copies = col("copies")
    unhashed_columns = ("txn_id", "date_signed", "dollars_obligated")
    hashed_columns = [
        name for name in transactions.columns if name not in unhashed_columns
    ]
    deduplicated = transactions.groupBy(
        "date_signed",
        amount,
        signature_key(CODE_COLUMNS).isNull().alias("keyless"),
        _digest(hashed_columns).alias("digest"),
    ).agg(count("*").alias("copies"))
    return (
        deduplicated.withColumns(
            {
                "repeats": n_copies - 1,
                "total": amount * n_copies,
                "excess": amount * (n_copies - 1),
            }
        )
        .groupBy(fiscal_year().alias("fiscal_year"))
        .agg(
            sum_counts("copies").alias("n_rows"),
            sum_counts("copies", where=has_null_key).alias("keyless_rows"),
            spend("total", where=has_null_key).alias("keyless_spend"),
            sum_counts("copies", where=amount.isNull()).alias("missing_amounts"),
            sum_counts("repeats").alias("repeated_rows"),
            spend("excess").alias("repeated_spend"),
        )
    )


def reconcile(legacy: DataFrame, archive: DataFrame) -> DataFrame:
    """Match each legacy row against the archive by award identifier and signing date.

    ``n_candidates`` is the number of matching archive rows. ``status`` is ``unusable`` if the
    identifier is missing or the date cannot be parsed, ``absent`` if there are no candidates,
    ``matched`` if a candidate has the same amount (null-safe), and ``amount_differs`` otherwise.
    """
    join_keys = ["piid", "day"]
    amount_join_keys = ["piid", "day", "amount", "unpriced"]
    legacy_rows = legacy.select(
        "row_index",
        *_reconciliation_columns(
            "a_aid_acontid_piid", parse_day(col("signeddate")), "obligatedamount"
        ),
    )
    archive_rows = archive.select(
        "txn_id",
        *_reconciliation_columns(
            "reference_piid", col("date_signed"), "dollars_obligated"
        ),
    )
    legacy_keys = LookupTable.of(legacy_rows.select(*join_keys).dropna().distinct())

    # Aggregate candidates before joining to the legacy rows, so duplicate keys on both sides do
    # not cause a many-to-many fan-out.
    amount_counts = LookupTable.of(
        legacy_keys.join(archive_rows, join_keys, "left_semi", spread_by=["txn_id"])
        .groupBy(*amount_join_keys)
        .agg(count("*").alias("n_equal"))
    )
    candidate_counts = LookupTable.of(
        amount_counts.table.groupBy(*join_keys).agg(F.sum("n_equal").alias("n_held"))
    )
    joined = candidate_counts.join(legacy_rows, join_keys, spread_by=["row_index"])
    joined = amount_counts.join(joined, amount_join_keys, spread_by=["row_index"])
    status = (
        when(col("piid").isNull() | col("day").isNull(), "unusable")
        .when(col("n_held").isNull(), "absent")
        .when(col("n_equal").isNotNull(), "matched")
        .otherwise("amount_differs")
    )
    return joined.select(
        "row_index", zeroifnull("n_held").alias("n_candidates"), status.alias("status")
    )


def _digest(columns: Sequence[str]) -> Column:
    """Hash the columns with SHA-256, using separator and null bytes that never occur in UTF-8."""
    separator = lit(b"\xff")
    null_marker = lit(b"\xfe")
    values = (
        coalesce(col(name).cast("string").cast("binary"), null_marker)
        for name in columns
    )
    return unhex(sha2(concat(*(part for v in values for part in (v, separator))), 256))


def _reconciliation_columns(piid: str, day: Column, amount: str) -> list[Column]:
    """Alias columns to a common schema. A null amount becomes 0 plus a flag for null-safe joins."""
    return [
        col(piid).alias("piid"),
        day.alias("day"),
        zeroifnull(amount).alias("amount"),
        col(amount).isNull().alias("unpriced"),
    ]
