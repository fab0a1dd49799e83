"""Merge-on-read tables, where the cost of an upsert is proportional to the changed rows.

An upsert appends rows versioned by release number, and readers select the latest version per key.
Superseded versions are retained until `compact` is run.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from spendscope.sources.store import Release, TableStore

_VERSION_COLUMN = "release"
_MAX_RANGES = 128


def upsert(
    release: Release, table: str, updates_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert ``updates_df`` into ``table``, matching rows on ``key_columns``."""
    release.notes.setdefault("keys", {})[table] = list(key_columns)
    versioned_df = updates_df.withColumn(
        _VERSION_COLUMN, lit(release.number).cast("long")
    )
    release.append(table, versioned_df)


def read_current_rows(release: Release, table: str) -> DataFrame:
    """Read a table, excluding any row versions superseded by `upsert`."""
    stored_df = release.read(table)
    key_columns = release.notes.get("keys", {}).get(table)
    if key_columns is None:
        return stored_df
    is_compacted = len(release.paths(table)) == 1
    return (
        stored_df
        if is_compacted
        else get_latest_records(stored_df, key_columns, _VERSION_COLUMN)
    ).drop(_VERSION_COLUMN)


def compact(
    store: TableStore, table: str, merge: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Compact a table into one part, dropping superseded rows and applying ``merge`` if given."""
    with store.publish() as release:
        stored_df = release.read(table)
        key_columns = release.notes.get("keys", {}).get(table)
        current_df = (
            get_latest_records(stored_df, key_columns, _VERSION_COLUMN)
            if key_columns
            else stored_df
        )
        release.write(table, merge(current_df) if merge else current_df)


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest ``version_column`` per key, breaking ties arbitrarily.

    Spark applies the window group limit in each task before the shuffle, so even a hot key
    shuffles at most one row per task.
    """
    window = Window.partitionBy(*key_columns).orderBy(desc(version_column))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def filter_by_id_ranges(df: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to a few ranges of the integer ``column`` that cover the values in ``ids_df``.

    The range predicates are pushed down to the Parquet scan, which skips the data between them if
    the table is clustered by that column. ``ids_df`` is evaluated twice.
    """
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return df.limit(0)
    bucket = expr(f"`{column}` div {(max_id - min_id) // _MAX_RANGES + 1}")
    ranges = ids_df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    predicates = [
        f"`{column}` BETWEEN {lower} AND {upper}" for _, lower, upper in sorted(ranges)
    ]
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return df.filter(predicates[0])
