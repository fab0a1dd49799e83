"""Merge-on-read copy of the archive that accepts late-arriving and corrected transactions.

The ``base`` table is partitioned by fiscal year. Upserts append to ``changes`` without modifying
``base``, readers merge the two, and `compact` applies the changes to ``base`` on demand. Both
tables add two columns to the archive schema: ``change_id``, the change that produced the row, which
prevents an out-of-order older change from overwriting a newer one, and ``outcome``, the row's
status relative to the original archive (kept, updated or inserted).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from spendscope.functions.dates import fiscal_year
from spendscope.operators.changes import get_latest_changes
from spendscope.operators.joins import LookupTable
from spendscope.schemas import TRANSACTION_COLUMNS
from spendscope.sources.deltas import filter_by_id_ranges
from spendscope.sources.store import Release, TableStore
from spendscope.workspace import materialize

# Undated rows and out-of-range years share one partition, which bounds the partition count.
VALID_YEAR_RANGE = (1950, 2100)
_CHANGE_TRACKING_COLUMNS = ("change_id", "outcome")


def upsert(
    change_feed: DataFrame, store: TableStore, original_df: DataFrame | None = None
) -> DataFrame:
    """Merge ``change_feed`` into the stored archive and return its `history`.

    The first run requires the original archive, ``original_df``, and copies it. Later runs write
    only the changes that take effect, and write nothing if all changes were already applied.
    """
    current = store.latest()
    if "base" in current:
        stored_df = current.read("base").unionByName(current.read("changes"))
    elif original_df is not None:
        stored_df = original_df.select(*TRANSACTION_COLUMNS).withColumns(
            {"change_id": lit(None).cast("long"), "outcome": lit("kept")}
        )
    else:
        raise ValueError(
            f"{store.folder.root} holds no archive yet, so the original is needed"
        )

    changes_df = materialize(_filter_newer_changes(change_feed, stored_df))
    if "base" in current and changes_df.isEmpty():
        return history(current)
    with store.publish() as release:
        if "base" not in release:
            release.write_parts("base", stored_df, by=_year_partition())
        release.append("changes", changes_df)
    return history(release)


def history(release: Release, years: Collection | None = None) -> DataFrame:
    """Return current transactions with change-tracking columns, optionally for fiscal ``years``."""
    changes_df = release.read("changes")
    changed_ids = LookupTable.of_stored(changes_df.select("txn_id"))
    unchanged_df = release.read("base", years).join(
        changed_ids.hinted, "txn_id", "left_anti"
    )
    latest_df = (
        get_latest_changes(changes_df)
        if len(release.paths("changes")) > 1
        else changes_df
    )
    if years is not None:
        latest_df = latest_df.filter(
            _year_partition().isin([str(year) for year in years])
        )
    return unchanged_df.unionByName(latest_df).select(*changes_df.columns)


def transactions(release: Release, years: Collection | None = None) -> DataFrame:
    """Return the `history` without the change-tracking columns."""
    return history(release, years).drop(*_CHANGE_TRACKING_COLUMNS)


def compact(store: TableStore) -> None:
    """Rewrite each changed row's old and new year partitions so that reads need no merge."""
    current = store.latest()
    changes_df = current.read("changes")
    superseded_df = _filter_by_txn_ids(
        current.read("base"), LookupTable.of_stored(changes_df.select("txn_id"))
    )
    partitions_df = (
        superseded_df.unionByName(changes_df).select(_year_partition()).distinct()
    )
    if affected := [partition for (partition,) in partitions_df.collect()]:
        with store.publish() as release:
            release.write_parts(
                "base",
                history(current, affected),
                by=_year_partition(),
                replacing=affected,
            )
            release.define(
                "changes", of="changes", parts=[], columns=changes_df.columns
            )


def _year_partition() -> Column:
    year = fiscal_year()
    return when(year.between(*VALID_YEAR_RANGE), year.cast("string")).otherwise("other")


def _filter_by_txn_ids(stored_df: DataFrame, ids: LookupTable) -> DataFrame:
    return filter_by_id_ranges(stored_df, ids.table, "txn_id").join(
        ids.hinted, "txn_id", "left_semi"
    )


def _filter_newer_changes(change_feed: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each transaction's latest change if it is newer than every stored version."""
    matched_df = _filter_by_txn_ids(
        stored_df, LookupTable.of_stored(change_feed.select("txn_id"))
    )
    stored_versions_df = matched_df.groupBy("txn_id").agg(
        F.max("change_id").alias("old_change"),
        bool_or(col("outcome") != "inserted").alias("was_in_original"),
    )
    return (
        get_latest_changes(change_feed)
        .join(stored_versions_df, "txn_id", "left")
        .filter(col("old_change").isNull() | (col("change_id") > col("old_change")))
        .withColumn(
            "outcome", when(col("was_in_original"), "updated").otherwise("inserted")
        )
        .select(*stored_df.columns)
    )
