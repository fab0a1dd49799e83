"""Running addressable spend over a change feed in which new versions supersede older ones.

A correction can arrive at any time, so each transaction's contribution is retained indefinitely in
the narrow ``versions`` table rather than in Spark's state store. Each batch appends its versions
and applies the delta to the totals; neither table is recomputed. ``versions`` is clustered by
``txn_id``, so a batch scans only the ID ranges that cover its own transactions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spendscope.functions.money import spend
from spendscope.operators.changes import get_latest_changes
from spendscope.operators.joins import LookupTable
from spendscope.operators.ledger import sum_counts
from spendscope.operators.prepare import clean
from spendscope.periods import TEST_PERIOD, Period
from spendscope.sources.deltas import compact, filter_by_id_ranges
from spendscope.sources.store import Release, TableStore
from spendscope.streaming.batches import StreamJob
from spendscope.workspace import materialize


def maintain_addressable_spend(
    feed: DataFrame,
    signatures: DataFrame,
    store: TableStore,
    period: Period = TEST_PERIOD,
) -> StreamJob:
    """Maintain ``totals``: each contract's addressable row count and spend within ``period``.

    ``signatures`` is a static table of distinct ``contract_name`` and ``addkey`` pairs.
    """
    signatures = materialize(signatures.select("contract_name", "addkey"))
    in_period_key = when(period.contains(), col("addkey")).alias("addkey")
    versions = clean(feed).select(
        "txn_id", "change_id", in_period_key, "dollars_obligated"
    )

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        deltas_by_key = (
            _record_versions(release, get_latest_changes(batch_df))
            .withColumn("amount", col("sign") * col("dollars_obligated"))
            .groupBy("addkey")
            .agg(
                F.sum("sign").alias("addressable_rows"),
                spend("amount").alias("addressable_spend"),
            )
        )
        contributions = signatures.join(deltas_by_key, "addkey", "left").drop("addkey")
        if "totals" in release:
            contributions = contributions.unionByName(release.read("totals"))
        totals = contributions.groupBy("contract_name").agg(
            sum_counts("addressable_rows").alias("addressable_rows"),
            spend("addressable_spend").alias("addressable_spend"),
        )
        release.write("totals", totals)

    return StreamJob(versions, store, apply_batch)


def compact_versions(store: TableStore) -> None:
    """Compact ``versions``, dropping superseded rows. Call only while the stream is stopped."""
    compact(
        store,
        "versions",
        lambda versions: get_latest_changes(versions).orderBy("txn_id"),
    )


def _record_versions(release: Release, incoming: DataFrame) -> DataFrame:
    """Append newer versions. Return them with ``sign`` 1, and the ones they supersede with -1."""
    incoming = materialize(incoming)
    if "versions" not in release:
        return release.append("versions", incoming.orderBy("txn_id")).withColumn(
            "sign", lit(1)
        )

    incoming_ids = LookupTable.of_stored(incoming.select("txn_id"))
    candidates = filter_by_id_ranges(release.read("versions"), incoming, "txn_id")
    history = incoming_ids.join(candidates, ["txn_id"], "left_semi", ["change_id"])
    current = materialize(get_latest_changes(history))

    current_ids = current.select("txn_id", col("change_id").alias("known"))
    is_newer = col("known").isNull() | (col("change_id") > col("known"))
    newer = incoming.join(current_ids, "txn_id", "left").filter(is_newer).drop("known")
    appended = release.append("versions", newer.orderBy("txn_id"))
    superseded = current.join(appended, "txn_id", "left_semi")
    return appended.withColumn("sign", lit(1)).unionByName(
        superseded.withColumn("sign", lit(-1))
    )
