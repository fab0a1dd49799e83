"""Running totals over a stream of new transactions.

Spark's state store holds one row per group, and each batch is pre-aggregated before the shuffle.
Only the groups that a batch updates are written, so read these tables with `read_current_rows`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from spendscope.learning.cohort import DRUG_PURCHASES, Cohort
from spendscope.operators.prepare import clean
from spendscope.sources.deltas import upsert
from spendscope.sources.store import TableStore
from spendscope.streaming.batches import StreamJob


def maintain_matrix(transactions: DataFrame, store: TableStore) -> StreamJob:
    """Maintain ``matrix``: the row count and first and last signing dates per contract and key."""
    keys = ["contract_name", "addkey"]
    matrix = (
        clean(transactions)
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(
            count("*").alias("total"),
            F.min("date_signed").alias("first_date"),
            F.max("date_signed").alias("last_date"),
        )
    )
    return StreamJob(
        matrix, store, lambda release, df: upsert(release, "matrix", df, keys)
    )


def maintain_monthly_spend(
    transactions: DataFrame, store: TableStore, cohort: Cohort = DRUG_PURCHASES
) -> StreamJob:
    """Maintain ``monthly_spend``: the cohort's total and labelled row counts and spend by month."""
    dated = transactions.filter(col("date_signed").isNotNull())
    monthly_spend = cohort.spend_by(
        dated, trunc("date_signed", "month").alias("month_start")
    )
    return StreamJob(
        monthly_spend,
        store,
        lambda release, df: upsert(release, "monthly_spend", df, ["month_start"]),
    )
