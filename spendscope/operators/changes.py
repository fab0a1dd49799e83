"""Apply a change feed of late-arriving and corrected transactions.

Each change contains the full new version of a transaction. The highest ``change_id`` per
``txn_id`` is kept regardless of arrival order, and duplicate changes are applied only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from spendscope.operators.joins import LookupTable
from spendscope.operators.portfolio import Portfolio, build_portfolio_ledger
from spendscope.operators.prepare import clean
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.schemas import TRANSACTION_COLUMNS
from spendscope.sources.deltas import get_latest_records


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each transaction."""
    return get_latest_records(feed, ["txn_id"], "change_id")


def restate_portfolio(
    archive: DataFrame,
    feed: DataFrame,
    selector: Column,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> tuple[Portfolio, DataFrame]:
    """Return the updated portfolio and its report, with a ``market_change`` for each contract.

    Either input may be raw or cleaned. A single ledger tracks unchanged, superseded and upserted
    rows separately, so one scan of the archive yields the markets before and after the changes.
    """
    archive = clean(archive).select(*TRANSACTION_COLUMNS, "addkey")
    feed = clean(feed)
    changed_ids = LookupTable.of(
        feed.select("txn_id", lit(True).alias("replaced")).distinct()
    )
    existing_rows = archive.join(changed_ids.hinted, "txn_id", "left").select(
        *archive.columns,
        when(col("replaced"), "before").otherwise("both").alias("valid")
    )
    upserts = get_latest_changes(feed).select(
        *archive.columns, lit("after").alias("valid")
    )
    ledger = build_portfolio_ledger(
        existing_rows.unionByName(upserts), selector, training, test, by=["valid"]
    )

    after = Portfolio.from_ledger(ledger.filter(col("valid") != "before"))
    before = Portfolio(after.contracts, ledger.filter(col("valid") != "after"))
    previous_markets = before.report().select(
        "contract_name", col("addressable_market").alias("earlier")
    )
    report = (
        after.report()
        .join(previous_markets, "contract_name")
        .withColumn("market_change", col("addressable_market") - col("earlier"))
        .drop("earlier")
    )
    return after, report
