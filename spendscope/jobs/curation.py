"""Portfolio curation: drop rare signatures and add those supplied manually by analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from spendscope.functions.money import spend
from spendscope.operators.ledger import sum_counts
from spendscope.operators.matrix import (
    MATRIX_COLUMNS,
    filter_addressable,
    append_injections,
)
from spendscope.operators.portfolio import Portfolio, is_managed_by
from spendscope.operators.prepare import clean
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.sources.injections import read_injections
from spendscope.sources.store import Release, TableStore
from spendscope.sources.tables import read_transactions
from spendscope.workspace import materialize

MIN_PROPORTION = 0.001


def curate_portfolio(
    archive_path: str,
    injections_path: str,
    store: TableStore,
    agency: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    min_proportion: float = MIN_PROPORTION,
) -> DataFrame:
    """Publish an agency's ``master_matrix``, ``matching_transactions`` and ``report``.

    Returns the report. A learned signature is kept if its ``proportion`` of all test rows is at
    least ``min_proportion``; signatures injected from the CSV file are always kept. Each
    transaction is stored once even if it matches several contracts; use
    `get_contract_transactions` to filter to one contract.
    """
    injections_df = read_injections(store.spark, injections_path)
    transactions = clean(read_transactions(store.spark, archive_path))
    portfolio = Portfolio.select(transactions, is_managed_by(agency), training, test)
    curated_df = materialize(
        _build_curated_matrix(portfolio, injections_df, min_proportion)
    )
    with store.publish() as release:
        release.write(
            "master_matrix", curated_df.select(*MATRIX_COLUMNS, "origin", "proportion")
        )
        release.write(
            "matching_transactions",
            filter_addressable(test.of(transactions), curated_df),
        )
        release.write("report", _build_report(portfolio, curated_df))
    return release.read("report")


def get_contract_transactions(release: Release, contract: str) -> DataFrame:
    """Return the test transactions that match the curated signatures of ``contract``."""
    contract_matrix_df = release.read("master_matrix").filter(
        col("contract_name") == contract
    )
    return filter_addressable(release.read("matching_transactions"), contract_matrix_df)


def _build_curated_matrix(
    portfolio: Portfolio, injections_df: DataFrame, min_proportion: float
) -> DataFrame:
    """Return the retained matrix rows with test-period ``key_rows`` and ``key_spend`` per key."""
    ledger_df = portfolio.ledger
    key_totals_df = ledger_df.groupBy("addkey").agg(
        sum_counts("test_rows").alias("key_rows"),
        spend("test_spend").alias("key_spend"),
    )
    total_test_rows = ledger_df.agg(F.sum("test_rows")).scalar()
    portfolio_injections_df = injections_df.join(
        portfolio.contracts, "contract_name", "left_semi"
    )
    return (
        append_injections(portfolio.matrix(), portfolio_injections_df)
        .dropna(subset="addkey")
        .distinct()
        .join(key_totals_df, "addkey", "left")
        .withColumn("proportion", zeroifnull(try_divide("key_rows", total_test_rows)))
        .filter((col("origin") == "injected") | (col("proportion") >= min_proportion))
    )


def _build_report(portfolio: Portfolio, curated_df: DataFrame) -> DataFrame:
    key_totals_df = curated_df.select(
        "contract_name", "addkey", "key_rows", "key_spend"
    ).distinct()
    portfolio_ledger_df = portfolio.ledger.join(
        portfolio.contracts, "contract_name", "left_semi"
    )
    return (
        portfolio_ledger_df.select("contract_name", "test_spend")
        .unionByName(key_totals_df, allowMissingColumns=True)
        .groupBy("contract_name")
        .agg(
            count("addkey").alias("n_keys"),
            sum_counts("key_rows").alias("addressable_rows"),
            spend("key_spend").alias("addressable_market"),
            spend("test_spend").alias("actual_obligations"),
        )
    )
