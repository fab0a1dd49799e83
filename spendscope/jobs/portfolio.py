"""Jobs that publish portfolio reports and maintain the master matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spendscope.functions.money import as_currency
from spendscope.functions.signatures import SIGNATURE_COLUMNS
from spendscope.jobs.ingest import write_export
from spendscope.operators.changes import restate_portfolio
from spendscope.operators.matrix import MATRIX_COLUMNS
from spendscope.operators.portfolio import (
    Portfolio,
    is_best_in_class,
    is_managed_by,
    portfolio_signatures,
    build_yearly_portfolios,
)
from spendscope.operators.prepare import with_key
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.sources.delimited import EXPORT_FORMAT, FileNameExtractor, read_lines
from spendscope.sources.files import base_name, fingerprint
from spendscope.sources.store import Release, TableStore
from spendscope.sources.tables import read_transactions

REPORTED_COLUMNS = (
    "date_signed",
    "dollars_obligated",
    "contract_name",
    "managing_agency",
    "official_bic_contract",
    *SIGNATURE_COLUMNS,
)


def publish_portfolio(portfolio: Portfolio, store: TableStore) -> DataFrame:
    """Overwrite ``contracts``, ``master_matrix`` and ``report``; return the report."""
    with store.publish() as release:
        _write_portfolio(release, portfolio, portfolio.report())
    return release.read("report")


def publish_master_matrix(
    training: DataFrame, selector: Column, store: TableStore
) -> DataFrame:
    """Rebuild ``master_matrix`` from the cleaned training transactions and return it."""
    matrix_df = with_key(portfolio_signatures(training, selector, by=SIGNATURE_COLUMNS))
    with store.publish() as release:
        release.write("master_matrix", matrix_df.select(*MATRIX_COLUMNS))
    return release.read("master_matrix")


def add_contract(
    transactions: DataFrame,
    contract: str,
    store: TableStore,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Upsert one contract's signatures into ``master_matrix`` and return its one-row report.

    The contract's existing rows are replaced and other contracts are unchanged.
    ``addressable_text`` is the addressable market formatted as currency.
    """
    portfolio = Portfolio.of_contract(transactions, contract, training, test)
    with store.publish() as release:
        matrix_df = portfolio.matrix()
        if "master_matrix" in release:
            is_other_contract = ~col("contract_name").eqNullSafe(contract)
            matrix_df = (
                release.read("master_matrix")
                .filter(is_other_contract)
                .unionByName(matrix_df)
            )
        release.write("master_matrix", matrix_df)
    addressable_market = col("addressable_market")
    return portfolio.report().withColumn(
        "addressable_text", as_currency(addressable_market)
    )


def refresh_portfolio(
    archive_df: DataFrame,
    change_feed: DataFrame,
    selector: Column,
    store: TableStore,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Apply ``change_feed`` to the raw archive and publish the same tables as `publish_portfolio`.

    The report also includes each contract's ``market_change``. The job is idempotent because its
    output depends only on the two inputs.
    """
    portfolio, report_df = restate_portfolio(
        archive_df, change_feed, selector, training, test
    )
    with store.publish() as release:
        _write_portfolio(release, portfolio, report_df)
    return release.read("report")


def report_from_exports(
    path: str,
    store: TableStore,
    agency: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    name_extractor: FileNameExtractor = base_name,
) -> DataFrame:
    """Build and return an agency's portfolio report from raw export files.

    The tables of `write_export` and `publish_portfolio` are published atomically. A restart with
    the same files and periods skips parsing if the interrupted run had completed it.
    """
    spark = store.spark
    with store.publish() as release:
        release.step(
            "ingest",
            depends_on=[fingerprint(spark, path), training, test],
            build=lambda: write_export(
                release,
                read_lines(spark.read, path, EXPORT_FORMAT, name_extractor),
                training,
                test,
            ),
        )
        transactions = release.read("transactions", parts=["training", "test", "both"])
        portfolio = Portfolio.select(
            transactions, is_managed_by(agency), training, test
        )
        _write_portfolio(release, portfolio, portfolio.report())
    return release.read("report")


def report_from_archive(
    path: str, store: TableStore, agency: str, training: Period, test: Period
) -> DataFrame:
    """Publish ``master_matrix`` and ``report`` from an archive whose flags are already encoded.

    Both tables cover two portfolios: ``managed`` (the agency's contracts) and ``bic``
    (best-in-class contracts). Returns the report, which has a row for every fiscal year of
    ``test``. Flags are neither recoded nor imputed, so a null flag gives its transaction a null
    key. ``path`` is either Parquet data or the output directory of
    `spendscope.jobs.ingest.ingest_export`.
    """
    source_release = TableStore(store.spark, path).latest()
    if "transactions" in source_release:
        transactions = source_release.read("transactions")
    else:
        transactions = read_transactions(store.spark, path, REPORTED_COLUMNS)
    selectors = {"managed": is_managed_by(agency), "bic": is_best_in_class()}
    matrix_df, report_df = build_yearly_portfolios(
        transactions, selectors, training, test
    )
    with store.publish() as release:
        release.write("master_matrix", matrix_df)
        release.write("report", report_df)
    return release.read("report")


def _write_portfolio(
    release: Release, portfolio: Portfolio, report_df: DataFrame
) -> None:
    release.write("master_matrix", portfolio.matrix())
    release.write("report", report_df)
    release.define("contracts", of="report", parts=None, columns=["contract_name"])
