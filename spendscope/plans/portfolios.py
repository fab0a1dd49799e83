"""Queries that select contracts and report their actual spend and addressable market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendscope.jobs.curation import MIN_PROPORTION, curate_portfolio
from spendscope.jobs.portfolio import (
    add_contract,
    publish_master_matrix,
    publish_portfolio,
    refresh_portfolio,
    report_from_archive,
)
from spendscope.operators import portfolio
from spendscope.operators.portfolio import Portfolio, is_best_in_class, is_managed_by
from spendscope.periods import ARCHIVE_YEARS, TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans.inputs import (
    ARCHIVE_TABLE,
    read_change_feed,
    read_cleaned_archive,
    read_raw_archive,
)
from spendscope.sources.store import TableStore
from spendscope.sources.tables import table_path

DEFAULT_AGENCY = "GSA"
DEFAULT_CONTRACT = "OS3"


def managed_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agency: str = DEFAULT_AGENCY,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Publish the report and master matrix for the contracts that an agency manages."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    agency_portfolio = Portfolio.select(
        transactions, is_managed_by(agency), training, test
    )
    return publish_portfolio(agency_portfolio, TableStore(spark, output_dir))


def bic_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Publish the contract list, report and master matrix for the best-in-class contracts."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    best_in_class_portfolio = Portfolio.select(
        transactions, is_best_in_class(), training, test
    )
    return publish_portfolio(best_in_class_portfolio, TableStore(spark, output_dir))


def strict_portfolio(
    spark: SparkSession,
    data_dir: str,
    agency: str = DEFAULT_AGENCY,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Return an agency's portfolio report, where a total is null if any of its amounts is null."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    agency_portfolio = Portfolio.select(
        transactions, is_managed_by(agency), training, test
    )
    return agency_portfolio.report(strict=True)


def contract_addressable_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: str = DEFAULT_CONTRACT,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Return one contract's report and add its signatures to the stored master matrix."""
    store = TableStore(spark, output_dir)
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return add_contract(transactions, contract, store, training, test)


def master_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agency: str = DEFAULT_AGENCY,
    training: Period = TRAINING_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Publish the training signatures of all contracts that an agency manages."""
    transactions = training.of(read_cleaned_archive(spark, data_dir, keep_flags))
    return publish_master_matrix(
        transactions, is_managed_by(agency), TableStore(spark, output_dir)
    )


def portfolio_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agency: str = DEFAULT_AGENCY,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Apply the change feed and publish an agency's portfolio, with the change in each market."""
    archive = read_cleaned_archive(spark, data_dir, keep_flags)
    change_feed = read_change_feed(spark, data_dir)
    store = TableStore(spark, output_dir)
    return refresh_portfolio(
        archive, change_feed, is_managed_by(agency), store, training, test
    )


def portfolio_by_fiscal_year(
    spark: SparkSession,
    data_dir: str,
    agency: str = DEFAULT_AGENCY,
    period: Period = ARCHIVE_YEARS,
    keep_flags: bool = False,
) -> DataFrame:
    """Return an agency's portfolio report by fiscal year, using the whole period's signatures."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    return portfolio.report_by_fiscal_year(transactions, is_managed_by(agency), period)


def archive_to_portfolio_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agency: str = DEFAULT_AGENCY,
    training_years: Period = ARCHIVE_YEARS,
    test_years: Period = ARCHIVE_YEARS,
    archive: str | None = None,
) -> DataFrame:
    """Publish the yearly reports and matrices for the managed and best-in-class contracts.

    Flags are not recoded. ``archive`` may point to another table or to ``ingest_export`` output.
    """
    path = archive or table_path(data_dir, ARCHIVE_TABLE)
    store = TableStore(spark, output_dir)
    return report_from_archive(path, store, agency, training_years, test_years)


def curated_matrix_to_report(
    spark: SparkSession,
    data_dir: str,
    injections: str,
    output_dir: str | None = None,
    agency: str = DEFAULT_AGENCY,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    minimum: float = MIN_PROPORTION,
) -> DataFrame:
    """Publish a portfolio, dropping rare signatures and adding those in the ``injections`` CSV."""
    path = table_path(data_dir, ARCHIVE_TABLE)
    store = TableStore(spark, output_dir)
    return curate_portfolio(path, injections, store, agency, training, test, minimum)


def managed_contracts(
    spark: SparkSession, data_dir: str, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Count training transactions by managing agency and contract."""
    return portfolio.count_by_contract_designation(
        training.of(read_raw_archive(spark, data_dir)), "managing_agency"
    )


def bic_contracts(
    spark: SparkSession, data_dir: str, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Count training transactions by official best-in-class name and contract."""
    transactions = training.of(read_raw_archive(spark, data_dir))
    return portfolio.count_by_contract_designation(
        transactions, "official_bic_contract"
    )


def contract_totals(
    spark: SparkSession, data_dir: str, test: Period = TEST_PERIOD
) -> DataFrame:
    """Return each contract's actual spend in the test period."""
    return portfolio.obligations_by_contract(test.of(read_raw_archive(spark, data_dir)))


def eligible_bic_contracts(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    keep_flags: bool = False,
) -> DataFrame:
    """Suggest a best-in-class contract for each off-contract purchase in the test period."""
    transactions = read_cleaned_archive(spark, data_dir, keep_flags)
    signatures = portfolio.portfolio_signatures(
        training.of(transactions), is_best_in_class()
    )
    off_contract_purchases = test.of(transactions).filter(col("contract_name").isNull())
    suggestions = portfolio.suggest_contracts(off_contract_purchases, signatures)
    return suggestions.select("txn_id", "n_eligible", "suggested_contract")
