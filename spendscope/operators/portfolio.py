"""Portfolios: sets of contracts, each reported with its actual spend and its addressable market.

A *selector* is a predicate on transactions. A contract belongs to the portfolio if any of its
training transactions matches; its signatures then come from all of its training transactions.
Transactions must be cleaned (see `spendscope.operators.prepare.clean`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from spendscope.functions.dates import fiscal_year
from spendscope.functions.money import spend, strict_spend
from spendscope.functions.signatures import SIGNATURE_COLUMNS
from spendscope.operators.joins import LookupTable
from spendscope.operators.ledger import (
    sum_over_signature,
    build_ledger,
    is_served,
    has_training_rows,
    roll_up,
    sum_counts,
    with_market,
)
from spendscope.operators.matrix import build_signature_matrix
from spendscope.operators.prepare import with_key
from spendscope.periods import ARCHIVE_YEARS, TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.workspace import materialize, create_local_df


def is_managed_by(agency: str) -> Column:
    """Return a selector for contracts managed by ``agency``."""
    return col("managing_agency") == agency


def is_best_in_class() -> Column:
    """Return a selector for contracts that have an official best-in-class name."""
    return col("official_bic_contract").isNotNull()


def build_portfolio_ledger(
    transactions: DataFrame,
    selector: Column,
    training: Period,
    test: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build and materialize the ledger that all of a portfolio's tables derive from."""
    ledger = build_ledger(
        transactions,
        training,
        test,
        by=(*SIGNATURE_COLUMNS, *by),
        selected=bool_or(training.contains() & selector),
        missing_amounts=count_if(test.contains() & col("dollars_obligated").isNull()),
    )
    return with_key(materialize(ledger))


@dataclass(frozen=True)
class Portfolio:
    """A set of contracts and the materialized ledger of all transactions.

    The transactions are scanned once, regardless of the number of contracts.
    """

    contracts: DataFrame
    ledger: DataFrame

    @classmethod
    def select(
        cls,
        transactions: DataFrame,
        selector: Column,
        training: Period = TRAINING_PERIOD,
        test: Period = TEST_PERIOD,
    ) -> Portfolio:
        """Build a portfolio of the contracts that match ``selector``."""
        return cls.from_ledger(
            build_portfolio_ledger(transactions, selector, training, test)
        )

    @classmethod
    def of_contract(
        cls,
        transactions: DataFrame,
        name: str,
        training: Period = TRAINING_PERIOD,
        test: Period = TEST_PERIOD,
    ) -> Portfolio:
        """Build a portfolio for a single contract, even if it has no transactions."""
        spark = transactions.sparkSession
        contracts = create_local_df(spark, "contract_name string", contract_name=[name])
        return cls(
            contracts, build_portfolio_ledger(transactions, lit(False), training, test)
        )

    @classmethod
    def from_ledger(cls, ledger: DataFrame) -> Portfolio:
        """Build a portfolio of the contracts selected in a `build_portfolio_ledger` result."""
        return cls(_select_contracts(ledger, col("selected")), ledger)

    def matrix(self) -> DataFrame:
        """Return the master matrix: the training signatures of every contract in the portfolio."""
        training_ledger = self.ledger.filter(has_training_rows())
        return build_signature_matrix(
            training_ledger.join(self.contracts, "contract_name", "left_semi")
        )

    def report(self, strict: bool = False) -> DataFrame:
        """Return each contract's test-period ``actual_obligations`` and ``addressable_market``.

        Markets overlap, so they must not be summed across contracts. Actual spend can exceed the
        market because it is not limited to known signatures. Null amounts are ignored; with
        ``strict``, any total that includes one is null.
        """
        ledger = with_market(
            roll_up(self.ledger, own_gaps=sum_counts("missing_amounts"))
        )
        actual = spend("test_spend")
        market = spend("market")
        if strict:
            ledger = ledger.withColumn("all_gaps", sum_over_signature("own_gaps"))
            actual = when(sum_counts("own_gaps") == 0, actual)
            market = when(sum_counts("all_gaps", where=is_served()) == 0, market)
        return (
            ledger.unionByName(
                self.contracts.withColumn("listed", lit(True)), allowMissingColumns=True
            )
            .groupBy("contract_name")
            .agg(
                bool_or("listed").alias("listed"),
                actual.alias("actual_obligations"),
                market.alias("addressable_market"),
            )
            .filter("listed")
            .drop("listed")
        )


def portfolio_signatures(
    training_df: DataFrame, selector: Column, by: Sequence[str] = ("addkey",)
) -> DataFrame:
    """Count ``training_rows`` per selected contract and ``by``, for jobs with no test period."""
    counts = materialize(
        training_df.filter(col("contract_name").isNotNull())
        .groupBy("contract_name", *by)
        .agg(count("*").alias("training_rows"), bool_or(selector).alias("selected"))
    )
    contracts = _select_contracts(counts, col("selected"))
    return counts.join(contracts, "contract_name", "left_semi").drop("selected")


def report_by_fiscal_year(
    transactions: DataFrame, selector: Column, period: Period = ARCHIVE_YEARS
) -> DataFrame:
    """Return the portfolio report per fiscal year of ``period``, trained on the entire period."""
    ledger = _build_yearly_ledger(
        transactions, period, period, ["addkey"], {"selected": selector}
    )
    return _build_yearly_report(
        ledger, _select_contracts(ledger, col("selected")), period
    )


def build_yearly_portfolios(
    transactions: DataFrame,
    selectors: Mapping[str, Column],
    training: Period,
    test: Period,
) -> tuple[DataFrame, DataFrame]:
    """Build each named ``portfolio``'s master matrix and yearly ``test`` report in a single scan.

    Vendor flags are used as is, whether or not the transactions were cleaned.
    """
    indicators = {f"in_{i}": selector for i, selector in enumerate(selectors.values())}
    ledger = with_key(
        _build_yearly_ledger(
            transactions, training, test, SIGNATURE_COLUMNS, indicators
        )
    )
    portfolio_names = array(
        *(when(col(column), name) for column, name in zip(indicators, selectors))
    )
    exploded = ledger.select(
        explode(portfolio_names).alias("portfolio"), "contract_name"
    )
    members = materialize(exploded.dropna().distinct())
    matrix = build_signature_matrix(ledger.filter(has_training_rows()))
    report = _build_yearly_report(
        ledger, members.select("contract_name").distinct(), test
    )
    return tuple(
        table.join(members, "contract_name").select("portfolio", *table.columns)
        for table in (matrix, report)
    )


def count_by_contract_designation(
    transactions: DataFrame, designation_col: str
) -> DataFrame:
    """Count rows per ``designation_col`` value and contract, excluding nulls in either column."""
    keys_not_null = col(designation_col).isNotNull() & col("contract_name").isNotNull()
    return (
        transactions.filter(keys_not_null)
        .groupBy(designation_col, "contract_name")
        .agg(count("*").alias("n_rows"))
    )


def obligations_by_contract(transactions: DataFrame) -> DataFrame:
    """Sum each contract's spend in two ways: ignoring null amounts and propagating them."""
    return (
        transactions.filter(col("contract_name").isNotNull())
        .groupBy("contract_name")
        .agg(
            count("*").alias("n_rows"),
            spend().alias("actual_obligations"),
            strict_spend().alias("strict_obligations"),
        )
    )


def suggest_contracts(purchases: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add the eligible contract count (``n_eligible``) and ``suggested_contract`` to each purchase.

    ``signatures`` comes from `portfolio_signatures`. The suggestion is the contract with the most
    training rows for the purchase's signature, with ties broken by ascending name.
    """
    top_contract = F.min(struct(-col("training_rows"), "contract_name"))
    suggestions = signatures.groupBy("addkey").agg(
        count("*").alias("n_eligible"),
        top_contract["contract_name"].alias("suggested_contract"),
    )
    enriched = LookupTable.of(suggestions).join(
        purchases, ["addkey"], spread_by=["txn_id"]
    )
    return enriched.fillna(0, subset="n_eligible")


def _build_yearly_ledger(
    transactions: DataFrame,
    training: Period,
    test: Period,
    by: Sequence[str],
    selectors: Mapping[str, Column],
) -> DataFrame:
    selector_aggs = {
        name: bool_or(training.contains() & selector)
        for name, selector in selectors.items()
    }
    with_test_year = transactions.withColumn(
        "test_year", when(test.contains(), fiscal_year())
    )
    ledger = build_ledger(
        with_test_year, training, test, by=(*by, "test_year"), **selector_aggs
    )
    return materialize(ledger.withColumnRenamed("test_year", "fiscal_year"))


def _build_yearly_report(
    ledger: DataFrame, contracts: DataFrame, test: Period
) -> DataFrame:
    contract_ledger = ledger.join(contracts, "contract_name", "left_semi")
    signature_markets = ledger.groupBy("addkey", "fiscal_year").agg(
        spend("test_spend").alias("market")
    )
    served = (
        contract_ledger.filter(has_training_rows())
        .select("contract_name", "addkey")
        .distinct()
    )
    year_spine = contracts.withColumn(
        "fiscal_year", explode(lit(list(test.fiscal_years)))
    )
    return (
        year_spine.unionByName(contract_ledger, allowMissingColumns=True)
        .unionByName(served.join(signature_markets, "addkey"), allowMissingColumns=True)
        .dropna(subset="fiscal_year")
        .groupBy("contract_name", "fiscal_year")
        .agg(
            spend("test_spend").alias("actual_obligations"),
            spend("market").alias("addressable_market"),
        )
    )


def _select_contracts(df: DataFrame, condition: Column) -> DataFrame:
    has_contract = col("contract_name").isNotNull()
    return df.filter(condition & has_contract).select("contract_name").distinct()
