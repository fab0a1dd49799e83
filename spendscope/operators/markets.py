"""Addressable market breakdowns, including capture rates, spend leakage and unaddressed spend.

Transactions must be cleaned (see `spendscope.operators.prepare.clean`).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    row_number,
    when,
    zeroifnull,
)

from spendscope.functions.money import spend
from spendscope.functions.signatures import FLAG_COLUMNS, UNSET_TOKEN
from spendscope.operators.ledger import (
    sum_over_signature,
    build_ledger,
    is_served,
    has_training_rows,
    aggregate_trained_contracts,
    roll_up,
    sum_counts,
    with_market,
)
from spendscope.operators.portfolio import is_best_in_class
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.workspace import materialize


def market_by_channel(
    transactions: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Split each contract's market into own, other-contract and no-contract spend.

    ``capture_rate`` is own spend divided by the market, or null if the market is not positive.
    """
    no_contract_spend = when(col("contract_name").isNull(), col("test_spend"))
    ledger = with_market(build_ledger(transactions, training, test))
    totals = aggregate_trained_contracts(
        ledger.withColumn("contractless", sum_over_signature(no_contract_spend)),
        market=spend("market"),
        own_spend=spend("test_spend", where=is_served()),
        no_contract_spend=spend("contractless", where=is_served()),
    )
    market = col("market")
    own_spend = col("own_spend")
    return totals.select(
        "contract_name",
        "own_spend",
        (market - own_spend - col("no_contract_spend")).alias("other_contract_spend"),
        "no_contract_spend",
        when(market > 0, own_spend.cast("double") / market.cast("double")).alias(
            "capture_rate"
        ),
    )


def market_in_category(
    transactions: DataFrame,
    category: Column,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return each contract's market and the portion from transactions that match ``category``."""
    in_category = test.contains() & category
    ledger = build_ledger(
        transactions,
        training,
        test,
        spend_in=spend(where=in_category),
        rows_in=count_if(in_category),
    )
    signature_totals = {
        name: sum_over_signature(name) for name in ("spend_in", "rows_in")
    }
    return aggregate_trained_contracts(
        with_market(ledger).withColumns(signature_totals),
        addressable_market=spend("market"),
        category_market=spend("spend_in", where=is_served()),
        category_rows=sum_counts("rows_in", where=is_served()),
    )


def market_by_vendor_flag(
    transactions: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return actual spend and addressable market with flagged vendors, per contract and ``flag``.

    A ``market_share`` well above ``actual_share`` suggests the contract underuses those vendors.
    """
    flagged = transactions.withColumns(
        {flag: col(flag) != UNSET_TOKEN for flag in FLAG_COLUMNS}
    )
    ledger = with_market(
        build_ledger(flagged, training, test, by=("addkey", *FLAG_COLUMNS))
    )
    id_columns = ["contract_name", "training_rows", "test_spend", "market"]
    is_set = col("is_set")

    def flagged_share(amount_col: str) -> Column:
        total = spend(amount_col).cast("double")
        return when(total > 0, spend(amount_col, where=is_set).cast("double") / total)

    return aggregate_trained_contracts(
        ledger.unpivot(id_columns, list(FLAG_COLUMNS), "flag", "is_set"),
        within=["flag"],
        actual_obligations=spend("test_spend", where=is_set),
        addressable_market=spend("market", where=is_set),
        actual_share=flagged_share("test_spend"),
        market_share=flagged_share("market"),
    )


def market_by_managing_agency(
    transactions: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return each agency's market, both summed over its contracts and deduplicated by signature."""
    ledger = materialize(
        build_ledger(transactions, training, test, by=("addkey", "managing_agency"))
    )
    portfolios = (
        ledger.filter(has_training_rows() & col("managing_agency").isNotNull())
        .select("managing_agency", "contract_name")
        .distinct()
    )
    served = with_market(roll_up(ledger)).filter(is_served())
    signature_markets = (
        served.join(portfolios, "contract_name")
        .groupBy("managing_agency", "addkey")
        .agg(spend("market").alias("summed"), F.max("market").alias("once"))
    )
    return (
        signature_markets.unionByName(portfolios, allowMissingColumns=True)
        .groupBy("managing_agency")
        .agg(
            count("contract_name").alias("n_contracts"),
            spend("summed").alias("summed_market"),
            spend("once").alias("unique_market"),
        )
    )


def top_leakage_by_contract(
    transactions: DataFrame,
    top_n: int = 5,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return each contract's top funding agencies by addressable spend outside that contract."""
    with_test_agency = transactions.withColumn(
        "funding_agency_name", when(test.contains(), col("funding_agency_name"))
    )
    ledger = materialize(
        build_ledger(
            with_test_agency, training, test, by=("addkey", "funding_agency_name")
        )
    )
    served = ledger.filter(is_served()).select("contract_name", "addkey").distinct()
    agency_ledger = ledger.dropna(subset=["addkey", "funding_agency_name"])

    # Leakage is an agency's total spend on the served signatures minus what the contract captured.
    agency_totals = agency_ledger.groupBy("addkey", "funding_agency_name").agg(
        spend("test_spend").alias("amount")
    )
    negated_own_spend = agency_ledger.select(
        "contract_name",
        "addkey",
        "funding_agency_name",
        (-col("test_spend")).alias("amount"),
    )
    leakage = (
        served.join(agency_totals, "addkey")
        .unionByName(served.join(negated_own_spend, ["contract_name", "addkey"]))
        .groupBy("contract_name", "funding_agency_name")
        .agg(spend("amount").alias("leaked_spend"))
        .filter(col("leaked_spend") > 0)
    )
    rank_window = Window.partitionBy("contract_name").orderBy(
        desc("leaked_spend"), "funding_agency_name"
    )
    return (
        leakage.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("contract_name", "position", "funding_agency_name", "leaked_spend")
    )


def unaddressed_spend_by_product(
    transactions: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return test spend per product code served by no contract, and by no best-in-class contract."""
    ledger = materialize(
        build_ledger(
            transactions,
            training,
            test,
            by=("addkey", "product_or_service_code"),
            designated=bool_or(training.contains() & is_best_in_class()),
        )
    )
    bic_contracts = (
        ledger.filter("designated").select("contract_name", "designated").distinct()
    )
    coverage = (
        ledger.filter(is_served())
        .select("contract_name", "addkey")
        .join(bic_contracts, "contract_name", "left")
        .groupBy("addkey")
        .agg(count("designated").alias("bic_contracts"))
    )
    bic_count = col("bic_contracts")
    return (
        ledger.filter(col("test_rows") > 0)
        .join(coverage, "addkey", "left")
        .groupBy("product_or_service_code")
        .agg(
            spend("test_spend").alias("total_spend"),
            spend("test_spend", where=bic_count.isNull()).alias("beyond_any_contract"),
            spend("test_spend", where=zeroifnull(bic_count) == 0).alias("beyond_bic"),
        )
    )
