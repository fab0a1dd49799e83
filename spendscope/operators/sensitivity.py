"""Sensitivity of addressable markets to the choice of periods, signatures and thresholds.

Each report compares all of its scenarios in a single pass over the cleaned transactions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    sequence,
)

from spendscope.functions.dates import fiscal_year
from spendscope.functions.money import spend
from spendscope.functions.signatures import CODE_COLUMNS
from spendscope.operators.ledger import (
    sum_over_signature,
    build_ledger,
    is_served,
    aggregate_trained_contracts,
    roll_up,
    sum_counts,
    with_market,
)
from spendscope.operators.matrix import fill_injection_keys
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.workspace import materialize


def backtest(
    transactions: DataFrame, years: range, training_years: int = 3
) -> DataFrame:
    """Compute, per fiscal year, how much of each contract's spend the preceding years predicted."""
    yearly_totals = (
        Period.fiscal(years[0] - training_years, years[-1])
        .of(transactions)
        .groupBy("contract_name", "addkey", fiscal_year().alias("signed_in"))
        .agg(count("*").alias("n_rows"), spend().alias("amount"))
    )
    # A year's totals are test data for that year and training data for the next `training_years`.
    signed_year = col("signed_in")
    test_year = col("fiscal_year")
    target_years = sequence(signed_year, signed_year + training_years)
    ledger = (
        yearly_totals.withColumn("fiscal_year", explode(target_years))
        .filter(test_year.isin(list(years)))
        .groupBy("fiscal_year", "contract_name", "addkey")
        .agg(
            sum_counts("n_rows", where=signed_year < test_year).alias("training_rows"),
            spend("amount", where=signed_year == test_year).alias("test_spend"),
        )
    )
    return aggregate_trained_contracts(
        with_market(ledger, within=["fiscal_year"]),
        within=["fiscal_year"],
        actual_obligations=spend("test_spend"),
        addressable_market=spend("market"),
        foreseen_obligations=spend("test_spend", where=is_served()),
    )


def market_with_injections(
    transactions: DataFrame,
    injections: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Compute the market of each contract in ``injections`` before and after signature injection."""
    injected_keys = fill_injection_keys(injections).select(
        "contract_name", "addkey", lit(True).alias("injected")
    )
    ledger = roll_up(
        build_ledger(transactions, training, test).unionByName(
            injected_keys, allowMissingColumns=True
        ),
        injected=count("injected") > 0,
    )
    is_new = col("injected") & col("addkey").isNotNull() & ~is_served()
    return (
        ledger.withColumn("signature_spend", sum_over_signature("test_spend"))
        .filter(col("contract_name").isNotNull())
        .groupBy("contract_name")
        .agg(
            bool_or("injected").alias("injected"),
            count_if(is_new).alias("new_keys"),
            spend("signature_spend", where=is_served()).alias("market_before"),
            spend("signature_spend", where=is_served() | is_new).alias("market_after"),
        )
        .filter("injected")
        .drop("injected")
    )


def market_by_threshold(
    transactions: DataFrame,
    thresholds_per_million: Iterable[int] = (0, 100, 1000, 10000),
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Compute each contract's market at each minimum signature frequency.

    Thresholds are expressed as occurrences per million test transactions.
    """
    ledger = materialize(build_ledger(transactions, training, test))
    total_rows = ledger.agg(F.sum("test_rows").cast("decimal(20,0)")).scalar()
    scaled_rows = sum_over_signature("test_rows").cast("decimal(20,0)") * 1_000_000
    candidates = (
        with_market(ledger)
        .withColumn("scaled_rows", scaled_rows)
        .withColumn(
            "min_per_million", explode(lit(sorted(set(thresholds_per_million))))
        )
        .withColumn(
            "kept",
            is_served() & (col("scaled_rows") >= col("min_per_million") * total_rows),
        )
    )
    return aggregate_trained_contracts(
        candidates,
        within=["min_per_million"],
        kept_keys=count_if("kept"),
        addressable_market=spend("market", where=col("kept")),
    )


def market_by_granularity(
    transactions: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Compute each contract's market by product code, product and industry, and full signature."""
    product, industry = (col(code) for code in CODE_COLUMNS)
    keys = {
        "product_market": product,
        # The length prefix avoids collisions between code pairs that concatenate to the same string.
        "product_industry_market": concat(length(product), lit(":"), product, industry),
        "full_market": col("addkey"),
    }
    ledgers = build_ledger(
        transactions, training, test, by=("addkey", *CODE_COLUMNS)
    ).select(
        "contract_name",
        "training_rows",
        "test_rows",
        "test_spend",
        posexplode(array(*keys.values())).alias("grain", "addkey"),
    )
    return aggregate_trained_contracts(
        with_market(roll_up(ledgers, by=("grain", "addkey")), within=["grain"]),
        **{
            name: spend("market", where=col("grain") == grain)
            for grain, name in enumerate(keys)
        },
    )
