"""The ledger: transactions aggregated by contract and signature, used as input to market reports.

A contract *serves* a signature if it has a training transaction with that signature. Its
*addressable market* is the test-period spend on the signatures it serves, across all contracts.

Building the ledger is a report's only scan of the transactions. Rows are partially aggregated
before the shuffle, so even a signature with a third of all rows reduces to one row per contract.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from spendscope.functions.money import spend
from spendscope.periods import Period, signed_in


def build_ledger(
    transactions: DataFrame,
    training: Period,
    test: Period,
    by: Sequence[str] = ("addkey",),
    **measures: Column,
) -> DataFrame:
    """Aggregate transactions by ``contract_name`` (including null) and the ``by`` columns.

    The result has ``training_rows``, ``test_rows``, ``test_spend`` and any extra ``measures``.
    """
    return (
        signed_in(transactions, training, test)
        .groupBy("contract_name", *by)
        .agg(
            count_if(training.contains()).alias("training_rows"),
            count_if(test.contains()).alias("test_rows"),
            spend(where=test.contains()).alias("test_spend"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )


def roll_up(
    ledger: DataFrame, by: Sequence[str] = ("addkey",), **measures: Column
) -> DataFrame:
    """Aggregate a ledger to a coarser grain."""
    return ledger.groupBy("contract_name", *by).agg(
        sum_counts("training_rows").alias("training_rows"),
        sum_counts("test_rows").alias("test_rows"),
        spend("test_spend").alias("test_spend"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def sum_counts(count_col: str, where: Column | None = None) -> Column:
    """Sum ``count_col`` over the rows that match ``where``, returning 0 if there are none."""
    return coalesce(
        F.sum(count_col if where is None else when(where, col(count_col))), lit(0)
    )


def has_training_rows() -> Column:
    """Return whether a ledger row has a non-null contract and any training transactions."""
    return col("contract_name").isNotNull() & (col("training_rows") > 0)


def is_served() -> Column:
    """Return whether a ledger row's contract serves its signature. Always false for a null key."""
    return has_training_rows() & col("addkey").isNotNull()


def sum_over_signature(measure: Column | str, within: Sequence[str] = ()) -> Column:
    """Sum ``measure`` over a window partitioned by signature (at most one row per contract)."""
    return F.sum(measure).over(Window.partitionBy("addkey", *within))


def with_market(ledger: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``market``: the signature's total test spend if the row's contract serves it, else null.

    ``within`` lists extra partition columns, for a DataFrame that contains multiple ledgers.
    """
    return ledger.withColumn(
        "market", when(is_served(), sum_over_signature("test_spend", within))
    )


def aggregate_trained_contracts(
    ledger: DataFrame, within: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Compute ``measures`` for each contract that has training transactions."""
    return (
        ledger.groupBy("contract_name", *within)
        .agg(
            bool_or(has_training_rows()).alias("_trained"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .filter("_trained")
        .drop("_trained")
    )
