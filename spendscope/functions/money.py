"""Aggregation and formatting of dollar amounts. Sums use decimals, so row order has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_number,
    lit,
    when,
)

from spendscope.schemas import TOTAL_TYPE


def spend(amount: str = "dollars_obligated", where: Column | None = None) -> Column:
    """Sum the ``amount`` column over the rows matching ``where`` (all rows by default).

    Negative amounts are included and nulls are skipped. Returns 0 if there is nothing to sum.
    """
    total = F.sum(amount if where is None else when(where, col(amount)))
    return coalesce(total, lit(0)).cast(TOTAL_TYPE.simpleString())


def strict_spend(amount: str = "dollars_obligated") -> Column:
    """Sum like `spend`, but return null if any amount is null."""
    return when(count_if(col(amount).isNull()) == 0, spend(amount))


def as_currency(amount: Column) -> Column:
    """Format an amount as a currency string, such as ``$1,234.50`` or ``-$1,234.50``."""
    return concat(
        when(amount < 0, "-$").otherwise("$"), format_number(F.abs(amount), 2)
    )
