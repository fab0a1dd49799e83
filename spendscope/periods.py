"""Date ranges and the standard periods. Fiscal year n ends on 30 September of calendar year n."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

FIRST_FISCAL_MONTH = 10
# Column metadata that marks ``fiscal_year`` as the partition column of a transactions table.
PARTITION_COLUMN_METADATA = {"names_folders": True}


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def fiscal(cls, first_year: int, last_year: int | None = None) -> Period:
        """Create a period covering one fiscal year or an inclusive range of fiscal years."""
        next_start = date(last_year or first_year, FIRST_FISCAL_MONTH, 1)
        return cls(
            date(first_year - 1, FIRST_FISCAL_MONTH, 1), next_start - timedelta(days=1)
        )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``FY2017``, ``FY2014..FY2016`` or ``2013-10-01..2016-09-30``."""
        first, _, last = text.partition("..")
        bounds = (first, last or first)
        if first.startswith("FY"):
            return cls.fiscal(*(int(bound.removeprefix("FY")) for bound in bounds))
        return cls(*(date.fromisoformat(bound) for bound in bounds))

    @property
    def fiscal_years(self) -> range:
        """The fiscal years that overlap the period."""
        first, last = (
            day.year + (day.month >= FIRST_FISCAL_MONTH)
            for day in (self.first, self.last)
        )
        return range(first, last + 1)

    def contains(self, date_col: Column | None = None) -> Column:
        """Check whether ``date_col`` (default ``date_signed``) is in the period; null if it is null."""
        date_col = col("date_signed") if date_col is None else date_col
        return date_col.between(lit(self.first), lit(self.last))

    def of(self, transactions: DataFrame) -> DataFrame:
        """Filter to transactions signed in this period. See `signed_in`."""
        return signed_in(transactions, self)


def signed_in(transactions: DataFrame, *periods: Period) -> DataFrame:
    """Filter to transactions signed in any of the periods.

    The predicate is pushed down to the Parquet scan, with partition pruning if the archive is
    partitioned by fiscal year.
    """
    if any(
        field.metadata == PARTITION_COLUMN_METADATA for field in transactions.schema
    ):
        years = sorted({year for period in periods for year in period.fiscal_years})
        partition_col = col("fiscal_year")
        transactions = transactions.filter(
            partition_col.isin(years) | partition_col.isNull()
        )
    return transactions.filter(reduce(or_, (period.contains() for period in periods)))


TRAINING_PERIOD = Period.fiscal(2014, 2016)
TEST_PERIOD = Period.fiscal(2017)
ARCHIVE_YEARS = Period.fiscal(2013, 2017)
LEGACY_YEARS = Period.fiscal(2012, 2017)
