"""Date parsing and fiscal year expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import month, substring, when, year

from spendscope.periods import FIRST_FISCAL_MONTH

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = (
    r"\d\d?:\d\d(:\d\d([.,]\d+)?)?( ?[AaPp][Mm])?( ?([A-Z]{1,5}|[+-]\d\d(:?\d\d)?))?"
)


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates.

    A time after a space or ``T`` is accepted but ignored, so time zones never shift the date.
    """
    is_valid_format = text.rlike(rf"\A{_DATE_PATTERN}([ T]{_TIME_PATTERN})?\z")
    return when(is_valid_format, substring(text, 1, 10).try_cast("date"))


def fiscal_year(day: Column | str = "date_signed") -> Column:
    """Return the fiscal year of ``day``: its calendar year, plus one from October onward."""
    return year(day) + (month(day) >= FIRST_FISCAL_MONTH).cast("int")
