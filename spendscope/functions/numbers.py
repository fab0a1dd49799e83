"""Strict numeric parsers. Malformed strings return null instead of raising or being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from spendscope.schemas import AMOUNT_TYPE

_DECIMAL_PATTERN = r"[+-]?(\d++(\.\d*+)?|\.\d++)"
_EXPONENT_PATTERN = r"([eE][+-]?\d{1,3})?"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint"))


def parse_amount(text: Column, allow_exponent: bool = False) -> Column:
    """Parse a plain signed decimal, rounding to the nearest cent (half away from zero).

    ``$1,200.00`` and ``(75.00)`` return null, as does ``1e+05`` unless ``allow_exponent`` is set.
    """
    pattern = _DECIMAL_PATTERN + (_EXPONENT_PATTERN if allow_exponent else "")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(AMOUNT_TYPE))
