"""Purchase signatures: composite keys of product code, industry code and vendor flags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

# Maps each vendor flag to (raw value meaning true, token used in the signature key).
FLAG_TOKENS = {
    "sbg_flag": ("Y", "SBG"),
    "women_owned_flag": ("YES", "WO"),
    "veteran_owned_flag": ("YES", "VO"),
    "minority_owned_business_flag": ("YES", "MB"),
    "foreign_government": ("YES", "FG"),
}
UNSET_TOKEN = "FALSE"

CODE_COLUMNS = ("product_or_service_code", "naics_code")
FLAG_COLUMNS = tuple(FLAG_TOKENS)
SIGNATURE_COLUMNS = (*CODE_COLUMNS, *FLAG_COLUMNS)


def encode_flag(flag: str, raw_value: Column | None = None) -> Column:
    """Encode ``raw_value`` (by default the column named ``flag``) as the flag's token.

    Matching is exact: nulls, other spellings and already encoded tokens are all treated as unset.
    """
    true_value, token = FLAG_TOKENS[flag]
    raw_value = col(flag) if raw_value is None else raw_value
    return when(raw_value == true_value, token).otherwise(UNSET_TOKEN)


def signature_key(columns: Sequence[str] = SIGNATURE_COLUMNS) -> Column:
    """Concatenate ``columns`` with underscores. Any null gives a null key, which never matches."""
    exprs = [expr for name in columns for expr in (lit("_"), col(name))]
    return concat(*exprs[1:])
