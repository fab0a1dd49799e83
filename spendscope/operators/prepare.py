"""Transaction cleaning, key generation and filtering. None of these operations shuffles data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from spendscope.functions.dates import fiscal_year, parse_day
from spendscope.functions.signatures import (
    FLAG_COLUMNS,
    UNSET_TOKEN,
    encode_flag,
    signature_key,
)
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period, signed_in

_TOKENIZED_METADATA = {"holds_tokens": True}


def fill_flags(transactions: DataFrame) -> DataFrame:
    """Fill null vendor flags with the unset token. Idempotent."""
    return transactions.fillna(UNSET_TOKEN, subset=list(FLAG_COLUMNS))


def recode_flags(transactions: DataFrame) -> DataFrame:
    """Encode the raw vendor flags as tokens.

    Not idempotent: tokens are not valid raw values, so a second call would unset every flag.
    """
    return transactions.withColumns({flag: encode_flag(flag) for flag in FLAG_COLUMNS})


def with_key(rows: DataFrame) -> DataFrame:
    """Add the signature key ``addkey``, using the signature columns as is."""
    return rows.withColumn("addkey", signature_key())


def clean(transactions: DataFrame, keep_flags: bool = False) -> DataFrame:
    """Prepare raw transactions for reporting by recoding vendor flags and adding ``addkey``.

    With ``keep_flags``, flags are treated as already tokenized and only nulls are filled. The
    output flags are marked as tokenized in their column metadata, which Parquet preserves, so
    this function is idempotent.
    """
    is_tokenized = all(
        transactions.schema[flag].metadata == _TOKENIZED_METADATA
        for flag in FLAG_COLUMNS
    )
    tokenized = (
        fill_flags(transactions)
        if keep_flags or is_tokenized
        else recode_flags(transactions)
    )
    tagged_flags = {
        flag: col(flag).alias(flag, metadata=_TOKENIZED_METADATA)
        for flag in FLAG_COLUMNS
    }
    return with_key(tokenized.withColumns(tagged_flags))


def split_periods(
    transactions: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return training and test transactions labeled by ``period``. Rows in both appear twice."""
    period_labels = array(
        when(training.contains(), "training"), when(test.contains(), "test")
    )
    return (
        signed_in(transactions, training, test)
        .withColumn("period", explode(period_labels))
        .dropna(subset="period")
    )


def filter_by_signing_period(
    extract: DataFrame, period: Period, column: str = "signeddate"
) -> DataFrame:
    """Return the rows whose date string parses to a date within ``period``."""
    # The string comparison is redundant with the exact check, but it allows predicate pushdown.
    pushdown_filter = col(column).between(str(period.first), f"{period.last}~")
    return extract.filter(pushdown_filter & period.contains(parse_day(col(column))))


def filter_by_product_codes(
    extract: DataFrame, codes: Iterable[str], column: str = "prod_or_serv_code"
) -> DataFrame:
    """Return the rows whose product code exactly matches one of ``codes``."""
    return extract.filter(col(column).isin(list(codes)))


def with_signing_date(extract: DataFrame, column: str = "signeddate") -> DataFrame:
    """Add ``signed_on``, ``fiscal_year`` and a parse ``status`` of ok, missing or unreadable."""
    raw_date = col(column)
    status = (
        when(col("signed_on").isNotNull(), "ok")
        .when(raw_date.isNull() | (raw_date == ""), "missing")
        .otherwise("unreadable")
    )
    parsed = extract.withColumn("signed_on", parse_day(raw_date))
    return parsed.withColumns(
        {"fiscal_year": fiscal_year("signed_on"), "status": status}
    )
