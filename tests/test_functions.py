from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from spendscope.functions.dates import fiscal_year, parse_day
from spendscope.functions.money import as_currency
from spendscope.functions.numbers import parse_amount, parse_integer
from spendscope.functions.signatures import encode_flag
from spendscope.learning.cohort import DRUG_PURCHASES
from spendscope.operators.prepare import clean, split_periods
from spendscope.periods import Period
from tests.support import columns, create_df, collect_sorted_rows, make_transaction


def assert_maps(spark, function, cases):
    df = columns(spark, given=list(cases))
    assert dict(df.select("given", function(col("given"))).collect()) == cases


def test_parse_day_accepts_only_valid_iso_dates(spark):
    day = date(2016, 9, 30)
    valid = ["2016-09-30", "2016-09-30 23:59:59", "2016-09-30T23:59:59.5-11:00"]
    invalid = [
        "2016/09/30",
        "2015-02-30",
        "2016-9-3",
        "2016",
        " 2016-09-30",
        "0000-01-01",
        "",
    ]
    assert_maps(spark, parse_day, dict.fromkeys(valid, day) | dict.fromkeys(invalid))


def test_fiscal_year_starts_on_october_first(spark):
    assert_maps(
        spark,
        fiscal_year,
        {date(2016, 9, 30): 2016, date(2016, 10, 1): 2017, None: None},
    )


def test_parse_amount_accepts_only_plain_decimals_and_rounds_to_cents(spark):
    valid = {
        "12": "12.00",
        "+.5": "0.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004": "1.00",
    }
    invalid = ["$1,200.00", "(75.00)", "TBD", "1e+05", " 1", "1\n", "-", "9" * 17]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, parse_amount, cases)


def test_parse_amount_accepts_exponents_when_enabled(spark):
    cases = {
        "1e+05": Decimal(100000),
        "-1.5E-2": Decimal("-0.02"),
        "1e99": None,
        "e5": None,
    }
    assert_maps(spark, lambda text: parse_amount(text, allow_exponent=True), cases)


def test_parse_integer_accepts_only_digits_with_optional_sign(spark):
    assert_maps(
        spark,
        parse_integer,
        {"007": 7, "-3": -3, "1.0": None, " 1": None, "9" * 20: None},
    )


def test_as_currency_puts_sign_before_symbol(spark):
    cases = {"1234.50": "$1,234.50", "-1234.50": "-$1,234.50", "0.00": "$0.00"}
    cases["9999999999999999.99"] = "$9,999,999,999,999,999.99"
    assert_maps(
        spark, as_currency, {Decimal(amount): text for amount, text in cases.items()}
    )


def test_encode_flag_requires_exact_raw_value(spark):
    false_cases = dict.fromkeys(["y", "YES", " Y", "SBG", "", None], "FALSE")
    assert_maps(
        spark, lambda raw: encode_flag("sbg_flag", raw), {"Y": "SBG"} | false_cases
    )


def test_addkey_is_null_for_null_code_but_not_for_empty_code(spark):
    rows = [
        make_transaction(1, sbg_flag="Y", foreign_government="YES"),
        make_transaction(2, naics_code=None),
        make_transaction(3, naics_code=""),
    ]
    assert collect_sorted_rows(clean(create_df(spark, rows)), "txn_id", "addkey") == [
        (1, "6505_325412_SBG_FALSE_FALSE_FALSE_FG"),
        (2, None),
        (3, "6505__FALSE_FALSE_FALSE_FALSE_FALSE"),
    ]


def test_label_matches_keyword_as_case_sensitive_substring(spark):
    long_text = "x\n" * 20000 + "VACCINE"
    cases = {"FLU VACCINES": 1, long_text: 1, "vaccine": 0, "VACCINATION": 0, None: 0}
    df = columns(spark, description_of_requirement=list(cases))
    assert dict(df.select("*", DRUG_PURCHASES.label()).collect()) == cases


def test_split_periods_emits_row_for_each_matching_period(spark):
    df = create_df(
        spark, [make_transaction(1, "2015-01-01"), make_transaction(2, "2016-01-01")]
    )
    split_df = split_periods(df, Period.fiscal(2015, 2016), Period.fiscal(2016))
    assert collect_sorted_rows(split_df, "txn_id", "period") == [
        (1, "training"),
        (2, "test"),
        (2, "training"),
    ]


def test_period_parses_fiscal_years_and_date_ranges():
    assert Period.parse("FY2014..FY2016") == Period.parse("2013-10-01..2016-09-30")
    assert Period.parse("FY2017").fiscal_years == range(2017, 2018)
    with pytest.raises(ValueError, match="ends before it starts"):
        Period.parse("FY2017..FY2015")
