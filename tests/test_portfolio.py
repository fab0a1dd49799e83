from decimal import Decimal

import pytest

from spendscope.jobs.portfolio import add_contract, publish_portfolio, refresh_portfolio
from spendscope.jobs.rolling_matrix import roll_forward, publish_matrix
from spendscope.operators.matrix import (
    filter_addressable,
    build_signature_matrix,
    with_proportion,
)
from spendscope.operators.portfolio import Portfolio, is_best_in_class, is_managed_by
from spendscope.operators.prepare import clean
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD
from spendscope.schemas import CHANGE_SCHEMA
from tests.support import (
    DEFAULT_ADDRESSABILITY_KEY,
    create_df,
    collect_sorted_rows,
    stopped_before_publishing,
    make_transaction,
)

SMALL_BUSINESS = {"sbg_flag": "Y"}
PAPER_PRODUCT = {
    "product_or_service_code": "7510",
    "naics_code": "424120",
    "women_owned_flag": "YES",
}
OTHER_PRODUCT = {"product_or_service_code": "9999"}
GSA = {"managing_agency": "GSA"}

ROWS = [
    make_transaction(1, "2013-09-30", "1", "A", **GSA, **OTHER_PRODUCT),
    make_transaction(2, "2013-10-01", "2", "A", **GSA, **SMALL_BUSINESS),
    make_transaction(
        3, "2016-09-30", "4", "A", managing_agency="NASA", **PAPER_PRODUCT
    ),
    make_transaction(
        4, "2015-01-15", "8", "A", **GSA, **SMALL_BUSINESS, women_owned_flag="NO"
    ),
    make_transaction(
        5, "2015-06-01", "16", "B", official_bic_contract="BEST B", **SMALL_BUSINESS
    ),
    make_transaction(6, "2015-06-02", "32", "C", **GSA, naics_code=None),
    make_transaction(
        7,
        "2015-06-03",
        "64",
        None,
        **GSA,
        official_bic_contract="BEST",
        **OTHER_PRODUCT
    ),
    make_transaction(8, "2016-10-01", "100", "A", **SMALL_BUSINESS),
    make_transaction(9, "2017-09-30", "200", None, **PAPER_PRODUCT),
    make_transaction(10, "2017-03-01", "-40", "B", **SMALL_BUSINESS),
    make_transaction(11, "2017-03-02", "800", "A", **OTHER_PRODUCT),
    make_transaction(12, "2017-03-03", "1600", "C", naics_code=None),
    make_transaction(13, "2017-10-01", "3200", "A", **SMALL_BUSINESS),
    make_transaction(14, "2017-03-04", "6400", None, sbg_flag="YES"),
]


@pytest.fixture(scope="module")
def transactions(spark):
    return clean(create_df(spark, ROWS))


def test_publish_replaces_report_matrix_and_contracts_atomically(transactions, store):
    report = publish_portfolio(
        Portfolio.select(transactions, is_managed_by("GSA")), store
    )
    assert collect_sorted_rows(report) == [("A", 900, 260), ("C", 1600, 0)]
    assert collect_sorted_rows(store.read("master_matrix"), "contract_name") == [
        ("A",),
        ("A",),
        ("C",),
    ]

    bic_portfolio = Portfolio.select(transactions, is_best_in_class())
    with stopped_before_publishing():
        publish_portfolio(bic_portfolio, store)
    assert collect_sorted_rows(store.read("contracts")) == [("A",), ("C",)]

    assert collect_sorted_rows(publish_portfolio(bic_portfolio, store)) == [
        ("B", -40, 60)
    ]
    assert collect_sorted_rows(store.read("master_matrix"), "contract_name") == [("B",)]
    assert collect_sorted_rows(store.read("contracts")) == [("B",)]


def test_empty_portfolio_produces_empty_outputs(transactions, store):
    report = publish_portfolio(
        Portfolio.select(transactions, is_managed_by("NOBODY")), store
    )
    assert report.columns == [
        "contract_name",
        "actual_obligations",
        "addressable_market",
    ]
    assert report.isEmpty() and store.read("master_matrix").isEmpty()


def test_strict_report_propagates_null_amounts_to_totals(spark):
    null_amount_rows = [
        make_transaction(20, "2017-01-01", None, **PAPER_PRODUCT),
        make_transaction(21, "2017-01-01", None, "C"),
    ]
    portfolio = Portfolio.select(
        clean(create_df(spark, ROWS + null_amount_rows)), is_managed_by("GSA")
    )
    assert collect_sorted_rows(portfolio.report()) == [("A", 900, 260), ("C", 1600, 0)]
    assert collect_sorted_rows(portfolio.report(strict=True)) == [
        ("A", 900, None),
        ("C", None, 0),
    ]


def test_add_contract_is_idempotent_and_preserves_other_contracts(transactions, store):
    assert collect_sorted_rows(add_contract(transactions, "A", store)) == [
        ("A", 900, 260, "$260.00")
    ]
    assert collect_sorted_rows(add_contract(transactions, "NEW", store)) == [
        ("NEW", 0, 0, "$0.00")
    ]
    add_contract(transactions, "B", store)
    add_contract(transactions, "A", store)
    assert collect_sorted_rows(store.read("master_matrix"), "contract_name") == [
        ("A",),
        ("A",),
        ("B",),
    ]


def test_duplicate_matrix_rows_do_not_duplicate_transactions(transactions):
    matrix = build_signature_matrix(
        TRAINING_PERIOD.of(transactions).filter("contract_name IN ('A', 'C')")
    )
    addressable_df = filter_addressable(
        TEST_PERIOD.of(transactions), matrix.union(matrix)
    )
    assert collect_sorted_rows(addressable_df, "txn_id") == [(8,), (9,), (10,)]


def test_zero_min_proportion_keeps_all_rows_without_transactions(transactions):
    matrix = build_signature_matrix(TRAINING_PERIOD.of(transactions))
    annotated_df = with_proportion(matrix, transactions.filter("txn_id < 0"))
    assert set(collect_sorted_rows(annotated_df, "proportion", "kept")) == {(0.0, True)}


def test_refresh_applies_latest_change_and_is_idempotent(spark, store):
    changes = [
        make_transaction(9, "2017-09-30", "250.50", **PAPER_PRODUCT, change_id=2),
        make_transaction(9, "2017-09-30", "999", **PAPER_PRODUCT, change_id=1),
        make_transaction(6, "2012-01-01", "32", "C", **GSA, change_id=3),
    ]
    archive_df = create_df(spark, ROWS)
    feed_df = create_df(spark, changes * 2, CHANGE_SCHEMA)
    for _ in range(2):
        report = refresh_portfolio(archive_df, feed_df, is_managed_by("GSA"), store)
        assert collect_sorted_rows(report) == [
            ("A", 900, Decimal("310.50"), Decimal("50.50"))
        ]
        assert store.read("master_matrix").count() == 2


def test_roll_forward_is_idempotent(spark, store):
    signed_dates = {
        "OLD": "2014-01-01",
        "STEADY": "2015-01-01",
        "NEW": "2017-01-01",
        "NEXT": "2018-01-01",
    }
    rows = [
        make_transaction(1, signed_date, contract=name)
        for name, signed_date in signed_dates.items()
    ]
    transactions = clean(create_df(spark, rows))
    publish_matrix(transactions, range(2014, 2017), store)

    with stopped_before_publishing():
        roll_forward(transactions, 2017, store)
    assert collect_sorted_rows(store.read("matrix"), "contract_name") == [
        ("OLD",),
        ("STEADY",),
    ]

    for _ in range(2):
        assert collect_sorted_rows(roll_forward(transactions, 2017, store)) == [
            ("NEW", DEFAULT_ADDRESSABILITY_KEY, 0, 1, "added"),
            ("OLD", DEFAULT_ADDRESSABILITY_KEY, 1, 0, "dropped"),
            ("STEADY", DEFAULT_ADDRESSABILITY_KEY, 1, 1, "kept"),
        ]
        assert collect_sorted_rows(store.read("matrix"), "contract_name") == [
            ("NEW",),
            ("STEADY",),
        ]

    roll_forward(transactions, 2018, store)
    assert collect_sorted_rows(store.read("matrix"), "contract_name") == [
        ("NEW",),
        ("NEXT",),
    ]
    with pytest.raises(ValueError, match="already reaches"):
        roll_forward(transactions, 2017, store)
