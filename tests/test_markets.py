"""Test the market reports on a small dataset against hand-calculated results.

In the training period, contract A covers industries x and y, and best-in-class contract B covers
y and z. Test-period amounts are powers of two, so each total identifies the transactions it includes.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendscope.operators.sensitivity import market_by_threshold
from spendscope.plans import markets, preparation
from spendscope.plans.inputs import read_cleaned_archive
from spendscope.schemas import LEGACY_SCHEMA
from tests.support import (
    DEFAULT_ADDRESSABILITY_KEY,
    collect_sorted_rows,
    make_transaction,
    write_parquet,
)


def make_training_transaction(txn_id, date_signed, contract, naics_code, **overrides):
    return make_transaction(
        txn_id,
        date_signed,
        "1000",
        contract,
        naics_code=naics_code,
        managing_agency="GSA",
        **overrides,
    )


def make_test_transaction(
    amount, contract, naics_code, funding_agency, vendor, award_id, **overrides
):
    award_fields = {
        "funding_agency_name": funding_agency,
        "vendor_name": vendor,
        "reference_piid": award_id,
    }
    return make_transaction(
        amount,
        "2017-01-01",
        str(amount),
        contract,
        naics_code=naics_code,
        **award_fields,
        **overrides,
    )


ROWS = [
    make_training_transaction(-1, "2014-01-01", "A", "x"),
    make_training_transaction(-2, "2016-01-01", "A", "y"),
    make_training_transaction(-3, "2016-01-01", "B", "y", official_bic_contract="B"),
    make_training_transaction(-4, "2016-01-01", "B", "z", sbg_flag="Y"),
    make_test_transaction(
        1, "A", "x", "NAVY", "V1", "P1", level_1_category_group="GWCM"
    ),
    make_test_transaction(2, "B", "x", "NAVY", "V1", "P2"),
    make_test_transaction(
        4, None, "y", "ARMY", "V2", "P3", level_1_category_group="GWCM"
    ),
    make_test_transaction(8, "A", "y", "NAVY", "V2", "P3"),
    make_test_transaction(16, "B", "z", "ARMY", "V3", None, sbg_flag="Y"),
    make_test_transaction(32, "A", "unserved", "ARMY", "V4", "P4"),
    make_test_transaction(64, None, "x", "ARMY", "V5", "P5", sbg_flag="Y"),
    make_test_transaction(
        128, None, "x", "ARMY", "V6", "P6", product_or_service_code="7510"
    ),
]

EXPECTED = {
    markets.addressable_by_channel: [("A", 9, 2, 4, 9 / 15), ("B", 16, 8, 4, 16 / 28)],
    markets.category_addressable_market: [("A", 15, 5, 2), ("B", 28, 4, 1)],
    markets.agency_unique_market: [("GSA", 2, 15 + 28, 31)],
    markets.top_leakage_agencies: [
        ("A", 1, "ARMY", 4),
        ("A", 2, "NAVY", 2),
        ("B", 1, "NAVY", 8),
        ("B", 2, "ARMY", 4),
    ],
    markets.unaddressed_spend: [
        ("6505", 127, 32 + 64, 1 + 2 + 32 + 64),
        ("7510", 128, 128, 128),
    ],
    markets.contract_overlap: [("A", "B", 1, 1 / 3, 12)],
    markets.contract_overlap_clusters: [("A", "A", 2), ("B", "A", 2)],
    markets.greedy_portfolio_cover: [(1, "B", 28, 28), (2, "A", 3, 31)],
    markets.rolling_backtest: [
        ("A", 2015, 0, 0, 0),
        ("A", 2016, 1000, 0, 0),
        ("A", 2017, 41, 15, 9),
        ("B", 2017, 18, 28, 16),
    ],
    markets.injection_impact: [("A", 1, 15, 47)],
    markets.signature_granularity: [("A", 127, 79, 15), ("B", 127, 28, 28)],
    markets.approx_market_breadth: [("A", 4, 2, 3), ("B", 3, 2, 1)],
    markets.approx_addressable_quantiles: [("A", 4, 2, 8, 8), ("B", 3, 8, 16, 16)],
    preparation.legacy_archive_reconciliation: [
        (0, 2, "matched"),
        (1, 2, "amount_differs"),
        (2, 0, "absent"),
        (3, 0, "unusable"),
        (4, 0, "unusable"),
    ],
}


@pytest.fixture(scope="module")
def sample_dir(tmp_path_factory):
    """Override the shared sample fixture with a dataset built from ROWS."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    write_parquet(data_dir / "contract_actions.parquet", ROWS)

    injected_row = {
        **ROWS[0],
        "addkey": DEFAULT_ADDRESSABILITY_KEY.replace("325412", "unserved"),
    }
    injection_data = {name: [value or "FALSE"] for name, value in injected_row.items()}
    pq.write_table(pa.table(injection_data), data_dir / "signature_injections.parquet")

    column_names = ["row_index", "a_aid_acontid_piid", "signeddate", "obligatedamount"]
    legacy_values = [
        (0, "P3", "2017-01-01 12:00:00", 8),
        (1, "P3", "2017-01-01", 9),
        (2, "P3", "2017-01-02", 8),
        (3, "P3", "2017/01/01", 8),
        (4, None, "2017-01-01", 16),
    ]
    rows = [dict(zip(column_names, row)) for row in legacy_values]
    write_parquet(data_dir / "legacy_actions.parquet", rows, LEGACY_SCHEMA)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_calculated_result(query, sample_results):
    assert collect_sorted_rows(sample_results[query].result()) == EXPECTED[query]


def test_excludes_signatures_below_threshold(spark, sample_dir):
    """Signatures x and y each account for 2 of the 8 test-period transactions, and z for 1."""
    result_df = market_by_threshold(
        read_cleaned_archive(spark, sample_dir), [125_000, 250_000, 250_001]
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 125_000, 2, 15),
        ("A", 250_000, 2, 15),
        ("A", 250_001, 0, 0),
        ("B", 125_000, 2, 28),
        ("B", 250_000, 1, 12),
        ("B", 250_001, 0, 0),
    ]
