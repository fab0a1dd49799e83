"""Test the end-to-end report jobs: output tables, input validation and restarts."""

from datetime import date

import pytest

from spendscope.jobs import curation, ingest
from spendscope.jobs.portfolio import report_from_archive
from spendscope.operators.prepare import clean, with_key
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD
from spendscope.plans import files, portfolios, portfolios_sql
from spendscope.schemas import LEGACY_COLUMNS, MissingColumnsError
from spendscope.sources.extracts import DEFAULT_HEADER
from spendscope.sources.store import TableStore
from tests.support import (
    EXPORT_HEADER,
    assert_matches_sql,
    connect_database,
    export_line,
    create_df,
    collect_sorted_rows,
    stopped_before_publishing,
    make_transaction,
    write_lines,
    write_parquet,
)

FLAGGED = {
    "sbg_flag": "Y",
    "women_owned_flag": "WO",
    "veteran_owned_flag": "NO",
    "minority_owned_business_flag": "",
    "foreign_government": "NO",
}
ROWS = [
    make_transaction(1, "2015-01-01", "1", "A", managing_agency="GSA", **FLAGGED),
    make_transaction(2, "2015-01-01", "2", "A", official_bic_contract=""),
    make_transaction(3, "2017-01-01", "40", None, **FLAGGED),
    make_transaction(4, "2017-01-01", "500", "A"),
    make_transaction(5, "2017-01-01", "6000", "A", **FLAGGED | {"sbg_flag": "SBG"}),
]


def test_stored_flags_are_not_recoded_or_null_filled(store, tmp_path):
    path = write_parquet(tmp_path / "archive.parquet", ROWS)
    with stopped_before_publishing():
        report_from_archive(path, store, "GSA", TRAINING_PERIOD, TEST_PERIOD)
    assert store.latest().tables == []
    report_df = report_from_archive(path, store, "GSA", TRAINING_PERIOD, TEST_PERIOD)
    assert collect_sorted_rows(report_df) == [
        (name, "A", 2017, 6500, 40) for name in ("bic", "managed")
    ]
    expected_keys = [
        (name, key)
        for name in ("bic", "managed")
        for key in (None, "6505_325412_Y_WO_NO__NO")
    ]
    assert (
        collect_sorted_rows(store.read("master_matrix"), "portfolio", "addkey")
        == expected_keys
    )


def test_report_preserves_encoded_flags_of_ingested_exports(spark, store, tmp_path):
    export_path = write_lines(
        tmp_path / "export.tsv", EXPORT_HEADER, *map(export_line, ROWS)
    )
    ingest.ingest_export(export_path, TableStore(spark, f"{tmp_path}/ingested"))
    report_df = report_from_archive(
        f"{tmp_path}/ingested", store, "GSA", TRAINING_PERIOD, TEST_PERIOD
    )
    assert collect_sorted_rows(report_df) == [("managed", "A", 2017, 6500, 6540)]
    assert collect_sorted_rows(store.read("master_matrix"), "sbg_flag") == [
        ("FALSE",),
        ("SBG",),
    ]


def test_rejects_archive_missing_required_column(spark, store, tmp_path):
    create_df(spark, ROWS).drop("sbg_flag", "vendor_name").write.parquet(
        f"{tmp_path}/short"
    )
    with pytest.raises(MissingColumnsError, match="lacks the columns: sbg_flag$"):
        report_from_archive(
            f"{tmp_path}/short", store, "GSA", TRAINING_PERIOD, TEST_PERIOD
        )


def test_clean_recodes_raw_flags_when_key_column_exists(spark):
    raw_df = create_df(spark, ROWS)
    assert (
        collect_sorted_rows(clean(with_key(raw_df)))
        == collect_sorted_rows(clean(clean(raw_df)))
        == collect_sorted_rows(clean(raw_df))
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_curated_tables_match_report_after_restart(
    spark, request, store, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    injections_path = str(tmp_path / "injections.csv")
    connect_database(data_dir).execute(
        f"COPY signature_injections TO '{injections_path}'"
    )
    with stopped_before_publishing():
        portfolios.curated_matrix_to_report(
            spark, data_dir, injections_path, store.folder.root
        )
    report_df = portfolios.curated_matrix_to_report(
        spark, data_dir, injections_path, store.folder.root
    )
    assert_matches_sql(report_df, portfolios_sql.CURATED_MATRIX_TO_REPORT, data_dir)

    top_contract = report_df.orderBy("addressable_rows", ascending=False).first()
    transactions_df = curation.get_contract_transactions(
        store.latest(), top_contract.contract_name
    )
    assert transactions_df.count() == top_contract.addressable_rows > 0
    assert (
        store.read("master_matrix")
        .filter("origin = 'learned' AND proportion < 0.001")
        .isEmpty()
    )


def test_each_legacy_record_is_assigned_to_one_partition(
    spark, store, tmp_path, monkeypatch
):
    def make_csv_record(row_index, signed_date, code):
        fields = {None: row_index, "signeddate": signed_date, "prod_or_serv_code": code}
        return ",".join(fields.get(name, '"two\nlines"') for name in DEFAULT_HEADER)

    # The record with an extra field is synthetic test data.
    malformed_record = make_csv_record("7", "2016-01-01", "6505") + ",extra"
    path = write_lines(
        tmp_path / "extract.csv",
        ",".join(name or "" for name in DEFAULT_HEADER),
        *[make_csv_record("1", "2015-10-01T08:30", "0610")] * 2,
        make_csv_record("2", "2016-09-30", "0610"),
        make_csv_record("3", "2016-10-01", "610"),
        make_csv_record("4", "2016-10-01", "NA"),
        make_csv_record("5", "2017-10-01", "6505"),
        make_csv_record("6", "2015-02-30", "6505"),
        "",
        malformed_record,
    )
    with stopped_before_publishing():
        files.legacy_extract_to_yearly_tables(spark, path, store.folder.root)
    monkeypatch.setattr(
        "spendscope.jobs.legacy.read_extract", lambda *_: pytest.fail("read again")
    )
    assert collect_sorted_rows(
        files.legacy_extract_to_yearly_tables(spark, path, store.folder.root)
    ) == [
        ("FY2016", "0610", 3, date(2015, 10, 1), date(2016, 9, 30), True),
        ("FY2017", None, 1, date(2016, 10, 1), date(2016, 10, 1), False),
        ("FY2017", "610", 1, date(2016, 10, 1), date(2016, 10, 1), False),
        ("outside", "6505", 1, date(2017, 10, 1), date(2017, 10, 1), False),
        ("rejected", None, 1, None, None, False),
        ("undated", "6505", 1, None, None, False),
    ]
    assert (
        collect_sorted_rows(store.read("selected"))
        == collect_sorted_rows(store.read("records", ["FY2016"]))
        != []
    )
    assert (store.read("records").count(), store.read("records").columns) == (
        7,
        [*LEGACY_COLUMNS],
    )
    assert collect_sorted_rows(store.read("rejected")) == [
        ("extract.csv", malformed_record)
    ]
