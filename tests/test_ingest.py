"""Test the file ingestion and upsert jobs. The malformed lines are synthetic test data."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from spendscope import cli
from spendscope.jobs import archive, ingest, portfolio
from spendscope.periods import Period
from spendscope.plans import files
from spendscope.plans.inputs import read_raw_archive
from spendscope.plans.portfolios import managed_portfolio
from spendscope.schemas import CHANGE_SCHEMA, LEGACY_COLUMNS, TRANSACTION_COLUMNS
from spendscope.sources.store import TableStore
from tests.support import (
    EXPORT_HEADER,
    columns,
    export_line,
    create_df,
    get_recent_plans,
    collect_sorted_rows,
    stopped_before_publishing,
    count_stored_rows,
    make_transaction,
    write_lines,
    write_parquet,
)

ROWS = [
    make_transaction(1, "2015-01-01", "5", "A", managing_agency="GSA", sbg_flag="Y"),
    make_transaction(
        2, "2017-01-01", "7", sbg_flag="Y", description_of_requirement='"a\tb"'
    ),
    make_transaction(3, "2012-01-01"),
    make_transaction(4, date_signed="UNKNOWN", dollars_obligated="TBD"),
]


@pytest.fixture
def exports(tmp_path):
    lines = [export_line(row) for row in ROWS]
    write_lines(tmp_path / "in" / "one.tsv", EXPORT_HEADER, *lines, "", "5\ttoo short")
    write_lines(tmp_path / "in" / "later" / "two.tsv", EXPORT_HEADER, lines[1])
    return str(tmp_path / "in")


def ids(table):
    return [txn_id for (txn_id,) in collect_sorted_rows(table, "txn_id")]


def test_ingest_export_splits_tables_and_is_idempotent(exports, store):
    for _ in range(2):
        result_df = ingest.ingest_export(exports, store)
    expected = [(1, "SBG", "training"), (2, "SBG", "test"), (2, "SBG", "test")]
    assert collect_sorted_rows(result_df, "txn_id", "sbg_flag", "period") == expected
    assert ids(store.read("transactions")) == [1, 2, 2, 3, 4]
    assert collect_sorted_rows(store.read("rejected")) == [("one.tsv", "5\ttoo short")]


def test_training_period_may_contain_test_period(exports, store):
    ingest.ingest_export(exports, store, Period.fiscal(2013, 2017), Period.fiscal(2017))
    assert (ids(store.read("training")), ids(store.read("test"))) == ([1, 2, 2], [2, 2])
    assert ids(store.read("transactions")) == [1, 2, 2, 3, 4]


def test_restarted_report_resumes_without_reparsing_exports(
    exports, store, monkeypatch
):
    with stopped_before_publishing():
        portfolio.report_from_exports(exports, store, "GSA")
    assert store.latest().tables == []

    monkeypatch.setattr(
        portfolio, "write_export", lambda *_: pytest.fail("parsed again")
    )
    assert collect_sorted_rows(
        portfolio.report_from_exports(exports, store, "GSA")
    ) == [("A", 0, 14)]
    assert {"rejected", "training", "test", "master_matrix"} < set(
        store.latest().tables
    )


def test_restarted_report_detects_new_files(exports, store, tmp_path):
    with stopped_before_publishing():
        portfolio.report_from_exports(exports, store, "GSA")
    write_lines(tmp_path / "in" / "three.tsv", export_line(ROWS[1]))
    assert collect_sorted_rows(
        portfolio.report_from_exports(exports, store, "GSA")
    ) == [("A", 0, 21)]


def test_load_csv_table_replaces_existing_table(spark, tmp_path):
    for row_index in ("1", "2"):
        path = write_lines(
            tmp_path / f"{row_index}.csv",
            ",".join(LEGACY_COLUMNS),
            row_index + "," * 13,
        )
        files.load_csv_table(spark, path, name="loaded")
    assert collect_sorted_rows(spark.sql("SELECT row_index FROM loaded")) == [(2,)]


def test_ingested_archive_is_partitioned_by_fiscal_year(tmp_path, store):
    path = write_parquet(tmp_path / "archive.parquet", ROWS[:3])
    assert collect_sorted_rows(
        ingest.ingest_archive(path, store), "txn_id", "addkey"
    ) == [(1, None), (2, None)]
    ingest.ingest_archive(path, store, recode=True)
    assert collect_sorted_rows(
        store.read("training", [2017]), "txn_id", "sbg_flag"
    ) == [(2, "SBG")]
    assert ids(store.read("training")) == [1, 2]


def test_legacy_records_are_partitioned_by_fiscal_year(spark, store):
    signed_dates = ["2012-09-30 23:59:59", "2012-10-01", "2012/10/01", "2018-01-01"]
    ingest.slice_fiscal_years(columns(spark, signeddate=signed_dates), store)
    assert collect_sorted_rows(store.read("slices", [2012])) == [
        ("2012-09-30 23:59:59",)
    ]
    assert store.read("slices").count() == 2


def test_upsert_moves_rows_between_years_and_ignores_stale_changes(spark, store):
    base_df = create_df(spark, ROWS[:3])

    def apply_changes(*changes):
        history_df = archive.upsert(
            create_df(spark, changes, CHANGE_SCHEMA), store, base_df
        )
        return collect_sorted_rows(history_df, "txn_id", "dollars_obligated", "outcome")

    def get_ids_by_year(*years):
        return [ids(archive.transactions(store.latest(), [year])) for year in years]

    new_row = make_transaction(9, None, "90", change_id=5)
    assert apply_changes(new_row, new_row) == [
        (1, 5, "kept"),
        (2, 7, "kept"),
        (3, 1, "kept"),
        (9, 90, "inserted"),
    ]
    first_version = store.latest()

    moved_row = make_transaction(1, "2016-01-01", "50", change_id=7)
    with stopped_before_publishing():
        apply_changes(moved_row)
    assert get_ids_by_year(2015) == [[1]]

    merged_rows = apply_changes(moved_row, make_transaction(9, None, "99", change_id=6))
    assert merged_rows == [
        (1, 50, "updated"),
        (2, 7, "kept"),
        (3, 1, "kept"),
        (9, 99, "inserted"),
    ]
    assert get_ids_by_year(2015, 2016) == [[], [1]]
    assert archive.transactions(store.latest()).columns == list(TRANSACTION_COLUMNS)

    stale_changes = [
        moved_row,
        new_row,
        make_transaction(1, "2015-01-01", "0", change_id=1),
    ]
    assert apply_changes(*stale_changes) == merged_rows
    assert store.latest().number == first_version.number + 1

    archive.compact(store)
    assert store.read("changes").isEmpty() and get_ids_by_year(2015, 2016) == [[], [1]]
    assert store.latest().paths("base", [2012, 2017]) == first_version.paths(
        "base", [2012, 2017]
    )
    assert apply_changes(*stale_changes) == merged_rows


def test_upsert_writes_only_changed_rows(spark, sample_dir, store):
    base_df = read_raw_archive(spark, sample_dir)
    sampled_df = base_df.orderBy(xxhash64("txn_id")).limit(100)
    changes_df = sampled_df.withColumn("change_id", lit(1).cast("long"))
    archive.upsert(changes_df.limit(0), store, base_df)
    initial_row_count = count_stored_rows(store.folder.root)
    assert (
        archive.upsert(changes_df, store).filter("outcome = 'updated'").count() == 100
    )
    assert count_stored_rows(store.folder.root) == initial_row_count + 100


def test_initial_load_avoids_sort_with_default_writer_config(spark, tmp_path):
    session = spark.newSession()
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(max_writers_key)
    base_df = create_df(
        session, [make_transaction(n, f"{2000 + n % 20}-01-01") for n in range(200)]
    )
    store = TableStore(session, str(tmp_path / "archive"))
    history_df = archive.upsert(
        create_df(session, [], CHANGE_SCHEMA), store, base_df.coalesce(1)
    )
    assert history_df.count() == 200 and len(store.latest().paths("base")) == 20
    (plan,) = (
        p
        for p in get_recent_plans(session)
        if "InsertInto" in p and "archive/data/base" in p
    )
    assert "Sort" not in plan
    assert session.conf.get(max_writers_key, None) is None


def test_report_from_ingested_rows_matches_report_from_exports(
    spark, exports, store, tmp_path
):
    other_market_line = export_line(make_transaction(6, "2017-01-01", "1000"))
    write_lines(tmp_path / "in" / "unflagged.tsv", other_market_line)
    ingest.ingest_export(exports, store)
    ingested_df = store.read("transactions")
    ingested_df.write.parquet(f"{tmp_path}/keyed/contract_actions.parquet")
    ingested_df.drop("addkey").write.parquet(
        f"{tmp_path}/tokens/contract_actions.parquet"
    )

    expected = collect_sorted_rows(files.export_to_portfolio_report(spark, exports))
    assert (
        collect_sorted_rows(managed_portfolio(spark, f"{tmp_path}/keyed"))
        == expected
        == [("A", 0, 14)]
    )
    assert (
        collect_sorted_rows(
            managed_portfolio(spark, f"{tmp_path}/tokens", keep_flags=True)
        )
        == expected
    )


def test_cli_forwards_typed_parameters(spark, exports, tmp_path):
    command = ["export_to_portfolio_report", exports, "--test", "FY2015"]
    cli.run(
        spark, cli.build_parser().parse_args([*command, "--save", f"{tmp_path}/result"])
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("A", 5, 5)
    ]


def test_reads_column_tables_and_importance_history_by_path(spark, store):
    history_df = columns(spark, run=[1], feature=["a"], importance=[2.0])
    with store.publish() as release:
        release.write("importance_history", history_df)
        release.write("seeds", columns(spark, run=[1, 2], seed=[7, 8]))
    paths = release.paths("importance_history") + release.paths("seeds")
    assert collect_sorted_rows(files.assemble_columns(spark, paths, key="run")) == [
        (1, "a", 2.0, 7)
    ]
    assert collect_sorted_rows(files.rank_importance(spark, store.folder.root)) == [
        ("a", 1, 2.0, 1)
    ]
