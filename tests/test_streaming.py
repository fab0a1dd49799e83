"""Tests that streams fed one file at a time match the batch result across crashes and restarts."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendscope.learning.additive import AdditiveModel
from spendscope.learning.calibration import Sigmoid
from spendscope.learning.encoding import LevelLookup
from spendscope.learning.folds import NO_HOLDOUT_FOLD
from spendscope.learning.svm import SvmClassifier
from spendscope.plans import files, streams, streams_sql
from spendscope.schemas import CHANGE_SCHEMA
from spendscope.sources import deltas
from spendscope.sources.store import Release, TableStore
from spendscope.streaming.corrections import compact_versions
from spendscope.streaming.exports import ExportTable
from spendscope.streaming.scoring import compact_scores
from tests.support import (
    EXPORT_HEADER,
    SimulatedCrash,
    assert_matches_sql,
    columns,
    export_line,
    create_df,
    collect_sorted_rows,
    stopped_before_publishing,
    count_stored_rows,
    make_transaction,
    write_lines,
    write_parquet,
)


def crash_after_publish(run_stream):
    """Crash a stream after its micro-batch is published but before Spark commits the checkpoint."""
    original_save = Release.save

    def save_and_fail(release, manifest):
        original_save(release, manifest)
        raise SimulatedCrash("the job was stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="was stopped"
    ):
        patch.setattr(Release, "save", save_and_fail)
        run_stream()


def run_stream_with_crashes(query, spark, source_dir, table, work_dir, compact):
    """Stream a table as four files, simulating a crash both before and after a publish."""
    source_table = pq.read_table(Path(source_dir) / f"{table}.parquet")
    input_dir = work_dir / f"{table}.parquet"
    input_dir.mkdir()

    def write_input_file(file_index):
        pq.write_table(
            source_table.take(list(range(file_index, len(source_table), 4))),
            input_dir / f"{file_index}.parquet",
        )

    def run_stream():
        return query(spark, str(work_dir), str(work_dir / "output"))

    write_input_file(0)
    run_stream()
    write_input_file(1)
    with stopped_before_publishing():
        run_stream()
    crash_after_publish(run_stream)
    write_input_file(2)
    run_stream()
    compact(TableStore(spark, str(work_dir / "output")))
    write_input_file(3)
    return run_stream()


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_master_matrix", "matrix"),
        ("stream_monthly_vaccine_spend", "monthly_spend"),
    ],
)
def test_running_totals_recover_from_crashes(spark, awkward_dir, tmp_path, name, table):
    query = getattr(streams, name)
    compact = partial(deltas.compact, table=table)
    result = run_stream_with_crashes(
        query, spark, awkward_dir, "contract_actions", tmp_path, compact
    )
    assert_matches_sql(result, getattr(streams_sql, name.upper()), awkward_dir)


def test_corrections_retract_versions_from_earlier_batches(
    spark, awkward_dir, tmp_path
):
    archive_name = "contract_actions.parquet"
    (tmp_path / archive_name).write_bytes(
        (Path(awkward_dir) / archive_name).read_bytes()
    )
    query = streams.stream_addressable_spend
    result = run_stream_with_crashes(
        query, spark, awkward_dir, "action_feed", tmp_path, compact_versions
    )
    assert_matches_sql(result, streams_sql.STREAM_ADDRESSABLE_SPEND, awkward_dir)
    assert any(row.addressable_rows for row in result.collect())


def test_backlog_is_processed_in_bounded_batches_that_write_only_changed_rows(
    spark, store, tmp_path
):
    input_dir = tmp_path / "contract_actions.parquet"
    write_parquet(
        input_dir / "0.parquet",
        [make_transaction(n, contract=f"C{n}") for n in range(500)],
    )
    for n in (1, 2):
        write_parquet(input_dir / f"{n}.parquet", [make_transaction(-n, contract="C7")])
    matrix = streams.stream_master_matrix(spark, str(tmp_path), store.folder.root, 1)
    assert matrix.count() == 500
    assert collect_sorted_rows(
        matrix.filter("total > 1"), "contract_name", "total"
    ) == [("C7", 3)]
    assert (store.latest().number, count_stored_rows(store.folder.root)) == (3, 502)


def test_streams_handle_empty_input_and_string_dates(spark, store, tmp_path):
    input_dir = tmp_path / "contract_actions.parquet"
    input_dir.mkdir()
    assert streams.stream_monthly_vaccine_spend(spark, str(tmp_path)).isEmpty()
    empty_matrix = streams.stream_master_matrix(spark, str(tmp_path), store.folder.root)
    assert empty_matrix.isEmpty()

    df = create_df(
        spark,
        [make_transaction(1, "2016-09-30", contract="A", official_bic_contract="A")],
    )
    string_dates_df = df.withColumn("date_signed", df.date_signed.cast("string"))
    string_dates_df.write.mode("append").parquet(str(input_dir))
    matrix = streams.stream_master_matrix(spark, str(tmp_path), store.folder.root)
    assert matrix.dtypes == empty_matrix.dtypes
    assert collect_sorted_rows(matrix, "total", "last_date") == [(1, date(2016, 9, 30))]

    (tmp_path / "action_feed.parquet").mkdir()
    assert collect_sorted_rows(
        streams.stream_addressable_spend(spark, str(tmp_path))
    ) == [("A", 0, 0)]
    assert streams.stream_vaccine_scoring(spark, str(tmp_path)).isEmpty()


def test_saved_classifier_scores_each_change_exactly_once(spark, store, tmp_path):
    weights = columns(
        spark,
        fold=[NO_HOLDOUT_FOLD],
        feature=["vendor_name"],
        level=["V"],
        weight=[50.0],
    )
    model = AdditiveModel(
        LevelLookup.of_stored(weights, ["vendor_name"]), {NO_HOLDOUT_FOLD: 0.0}
    )
    with store.publish() as release:
        SvmClassifier(model, {NO_HOLDOUT_FOLD: Sigmoid(1.0, 0.0)}).save(release)

    def write_changes(file_name, *changes):
        write_parquet(
            tmp_path / "action_feed.parquet" / file_name, changes, CHANGE_SCHEMA
        )

    def run_stream():
        return streams.stream_vaccine_scoring(spark, str(tmp_path), store.folder.root)

    known_vendor_change = make_transaction(10, vendor_name="V", change_id=1)
    non_cohort_change = make_transaction(
        11, vendor_name="V", product_or_service_code="7510", change_id=2
    )
    write_changes(
        "first.parquet",
        known_vendor_change,
        known_vendor_change,
        non_cohort_change,
        make_transaction(12, change_id=3),
    )
    crash_after_publish(run_stream)
    compact_scores(store)
    write_changes(
        "second.parquet",
        known_vendor_change,
        make_transaction(10, vendor_name="UNSEEN", change_id=4),
    )
    assert collect_sorted_rows(run_stream()) == [(1, 10, 1.0), (4, 10, 0.5)]


def test_export_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    assert files.stream_ingest_export(spark, str(input_dir), output_dir).isEmpty()

    training_line = export_line(make_transaction(1, sbg_flag="Y"))
    # The line with too few fields is synthetic test data.
    write_lines(
        input_dir / "a.tsv",
        EXPORT_HEADER,
        training_line,
        training_line,
        "",
        "too\tshort",
    )
    files.stream_ingest_export(spark, str(input_dir), output_dir)
    second_batch_lines = [
        export_line(make_transaction(2, "2017-09-30")),
        export_line(make_transaction(3, None)),
    ]
    write_lines(input_dir / "b.tsv", EXPORT_HEADER, *second_batch_lines)
    write_lines(input_dir / "c.tsv", EXPORT_HEADER)

    assert collect_sorted_rows(
        files.stream_ingest_export(spark, str(input_dir), output_dir)
    ) == [
        ("a.tsv", 2, 1, 2, 0, 0),
        ("b.tsv", 2, 0, 0, 1, 1),
        ("c.tsv", 0, 0, 0, 0, 0),
    ]
    table = ExportTable(spark, output_dir)
    expected_flags = [(1, "SBG"), (1, "SBG"), (2, "FALSE"), (3, "FALSE")]
    assert (
        collect_sorted_rows(table.transactions(), "txn_id", "sbg_flag")
        == expected_flags
    )
    assert collect_sorted_rows(table.rejected()) == [("a.tsv", "too\tshort")]
