"""Tests for the source readers and the table store. All malformed lines are synthetic."""

import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from spendscope.functions.signatures import SIGNATURE_COLUMNS
from spendscope.operators.matrix import fill_injection_keys
from spendscope.schemas import LEGACY_COLUMNS, MissingColumnsError, build_string_schema
from spendscope.sources import deltas
from spendscope.sources.delimited import DelimitedFormat, read_lines
from spendscope.sources.extracts import DEFAULT_HEADER, read_extract
from spendscope.sources.injections import read_injections
from spendscope.sources.multiline import read_records
from spendscope.sources.store import TableStore
from spendscope.sources.tables import load_cached_table, read_transactions
from tests.support import (
    SimulatedCrash,
    assert_plan_scales,
    create_df,
    inspecting_stored_plans,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    count_stored_rows,
    make_transaction,
    write_lines,
    write_parquet,
)

THREE_FIELD_SCHEMA = build_string_schema(["a", "b", "c"])
EXTRACT_FIELDS = [*LEGACY_COLUMNS[1:], "mod_number", "place_code"]


def accepted(df, *column_names):
    return collect_sorted_rows(df.filter("status = 'accepted'"), *column_names)


def rejected(df):
    return collect_sorted_rows(
        df.filter("status = 'rejected'"), "file_name", "rejected_text"
    )


def make_extract_header(column_names=EXTRACT_FIELDS):
    return ",".join(f'"{name}"' for name in ["", *column_names])


def make_extract_record(row_index, column_names=EXTRACT_FIELDS, **fields):
    return ",".join([row_index, *(fields.get(name, "NA") for name in column_names)])


def test_quoted_format_preserves_field_text(spark, tmp_path):
    cases = {
        '0610,"x, \\"y\\"", z ': ("0610", 'x, "y"', " z "),
        '1,"",NA': ("1", None, "NA"),
        '2,"C:\\\\dir\\x",5" wide': ("2", "C:\\\\dir\\x", '5" wide'),
        "3,one\rline,商会": ("3", "one\rline", "商会"),
        '4,"\0\\"","end\\""': ("4", '\0"', 'end"'),
    }
    path = write_lines(
        tmp_path / "a b+c%.csv", "a,b,c", *cases, "", "4,5", "6,7,8,", "a,b"
    )
    lines_df = read_lines(
        spark.read, path, DelimitedFormat(THREE_FIELD_SCHEMA, ",", quoted=True)
    )
    assert accepted(lines_df, "a", "b", "c") == list(cases.values())
    assert rejected(lines_df) == [("a b+c%.csv", "4,5"), ("a b+c%.csv", "6,7,8,")]


def test_unquoted_format_splits_on_every_tab(spark, tmp_path):
    path = write_lines(
        tmp_path / "dump.tsv", '"5 inch\t"\t""', "\t\t", '1\t"x\ty"\t2', " "
    )
    lines_df = read_lines(
        spark.read, path, DelimitedFormat(THREE_FIELD_SCHEMA, "\t", quoted=False)
    )
    assert accepted(lines_df, "a", "b", "c") == [
        (None, None, None),
        ('"5 inch', '"', '""'),
    ]
    assert [text for _, text in rejected(lines_df)] == [" ", '1\t"x\ty"\t2']


def test_crlf_line_endings_are_stripped(spark, tmp_path):
    path = write_lines(
        tmp_path / "lines.csv", "a,b,c\r", "1,2,商\r", "\r", "3,4,\r", ""
    )
    lines_df = read_lines(
        spark.read, path, DelimitedFormat(THREE_FIELD_SCHEMA, ",", quoted=True)
    )
    assert (
        accepted(lines_df, "a", "c") == [("1", "商"), ("3", None)]
        and rejected(lines_df) == []
    )

    column_names = DEFAULT_HEADER[1:]
    record = make_extract_record("1", column_names, ag_name='"two\nlines"')
    path = write_lines(
        tmp_path / "extract.csv",
        f"{make_extract_header(column_names)}\r",
        f"{record}\r",
        "",
    )
    extract_df = read_extract(spark, path, line_end="\r\n")
    assert accepted(extract_df, "ag_name", "vend_dunsnumber") == [("two\nlines", None)]


def test_extract_supports_multiline_records(spark, tmp_path):
    text = '"first, ""quoted""\n\nthird\r\n,商会"'
    short_record = '"3","two\nlines"'
    long_record = make_extract_record('"4"') + ",extra"
    path = write_lines(
        tmp_path / "extract.csv",
        make_extract_header(),
        make_extract_record(
            '"1"', cd_descofcontreq=text, obligatedamount="1e+05", naics_code='"007"'
        ),
        "",
        short_record,
        long_record,
        make_extract_record(
            "NA", cd_descofcontreq='"NA"', obligatedamount="TBD", naics_code='""'
        ),
    )
    extract_df = read_extract(spark, path)
    assert accepted(
        extract_df, "row_index", "cd_descofcontreq", "obligatedamount", "naics_code"
    ) == [
        (None, None, None, None),
        (1, 'first, "quoted"\n\nthird\r\n,商会', Decimal(100000), "007"),
    ]
    assert rejected(extract_df) == [
        ("extract.csv", short_record),
        ("extract.csv", long_record),
    ]


def test_each_extract_file_is_parsed_with_its_own_header(spark, tmp_path):
    for row_index, column_names in [("1", EXTRACT_FIELDS), ("2", EXTRACT_FIELDS[::-1])]:
        record = make_extract_record(
            row_index, column_names, ag_name="CANALS", mod_number="M1"
        )
        write_lines(
            tmp_path / f"{row_index}.csv", make_extract_header(column_names), record
        )
    extract_df = read_extract(spark, str(tmp_path))
    assert accepted(extract_df, "row_index", "ag_name") == [
        (1, "CANALS"),
        (2, "CANALS"),
    ]


def test_extract_header_with_missing_column_raises(spark, tmp_path):
    header = make_extract_header().replace("bureau_name", "office")
    with pytest.raises(
        MissingColumnsError, match="renamed.csv lacks the columns: bureau_name"
    ):
        read_extract(spark, write_lines(tmp_path / "renamed.csv", header))


def test_extract_with_conflicting_headers_raises(spark, tmp_path):
    headers = [make_extract_header(DEFAULT_HEADER[1:]), make_extract_header()]
    with pytest.raises(ValueError, match="mixed.csv has headers that disagree"):
        read_extract(spark, write_lines(tmp_path / "mixed.csv", *headers))


def test_headerless_extract_uses_default_column_order(spark, tmp_path):
    record = make_extract_record("1", DEFAULT_HEADER[1:], signeddate="2016-01-01")
    extract_df = read_extract(spark, write_lines(tmp_path / "headless.csv", record))
    assert accepted(extract_df, "row_index", "signeddate") == [(1, "2016-01-01")]


def test_large_extract_is_split_across_tasks_and_round_trips(spark, tmp_path):
    rng = random.Random(8)
    tokens = ["word", "商会", '"', ",", "\n", "\n\n", "\r", '"\n"']
    texts = ["".join(rng.choices(tokens, k=rng.choice([1, 3, 40]))) for _ in range(200)]
    texts[50] = "a record that spans several blocks\n" * 100
    records = [
        make_extract_record(
            str(row_index), cd_descofcontreq='"' + text.replace('"', '""') + '"'
        )
        for row_index, text in enumerate(texts)
    ]
    write_lines(
        tmp_path / "large.csv",
        make_extract_header(),
        *records[1:],
        "",
        '"too","sh\nort"',
    )
    write_lines(tmp_path / "small.csv", make_extract_header(), records[0])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        extract_df = read_extract(spark, str(tmp_path))
        assert "Union" in get_physical_plan(extract_df)
        assert accepted(extract_df, "row_index", "cd_descofcontreq") == list(
            enumerate(texts)
        )
        assert rejected(extract_df) == [("large.csv", '"too","sh\nort"')]


@pytest.mark.parametrize("split", ["8k", "128m"])
def test_quote_in_unquoted_field_is_literal_at_any_split_size(spark, tmp_path, split):
    texts = {10: '5" PIPE', 500: '"two\nlines"', 700: 'A ""B'}
    records = [
        make_extract_record(str(n), cd_descofcontreq=texts.get(n, "BOLT"))
        for n in range(1000)
    ]
    path = write_lines(tmp_path / "pipes.csv", make_extract_header(), *records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        actual = accepted(read_extract(spark, path), "row_index", "cd_descofcontreq")
    assert actual == [(n, texts.get(n, "BOLT").strip('"')) for n in range(1000)]


@pytest.mark.parametrize("split", ["64", "1k"])
def test_malformed_quoting_yields_same_records_at_any_split_size(
    spark, tmp_path, split
):
    rng = random.Random(9)
    for file_name in "ab":
        write_lines(tmp_path / file_name, "".join(rng.choices('aab,,"\n', k=3000)))

    def collect_records():
        return collect_sorted_rows(
            read_records(spark, str(tmp_path), 50, "\n"), "file", "place", "damaged"
        )

    expected = [text for *_, text in collect_records()]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        assert [text for *_, text in collect_records()] == expected


@pytest.mark.parametrize("split", ["1k", "128m"])
def test_unclosed_quote_does_not_merge_lines_into_one_record(spark, tmp_path, split):
    lines = ['1,"open', *(f"{n},plain" for n in range(2, 600))]
    path = write_lines(tmp_path / "open.csv", "0,fine", *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        records = collect_sorted_rows(
            read_records(spark, path, 2, "\n"), "place", "damaged"
        )
    assert [text for _, text in records] == [None, *lines]


def test_parser_recovers_from_unclosed_quote_at_next_unambiguous_record_start(
    spark, tmp_path
):
    path = write_lines(
        tmp_path / "open.csv", '1,"open', "2,plain", '3,"two', 'lines"', '4,"whole"'
    )
    records = collect_sorted_rows(
        read_records(spark, path, 2, "\n"), "place", "fields", "damaged"
    )
    expected = ['1,"open', "2,plain", ["3", "two\nlines"], ["4", "whole"]]
    assert [
        malformed_text or fields for _, fields, malformed_text in records
    ] == expected


@pytest.mark.parametrize("split", ["300k", "128m"])
def test_long_valid_records_are_not_truncated(spark, tmp_path, split):
    texts = ["short", "x" * 5 * 2**20, ("é" * 121 + ', "so"\n') * 5 * 2**13, "last"]
    records = (
        make_extract_record(
            str(row_index), cd_descofcontreq='"' + text.replace('"', '""') + '"'
        )
        for row_index, text in enumerate(texts)
    )
    path = write_lines(tmp_path / "long.csv", make_extract_header(), *records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        actual = accepted(read_extract(spark, path), "row_index", "cd_descofcontreq")
    assert [text == texts[row_index] for row_index, text in actual] == [True] * 4


@pytest.mark.usefixtures("without_broadcasts")
def test_csv_writer_output_round_trips_without_python_udfs(spark, tmp_path):
    rng = random.Random(3)
    rows = [["".join(rng.choices('a,"\n', k=n)) for n in (1, 2, 6)] for _ in range(600)]
    with open(tmp_path / "written.csv", "w") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        with inspecting_stored_plans(assert_plan_scales):
            records_df = read_records(spark, str(tmp_path), 3, "\n")
        assert [
            fields for _, fields in collect_sorted_rows(records_df, "place", "fields")
        ] == rows
    assert_plan_scales(get_physical_plan(records_df))


def test_leading_header_with_no_known_columns_raises(spark, tmp_path):
    header = make_extract_header(EXTRACT_FIELDS[::-1]).upper()
    with pytest.raises(MissingColumnsError, match="shouted.csv lacks the columns"):
        read_extract(
            spark,
            write_lines(tmp_path / "shouted.csv", "", header, make_extract_record("1")),
        )


def test_injection_columns_are_resolved_by_name_and_key_is_optional(spark, tmp_path):
    header = ",".join([*reversed(SIGNATURE_COLUMNS), "note", "contract_name"])
    path = write_lines(tmp_path / "extra.csv", header, 'FG,MB,VO,WO,SBG,"",0610,why,A')
    injections_df = fill_injection_keys(read_injections(spark, path))
    assert collect_sorted_rows(injections_df, "contract_name", "addkey") == [
        ("A", "0610__SBG_WO_VO_MB_FG")
    ]
    with pytest.raises(MissingColumnsError, match="naics_code"):
        read_injections(
            spark, write_lines(tmp_path / "short.csv", "contract_name", "A")
        )


def test_read_transactions_requires_all_columns_and_casts_string_dates(spark, tmp_path):
    df = create_df(spark, [make_transaction(1)])
    df.withColumn("date_signed", lit("2016-09-30 23:59:59")).write.parquet(
        f"{tmp_path}/text"
    )
    assert read_transactions(spark, f"{tmp_path}/text").first().date_signed == date(
        2016, 9, 30
    )
    df.drop("naics_code").write.parquet(f"{tmp_path}/short")
    with pytest.raises(MissingColumnsError, match="naics_code"):
        read_transactions(spark, f"{tmp_path}/short")


def test_table_cache_is_scoped_to_view_name_and_replaced_on_reload(spark, tmp_path):
    path = write_parquet(tmp_path / "archive.parquet", [make_transaction(1)])
    load_cached_table(spark, path, "held")
    write_parquet(
        tmp_path / "archive.parquet", [make_transaction(2), make_transaction(3)]
    )
    assert collect_sorted_rows(spark.sql("SELECT txn_id FROM held")) == [(1,)]
    assert "InMemoryRelation" not in get_physical_plan(spark.read.parquet(path))
    assert collect_sorted_rows(load_cached_table(spark, path, "held"), "txn_id") == [
        (2,),
        (3,),
    ]
    spark.catalog.dropTempView("held")


def test_partition_overwrite_preserves_other_partitions(spark, store):
    partition_expr = col("id") % 3
    with store.publish() as release:
        release.write_parts("numbers", spark.range(6), by=partition_expr)
    untouched_paths = store.latest().paths("numbers", [0])
    with store.publish() as release:
        release.write_parts(
            "numbers", spark.range(7, 8), by=partition_expr, replacing=[1, 2]
        )
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (3,), (7,)]
    assert store.latest().paths("numbers", [0]) == untouched_paths
    assert collect_sorted_rows(store.read("numbers", parts=[2])) == []
    with pytest.raises(KeyError, match="no table named letters"):
        store.read("letters")


def test_upserts_write_only_deltas_until_compaction(spark, store):
    for batch_id in range(11):
        updates_df = spark.range(10 * batch_id, 10 * batch_id + 20).withColumn(
            "batch", lit(batch_id)
        )
        with store.publish() as release:
            deltas.upsert(release, "numbers", updates_df.coalesce(1), ["id"])
        if batch_id == 8:
            deltas.compact(store, "numbers")
    current_df = deltas.read_current_rows(store.latest(), "numbers")
    assert collect_sorted_rows(current_df) == [
        (n, min(n // 10, 10)) for n in range(120)
    ]
    assert len(store.latest().paths("numbers")) == 3
    assert count_stored_rows(store.folder.root) == 11 * 20 + 100


def test_id_range_filters_are_pushed_down(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "ids"))
    stored_df = spark.read.parquet(str(tmp_path / "ids"))
    filtered_df = deltas.filter_by_id_ranges(
        stored_df, spark.range(7, 100_000, 1000), "id"
    )
    assert collect_sorted_rows(filtered_df) == [(n,) for n in range(7, 100_000, 1000)]
    assert "PushedFilters: [Or(" in get_physical_plan(filtered_df)


def test_default_output_path_is_logged(spark, caplog):
    assert TableStore(spark).folder.root in caplog.text


def test_completed_step_is_reused_only_on_restart_with_same_inputs(spark, store):
    writes = []

    def run_job(n_rows, crash=False):
        with store.publish() as release:
            release.step(
                "a",
                [n_rows],
                lambda: writes.append(release.write("a", spark.range(n_rows))),
            )
            if crash:
                raise SimulatedCrash

    for n_rows in (1, 2):
        with pytest.raises(SimulatedCrash):
            run_job(n_rows, crash=True)
    assert store.latest().tables == []
    run_job(2)
    assert (len(writes), store.read("a").count()) == (2, 2)
    run_job(2)
    assert len(writes) == 3


def test_concurrent_publish_fails_for_last_committer(spark, store):
    with pytest.raises(FileExistsError), store.publish() as slow_release:
        slow_release.write("a", spark.range(1))
        with store.publish() as fast_release:
            fast_release.write("a", spark.range(2))
    assert store.read("a").count() == 2
