"""Tests for writing and reading WARC archives. All pages and archive corruption are synthetic."""

import hashlib
import io
import re
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from spendscope.llm import queries, queries_sql
from spendscope.llm.warc import read_archives, write_archives
from spendscope.llm.warc_format import CorruptArchiveError, read_records
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows


def create_pages_df(spark, *rows):
    ids, urls, texts = zip(*rows) if rows else ((), (), ())
    pages_df = documents(spark, texts, ids, url=urls).toDF("page_id", "html", "url")
    return with_conflicting_columns(pages_df)


def read_frames(path):
    """Yield (frame, record) pairs, decompressing each frame independently with the file's leading dictionary."""
    data = path.read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    assert (magic, data[8:12]) == (0x184D2A5D, b"\x37\xa4\x30\xec")
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    remaining = data[8 + size :]
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(remaining)
        yield remaining[: len(remaining) - len(decompressor.unused_data)], record
        remaining = decompressor.unused_data


def test_sample_round_trips_with_one_dictionary_compressed_frame_per_record(
    spark, sample_dir, tmp_path
):
    report = queries.warc_round_trip(spark, sample_dir, str(tmp_path))
    assert_matches_sql(report, queries_sql.ARCHIVED_PAGES_SQL, sample_dir)
    frames = [
        pair
        for path in tmp_path.glob("archives/*.warc.zst")
        for pair in read_frames(path)
    ]
    assert len(frames) == report.count()
    size_without_dictionary = sum(
        len(zstandard.compress(record)) for _, record in frames
    )
    assert sum(len(frame) for frame, _ in frames) < 0.8 * size_without_dictionary


def test_payloads_are_restored_from_response_or_revisit_target(spark, tmp_path):
    texts = [generate_text(n % 17, 20 * (n % 17)) for n in range(80)]
    write_archives(
        create_pages_df(spark, *((n, "u", t) for n, t in enumerate(texts))),
        str(tmp_path),
    )
    records = {
        record.page_id: record
        for record in read_archives(spark, str(tmp_path)).collect()
    }
    for n, text in enumerate(texts):
        canonical_id = max(page_id for page_id in records if texts[page_id] == text)
        assert records[n].refers_to == (
            canonical_id if len(text) >= 1000 and n != canonical_id else None
        )
        assert records[records[n].refers_to or n].payload == text.encode()


def test_duplicate_payloads_refer_to_max_page_id(spark, tmp_path, either_join):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [
        (None, "u", large_payload),
        (1, "a", large_payload),
        (9, "b", large_payload),
        (9, "b", large_payload),
    ]
    write_archives(
        create_pages_df(spark, *rows, (2, "c", small_payload), (3, "d", small_payload)),
        str(tmp_path),
    )
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (None, 1000, "revisit", 9),
        (1, 1000, "revisit", 9),
        (2, 999, "response", None),
        (3, 999, "response", None),
        (9, 1000, "response", None),
        (9, 1000, "response", None),
    ]
    revisit = records_df.filter("page_id = 1").first()
    assert revisit.payload is None
    assert revisit.payload_digest == hashlib.sha1(large_payload.encode()).hexdigest()
    raw_records = b"".join(
        r for path in tmp_path.glob("archives/*") for _, r in read_frames(path)
    )
    (target_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", raw_records))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + target_id in raw_records


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀"
    long_text = generate_text(1, 300_000)
    rows = [
        (0, None, None),
        (1, "", ""),
        (2, "http://é.example/a b\r\nX: y", warc_like_text),
    ]
    manifest_df = write_archives(
        create_pages_df(spark, *rows, (3, "u", long_text)),
        str(tmp_path),
        archive_bytes=1,
    )
    assert collect_sorted_rows(manifest_df, "n_records") == [(1,)] * 4
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "page_id", "url", "payload"
    ) == [
        (0, "urn:page:0", b""),
        (1, "urn:page:1", b""),
        (2, "http://%C3%A9.example/a%20b%0D%0AX:%20y", warc_like_text.encode()),
        (3, "u", long_text.encode()),
    ]


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    pages_df = create_pages_df(spark, (1, "a", "one"), (2, "b", "two")).coalesce(1)
    write_archives(pages_df, str(tmp_path))
    (archive,) = tmp_path.glob("archives/*")
    archive.with_name("left-by-a-lost-task.warc.zst").write_bytes(archive.read_bytes())
    assert read_archives(spark, str(tmp_path)).count() == 2
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(tmp_path))

    last_frame, _ = list(read_frames(archive))[-1]
    archive.write_bytes(archive.read_bytes().removesuffix(last_frame))
    with pytest.raises(PythonException, match="manifest counts"):
        read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(b"not an archive")))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_archives(create_pages_df(spark), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
