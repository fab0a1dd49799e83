"""Read and write web pages as ``.warc.zst`` archives that share a trained Zstandard dictionary.

Each task streams its pages into its own files and lists them in a Parquet manifest, which Spark
commits only for successful attempts. Readers use the manifest, so orphaned files from a lost
executor are never read. Folders must be paths or URIs that both Spark and PyArrow can open.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    sha1,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendscope.llm.columns import null_to_empty, sanitize_utf8
from spendscope.llm.tables import SideTable
from spendscope.llm.warc_format import (
    RESPONSE,
    REVISIT,
    CorruptArchiveError,
    build_dictionary_frame,
    format_record,
    read_records,
    train_dictionary,
)
from spendscope.sources.files import HadoopFolder
from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_REVISIT_BYTES = 1000

_SAMPLED_PAYLOAD_BYTES = 2**15
_MAX_BATCH_PAGES = 200
_MAX_BATCH_BYTES = 2**23
_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 110 * 2**10,
    dictionary_records: int = 1000,
    archive_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the file manifest.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is
    the full HTML in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is written as a response and the rest as
    revisits. Null ids sort lowest, and rows tied for the largest id are all responses. A missing
    URL is written as ``urn:page:<id>``. Spaces, control characters and non-ASCII characters in
    URLs are percent-encoded.

    The dictionary is trained on at most ``dictionary_records`` random records, with each payload
    truncated to 32 KiB. A task rolls over to a new file once the current one reaches
    ``archive_bytes``. Empty input produces no archive files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _plan_records(pages, min_revisit_bytes)
    sample = (
        records.sample(min(1.0, dictionary_records / max(pages.count(), 1)), seed=0)
        .withColumn("payload", substring("payload", 1, _SAMPLED_PAYLOAD_BYTES))
        .limit(dictionary_records)
    )
    sampled_pages = (
        sample.toArrow().to_pylist() or records.limit(1).toArrow().to_pylist()
    )
    training_records = [format_record(page, date) for page in sampled_pages]
    dictionary = (
        train_dictionary(training_records, dictionary_bytes)
        if training_records
        else b""
    )
    archives_uri = _qualify_archive_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        frames = (
            compressor.compress(format_record(page, date))
            for batch in batches
            for offset in range(0, len(batch), _MAX_BATCH_PAGES)
            for page in batch.slice(offset, _MAX_BATCH_PAGES).to_pylist()
        )
        for first_frame in frames:
            entry = _write_archive_file(
                archives_uri, dictionary, chain([first_frame], frames), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    records.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")
    return _read_manifest(pages.sparkSession, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that `write_archives` wrote to ``folder``, using one task per file.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-1),
    ``record_type``, ``refers_to``, ``url`` and ``payload``. A revisit has the size and digest of
    the full payload, a null ``payload``, and its response's id in ``refers_to``. A digest mismatch
    or a file with missing records raises `CorruptArchiveError`.
    """
    archives_uri = _qualify_archive_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_archive_file(
                archives_uri, entry["name"], entry["n_records"]
            ):
                rows.append(row)
                buffered_bytes += row["payload_bytes"] + 2**10
                if buffered_bytes >= _MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest = _read_manifest(spark, folder)
    files = manifest.repartitionByRange(max(manifest.count(), 1), "name")
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign record types and link revisits to their responses. Only digests are shuffled."""
    payload = null_to_empty("html").cast("binary")
    page_id = col("page_id")
    # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
    dedup_keys = ["payload_digest", "second_hash"]
    hashed_pages = pages.select(
        "page_id",
        sanitize_utf8("url").alias("url"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
        xxhash64(payload).alias("second_hash"),
    )
    response = struct(page_id.alias("refers_to"), col("url").alias("refers_to_url"))
    responses = (
        hashed_pages.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*dedup_keys)
        .agg(count("*").alias("n"), F.max(response).alias("response"))
        .where("n > 1")
        .select(*dedup_keys, "response.*")
    )
    joined = SideTable.of(responses).join_few(
        hashed_pages, dedup_keys, spread_by=["page_id", "url"]
    )
    is_revisit = col("refers_to").isNotNull() & ~page_id.eqNullSafe(col("refers_to"))
    return joined.withColumns(
        {
            "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def _write_archive_file(
    archives_uri: str, dictionary: bytes, frames: Iterable[bytes], max_bytes: int
) -> dict:
    """Write frames to a new file until it reaches ``max_bytes``, and return its manifest entry."""
    fs, root = FileSystem.from_uri(archives_uri)
    fs.create_dir(root)
    name = f"{uuid.uuid4().hex}.warc.zst"
    n_records = 0
    with fs.open_output_stream(
        f"{root}/{name}", compression=None, buffer_size=2**20
    ) as output:
        n_bytes = output.write(build_dictionary_frame(dictionary))
        for frame in frames:
            n_bytes += output.write(frame)
            n_records += 1
            if n_bytes >= max_bytes:
                break
    return {"name": name, "n_records": n_records, "n_bytes": n_bytes}


def _read_archive_file(archives_uri: str, name: str, n_records: int) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(archives_uri)
    with fs.open_input_stream(f"{root}/{name}", compression=None) as archive:
        for warc_headers, http_headers, payload in read_records(archive):
            digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
            is_response = warc_headers["warc-type"] == RESPONSE
            if is_response and hashlib.sha1(payload).hexdigest() != digest:
                raise CorruptArchiveError(
                    f"a payload in {name} does not match its digest"
                )
            page_id, refers_to = warc_headers.get("page-id"), warc_headers.get(
                "refers-to-page-id"
            )
            n_records -= 1
            yield {
                "page_id": page_id and int(page_id),
                "payload_bytes": (
                    len(payload) if is_response else int(http_headers["content-length"])
                ),
                "payload_digest": digest,
                "record_type": warc_headers["warc-type"],
                "refers_to": refers_to and int(refers_to),
                "url": warc_headers["warc-target-uri"],
                "payload": payload if is_response else None,
            }
    if n_records:
        raise CorruptArchiveError(
            f"{name} does not have the records that the manifest counts"
        )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def _qualify_archive_path(spark: SparkSession, folder: str) -> str:
    """Return a full URI so a bare path resolves to Spark's file system, not a task's local disk."""
    return f"{HadoopFolder(spark, folder).uri}/archives"
