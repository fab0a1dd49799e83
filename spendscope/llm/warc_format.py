"""Serialize and parse WARC 1.1 records of web pages in a Zstandard container.

An archive starts with a skippable frame that holds a dictionary. Each record is a separate frame
compressed with that dictionary, which allows random access by offset.
"""

import io
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import zstandard

from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

RESPONSE, REVISIT = "response", "revisit"

# Magic numbers for dictionary and regular frames, and the WARC profile for revisit records.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_FRAME_HEADER_FORMAT = "<II"
_MIN_SAMPLES = 64
_RECORD_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response with its payload, or as a revisit with HTTP headers only."""
    uri = _target_uri(page["url"], page["page_id"])
    digest = page["payload_digest"]
    is_revisit = page["record_type"] == REVISIT
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        original_uri = _target_uri(page["refers_to_url"], page["refers_to"])
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], original_uri, digest, date),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_TERMINATOR


def train_dictionary(records: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, repeating the records if there are too few."""
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        size, samples, k=200, d=8, split_point=1.0
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )


def read_dictionary(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read the leading dictionary frame and return a decompressor for the records after it."""
    header = _read_exactly(archive, struct.calcsize(_FRAME_HEADER_FORMAT))
    magic, size = struct.unpack(_FRAME_HEADER_FORMAT, header)
    if magic != _DICTIONARY_MAGIC:
        raise CorruptArchiveError("the archive does not start with a dictionary")
    dictionary = _read_exactly(archive, size)
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(
    archive: BinaryIO,
) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Yield each record's WARC headers, HTTP headers and payload. Header names are lowercased."""
    reader = read_dictionary(archive).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(reader, buffer_size=2**18)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        fields = _read_header_fields(stream)
        block = io.BytesIO(_read_exactly(stream, int(fields["content-length"])))
        _read_exactly(stream, len(_RECORD_TERMINATOR))
        block.readline()
        yield fields, _read_header_fields(block), block.read()


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the archive is cut short")
    return data


def _target_uri(url: str | None, page_id: int | None) -> str:
    return quote(url, safe=punctuation) if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, uri: str, digest: str, date: str) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest} {date}').urn}>"
