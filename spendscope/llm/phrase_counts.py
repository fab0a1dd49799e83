"""Count the frequent phrases in a corpus exactly, without materializing the rare ones.

1. Texts are stored in single-language blocks. A polynomial rolling hash fingerprints every n-gram in
   a block (Karp and Rabin, 1987). N-grams with equal fingerprints are compared word by word and
   pre-aggregated into one *entry*: a fingerprint, a count and a pointer to one occurrence.
2. Entries are shuffled into buckets by fingerprint and summed. Pre-aggregation limits skew: even a
   phrase that makes up a third of the corpus produces only one entry per block.
3. Pointers for frequent fingerprints are shuffled back to their blocks and resolved to phrases,
   which are sent to the same buckets and summed by text.

A hash collision can only inflate a fingerprint's count, so no phrase is lost, and the last step
corrects the overcount.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from spendscope.llm.tables import write_aside, materialize_large_rows
from spendscope.llm.word_blocks import (
    hashes,
    split_batches_by_size,
    byte_membership_mask,
    join_lowercase,
    offsets,
    split,
    text_as_bytes,
)
from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = BREAKS + b" \t"
GRAMS_PER_BUCKET = 2**21
# A fingerprint's high 32 bits select its bucket, and this many low bits are included in the shuffle.
FINGERPRINT_BITS = 32

_BASE = 0x9E3779B97F4A7C15
_ENTRIES = "bucket long, block long, entries binary"


def store_blocks(docs: DataFrame, lang: Column) -> DataFrame:
    """Materialize text blocks with a ``block`` id, ``lang``, ``n_words`` and compressed ``text``."""
    texts = docs.select(lang.alias("lang"), text_as_bytes())
    blocks = texts.mapInArrow(
        _build_text_blocks, "lang string, n_words long, text binary"
    )
    return materialize_large_rows(
        blocks.withColumn("block", monotonically_increasing_id()), "text-blocks"
    )


def find_frequent_phrases(
    blocks: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Find phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns a materialized table of ``lang``, ``phrase`` and ``count``. Phrases are words joined by a
    single space. They may overlap, but never span a delimiter in `BREAKS`.
    """
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = 1 + n_words * max_words // GRAMS_PER_BUCKET

    def select_frequent(bucket: pa.Table) -> pa.Table:
        return _select_frequent_pointers(bucket, min_count)

    def sum_and_filter(bucket: pa.Table) -> pa.Table:
        return _sum_phrase_counts(bucket).filter(pc.field("count") >= min_count)

    entries = blocks.mapInArrow(
        partial(_emit_ngram_entries, max_words, n_buckets), _ENTRIES
    )
    pointers = entries.groupBy("bucket").applyInArrow(select_frequent, _ENTRIES)
    counts = (
        pointers.groupBy("block")
        .cogroup(blocks.groupBy("block"))
        .applyInArrow(
            _read_phrases, "bucket long, lang string, phrases binary, counts binary"
        )
        .groupBy("bucket", "lang")
        .applyInArrow(sum_and_filter, "lang string, phrase binary, count long")
    )
    return write_aside(
        counts.withColumn("phrase", col("phrase").cast("string")), "phrases"
    )


class RollingHash:
    """Compute the polynomial hash, modulo 2^64, of any slice of ``numbers`` in constant time."""

    def __init__(self, numbers: np.ndarray) -> None:
        powers, self._inverses = (
            np.cumprod(np.full(len(numbers), base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        self._prefixes = np.insert(np.cumsum(numbers * powers), 0, 0)

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (
            self._prefixes[starts + length] - self._prefixes[starts]
        ) * self._inverses[starts]


def _build_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches):
        by_lang = (
            pa.table(block)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, texts in zip(by_lang["lang"].to_pylist(), by_lang["text_list"]):
            text = join_lowercase(texts.values)
            word_boundaries = np.diff(
                byte_membership_mask(text, SEPARATORS), prepend=True, append=True
            )
            if n_words := np.count_nonzero(word_boundaries) // 2:
                compressed = zstandard.compress(text, 1)
                yield pa.record_batch(
                    {"lang": [lang], "n_words": [n_words], "text": [compressed]}
                )


def _emit_ngram_entries(
    max_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, lang, compressed in zip(
            batch["block"], batch["lang"], batch["text"]
        ):
            ngrams = _count_distinct_ngrams(
                zstandard.decompress(compressed.as_py()), lang.as_py(), max_words
            )
            entries = np.hstack(list(ngrams))
            buckets, packed = _pack_by_key(entries[0] % n_buckets, entries[1:])
            columns = [buckets, pa.repeat(block, len(buckets)), packed]
            yield pa.record_batch(columns, ["bucket", "block", "entries"])


def _count_distinct_ngrams(
    text: bytes, lang: str, max_words: int
) -> Iterator[np.ndarray]:
    """Yield one array per n-gram length, with a column for each distinct n-gram.

    The rows are the fingerprint's high bits, its low bits, the first word's index, the length and
    the count.
    """
    words, byte_offsets = split(text, SEPARATORS)
    segment_ids = np.searchsorted(
        np.flatnonzero(byte_membership_mask(text, BREAKS)), byte_offsets
    )
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_hashes = hashes(encoded.dictionary, seed=xxhash.xxh64_intdigest(lang.encode()))
    rolling_hash = RollingHash(word_hashes[word_ids])
    for length in range(1, max_words + 1):
        end_segment_ids = segment_ids[length - 1 :]
        starts = np.flatnonzero(segment_ids[: len(end_segment_ids)] == end_segment_ids)
        starts = starts[np.argsort(rolling_hash.of(starts, length))]
        word_changed = [
            np.diff(word_ids[starts + n], prepend=-1) != 0 for n in range(length)
        ]
        group_starts = np.flatnonzero(np.any(word_changed, axis=0))
        counts = np.zeros(len(word_ids), np.uint32)
        counts[starts[group_starts]] = np.diff(group_starts, append=len(starts))
        starts = np.flatnonzero(counts)
        fingerprints = rolling_hash.of(starts, length)
        fields = (
            fingerprints >> 32,
            fingerprints % 2**FINGERPRINT_BITS,
            starts,
            length,
            counts[starts],
        )
        yield np.array(np.broadcast_arrays(*fields), "<u4")


def _select_frequent_pointers(bucket: pa.Table, min_count: int) -> pa.Table:
    entries, sizes = _unpack_entries(bucket["entries"], n_fields=4)
    _, group_ids = np.unique(entries[0], return_inverse=True)
    is_frequent = (np.bincount(group_ids, entries[-1]) >= min_count)[group_ids]
    block_ids = np.repeat(bucket["block"].to_numpy(), sizes)
    blocks, packed = _pack_by_key(block_ids[is_frequent], entries[1:, is_frequent])
    bucket_ids = pa.repeat(bucket["bucket"][0], len(blocks))
    return pa.table({"bucket": bucket_ids, "block": blocks, "entries": packed})


def _read_phrases(pointers: pa.Table, block: pa.Table) -> pa.Table:
    """Resolve pointers to phrases and return the compressed phrases and counts for each bucket.

    Phrases are sorted to improve compression.
    """
    words, _ = split(zstandard.decompress(block["text"][0].as_py()), SEPARATORS)
    fields, sizes = _unpack_entries(pointers["entries"], n_fields=3)
    starts, lengths, counts = fields.astype(np.int64)
    bounds = offsets(lengths)
    word_indices = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
    phrases = pc.binary_join(
        pa.ListArray.from_arrays(bounds, words.take(word_indices)), b" "
    )

    sort_keys = pa.table(
        {"row": np.repeat(np.arange(len(sizes)), sizes), "phrase": phrases}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    lines = pc.binary_join(
        pa.ListArray.from_arrays(offsets(sizes), phrases.take(order)), b"\n"
    )
    counts = counts[order].astype("<u4")
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.table(
        {
            "bucket": pointers["bucket"],
            "lang": pa.repeat(block["lang"][0], len(sizes)),
            "phrases": pa.array(map(compress, lines.to_pylist()), pa.binary()),
            "counts": pa.array(
                map(compress, np.split(counts, offsets(sizes))[1:-1]), pa.binary()
            ),
        }
    )


def _sum_phrase_counts(bucket: pa.Table) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    phrases, _ = split(b"\n".join(map(decompress, bucket["phrases"].to_numpy())), b"\n")
    counts = np.frombuffer(
        b"".join(map(decompress, bucket["counts"].to_numpy())), "<u4"
    )
    encoded = phrases.dictionary_encode()
    totals = np.bincount(encoded.indices, counts).astype(np.int64)
    lang = pa.repeat(bucket["lang"][0], len(totals))
    return pa.table({"lang": lang, "phrase": encoded.dictionary, "count": totals})


def _pack_by_key(
    keys: np.ndarray, fields: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct keys and, for each key, its entries serialized as one binary value.

    One row per entry would take several times the space. Entries are split into byte planes, so
    shuffle compression removes near-constant bytes, such as the high bytes of a count.
    """
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order].astype(np.int64)
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    planes = np.ascontiguousarray(fields.T[order]).view(np.uint8).T
    packed = [
        planes[:, start:end].tobytes()
        for start, end in pairwise([*group_starts, len(keys)])
    ]
    return keys[group_starts], pa.array(packed, pa.binary())


def _unpack_entries(
    packed: pa.ChunkedArray, n_fields: int
) -> tuple[np.ndarray, list[int]]:
    """Deserialize `_pack_by_key` values into the fields of all entries and the entry count per value."""
    values = [b"", *packed.to_numpy()]
    planes = [
        np.frombuffer(value, np.uint8).reshape(4 * n_fields, -1) for value in values
    ]
    fields = np.ascontiguousarray(np.hstack(planes).T).view("<u4").T
    return fields, [value_planes.shape[1] for value_planes in planes[1:]]
