"""Tokenize texts into word arrays, in blocks of a few megabytes, for word-counting operators.

All functions operate on UTF-8 bytes. Separators are ASCII, so multi-byte characters are never
split, and invalid UTF-8 bytes are treated as ordinary word bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from spendscope.llm.columns import null_to_empty
from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 8 * 2**20


class Words(NamedTuple):
    """Words in order, as ``ids`` into ``vocabulary``, with each one's source index in ``text``."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, separators: bytes) -> "Words":
        """Lowercase A-Z and split on ``separators``, which must include the newline character."""
        words, starts = split(join_lowercase(texts), separators)
        ends = np.searchsorted(
            starts, np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        )
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(ends, prepend=0)
        )
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices)


def text_as_bytes() -> Column:
    """Return the ``text`` column cast to binary, with nulls replaced by empty values."""
    return null_to_empty("text").cast("binary").alias("text")


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``n_bytes`` in ``column``, not counting their first row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        block_ids = sizes.cumsum() // (n_bytes or BLOCK_BYTES)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        ):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def join_lowercase(texts: pa.BinaryArray) -> bytes:
    """Join the texts with newlines and lowercase A-Z."""
    return b"\n".join(texts.to_numpy(zero_copy_only=False)).lower()


def byte_membership_mask(text: bytes, byte_values: bytes) -> np.ndarray:
    """Return a Boolean mask of the bytes in ``text`` that occur in ``byte_values``."""
    return np.frombuffer(
        text.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def split(text: bytes, separators: bytes) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split ``text`` on ``separators`` and return the words and their start offsets."""
    boundaries = np.flatnonzero(
        np.diff(byte_membership_mask(text, separators), prepend=True, append=True)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [offsets(ends - starts), text.translate(None, separators)]
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return words, starts


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow offsets: the start of each element, then the end of the last."""
    return np.r_[0, np.cumsum(sizes)].astype(np.int32)


def hashes(words: pa.BinaryArray, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    digests = map(
        xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(digests, np.uint64, len(words))
