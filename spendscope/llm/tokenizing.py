"""Shared tokenization utilities: tokenizer loading and a per-worker cache of encoded words.

Most words in a corpus repeat, so each worker encodes a word once and caches the result. Splitting
texts and assembling token ids both happen in Arrow; only cache misses become Python objects.
"""

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_CACHE_BYTES = 32 * 2**20
_TEXT_BATCH_BYTES = 1_500_000
_PROBE_TEXT = (
    "It's  a\tword, or two:\n\n 12 345 (naïve)!\u00a0 And  then 's \r\nthe end. \n"
)

# Maps a text to its token ids, serialized with `pack_ids`.
Encode = Callable[[str], bytes]


class WorkerEncoder:
    """Broadcasts a tokenizer file to the executors, where each worker builds its encoder once.

    ``build`` turns the file's contents into a function from text to packed token ids. That function
    is applied per word if the tokenizer already splits on whitespace, and per text otherwise.
    """

    def __init__(
        self, spark: SparkSession, path: str, build: Callable[[str], Encode]
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _splits_on_whitespace(load_tokenizer(definition))
        self._build = build
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of non-null ``texts`` in order, in batches of a few megabytes."""
        state = self._shared.value
        if "memory" not in state:
            state["memory"] = _WordCache(self._build(state["definition"]))
        batch_ids = pc.binary_length(texts).to_numpy().cumsum() // _TEXT_BATCH_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
        ):
            if self._by_word:
                words, text_offsets = _split_words(texts[start:end])
                ids = state["memory"].ids_of(words)
                yield pa.ListArray.from_arrays(
                    ids.offsets.take(text_offsets), ids.values
                )
            else:
                yield state["memory"].ids_of(texts[start:end].cast(pa.string()))
            # Arrow's allocator would otherwise retain unused memory of twice the word cache's size.
            pa.default_memory_pool().release_unused()


class _WordCache:
    """A size-limited cache that maps words to their token ids."""

    def __init__(self, encode: Encode) -> None:
        self._encode = encode
        self._known = self._encoded(pa.array([], pa.string()))

    def ids_of(self, words: pa.StringArray) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        hits = self._known.filter(pc.is_in(self._known["word"], distinct))
        misses = self._encoded(
            distinct.filter(pc.invert(pc.is_in(distinct, hits["word"])))
        )
        self._remember(misses)
        lookup = pa.concat_tables([hits, misses])
        indices = pc.index_in(distinct, lookup["word"]).take(dict_encoded.indices)
        return lookup["ids"].combine_chunks().take(indices)

    def _encoded(self, words: pa.StringArray) -> pa.Table:
        return pa.table(
            {
                "word": words,
                "ids": _unpack_id_lists([*map(self._encode, words.to_pylist())]),
            }
        )

    def _remember(self, entries: pa.Table) -> None:
        """Cache ``entries``, evicting the newest when full because frequent words appear early."""
        self._known = pa.concat_tables([self._known, entries])
        while self._known.nbytes > _MAX_CACHE_BYTES:
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) * 3 // 4], entries.schema
            )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file ``name`` in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian int32, which is compact and concatenates directly."""
    return struct.pack(f"<{len(ids)}i", *ids)


def _unpack_id_lists(packed: Sequence[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), "<i4")
    offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each space or newline that ends a word; return the words and text offsets."""
    _, offsets, data = pa.concat_arrays([texts]).cast(pa.string()).buffers()
    text_bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    text_bytes = np.frombuffer(data, np.uint8, text_bounds[-1])
    separators = np.flatnonzero((text_bytes == ord(" ")) | (text_bytes == ord("\n")))
    prev1, prev2, prev3 = (
        text_bytes.take(separators - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    follows_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | np.isin(prev3, [0xE1, 0xE2, 0xE3])
    )
    starts = np.sort(
        np.r_[text_bounds, separators[~follows_whitespace].astype(np.int32)]
    )
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return words, np.searchsorted(starts, text_bounds)


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenizing word by word gives the same pieces as for the full text."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    crosses_word_boundary = any(
        token.rstrip or re.search(r"\s", token.content) for token in added_tokens
    )
    if tokenizer.pre_tokenizer is None or crosses_word_boundary:
        return False
    words, _ = _split_words(pa.array([_PROBE_TEXT]))
    return pre_tokenize(_PROBE_TEXT) == [
        piece for word in words.to_pylist() for piece in pre_tokenize(word)
    ]
