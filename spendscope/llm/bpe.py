"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file.

The file's normalizer and pre-tokenizer split a text into pieces. BPE merges are then applied to
each piece in O(n log n), using a priority queue of merge ranks over a doubly linked list of
symbols. Decoding concatenates vocabulary strings with built-in Spark functions. Neither operation
requires a shuffle.
"""

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    get,
    lit,
    make_valid_utf8,
    split,
    transform,
)

from spendscope.llm.columns import sanitize_utf8
from spendscope.llm.tokenizing import WorkerEncoder, load_tokenizer, pack_ids
from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_SYMBOL = -1
# The same piece recurs in words that differ in case or punctuation, so short pieces are cached too.
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHED_PIECE_LENGTH = 48
_UNSUPPORTED_OPTIONS = ("dropout", "byte_fallback", "fuse_unk", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


class BytePairCodec:
    """Column functions that encode and decode exactly like the tokenizer stored at ``path``.

    They operate row by row, so extra columns, duplicate rows and empty input need no special
    handling. Raises ``ValueError`` if the tokenizer file uses unsupported options.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(self._definition)
        self._encoder = WorkerEncoder(spark, path, _Encoder)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives an empty array.

        No special tokens are added, but any that appear in the text are encoded as their ids.
        """
        encoder = self._encoder

        @arrow_udf("array<int>")
        def byte_pair_ids(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(encoder(texts)))

        return byte_pair_ids(sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, keeping special tokens and skipping unknown ids.

        A byte-level vocabulary restores the original bytes, replacing invalid UTF-8 with U+FFFD. If
        the file defines no decoder, the tokens are joined with spaces.
        """
        added_tokens = {
            token["id"]: token["content"] for token in self._definition["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in self._definition["model"]["vocab"].items()
        }
        if self._definition["decoder"] is None:
            return array_join(_lookup_tokens(ids, id_to_token | added_tokens), " ")
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(zip(count(0x100), non_printable))
        id_to_bytes = {
            token_id: token.translate(byte_decoder)
            for token_id, token in id_to_token.items()
        }
        id_to_bytes |= {
            token_id: token.encode().decode("latin-1")
            for token_id, token in added_tokens.items()
        }
        raw_bytes = F.encode(
            array_join(_lookup_tokens(ids, id_to_bytes), ""), "ISO-8859-1"
        )
        return make_valid_utf8(raw_bytes.cast("string"))


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost on ties.

    ``merges`` maps a symbol pair to its rank and merged symbol. A queued merge is skipped as stale
    if either of its symbols has since been consumed by another merge.
    """
    get_merge = merges.get
    queue = [(m, left) for left, m in enumerate(map(get_merge, pairwise(symbols))) if m]
    heapify(queue)
    # One sentinel serves both ends: it follows the last symbol and, at index -1, precedes the first.
    symbols = [*symbols, _NO_SYMBOL]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols) + 1))
    while queue:
        merge, left = heappop(queue)
        right = next_links[left]
        if get_merge((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], _NO_SYMBOL
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if left_merge := get_merge((symbols[prev_idx], merge[1])):
            heappush(queue, (left_merge, prev_idx))
        if right_merge := get_merge((merge[1], symbols[next_idx])):
            heappush(queue, (right_merge, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class _Encoder:
    """Worker-side encoder that converts a text to packed token ids."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = vocab = model["vocab"]
        self._unknown = vocab.get(model["unk_token"])
        self._prefix = model["continuing_subword_prefix"] or ""
        self._suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (
                rank,
                vocab[left + right.removeprefix(self._prefix)],
            )
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {
            t["content"]: pack_ids([t["id"]]) for t in config["added_tokens"]
        }
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split
        self._remembered = lru_cache(_MAX_CACHE_ENTRIES)(self._merged)

    def __call__(self, text: str) -> bytes:
        parts = self._around_added(text)
        return b"".join(
            [self._added.get(part) or self._encode_plain(part) for part in parts]
        )

    def _encode_plain(self, text: str) -> bytes:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if not text:
            return b""
        encode_piece = (
            self._remembered if len(text) <= _MAX_CACHED_PIECE_LENGTH else self._merged
        )
        if self._splitter is None:
            return encode_piece(text)
        return b"".join(
            [encode_piece(piece) for piece, _ in self._splitter.pre_tokenize_str(text)]
        )

    def _merged(self, piece: str) -> bytes:
        chars = (
            [piece[0], *map(self._prefix.__add__, piece[1:])]
            if self._prefix
            else list(piece)
        )
        chars[-1] += self._suffix
        symbols = [self._ids.get(char, self._unknown) for char in chars]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        return pack_ids(merge_symbols(symbols, self._merges))


def _lookup_tokens(ids: Column | str, id_to_token: Mapping[int, str]) -> Column:
    """Map ids to tokens. The vocabulary is embedded in the plan as one literal, split only once."""
    tokens = [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
    used_chars = set("".join(tokens))
    separator = next(char for char in map(chr, count(0xE000)) if char not in used_chars)
    vocabulary = split(lit(separator.join(tokens)), separator)
    return transform(ids, lambda token_id: get(vocabulary, token_id))


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    added_tokens = definition["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in added_tokens)
    ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )
