"""Interpolated Kneser-Ney character models, counted by Spark and stored in sorted hash arrays.

An n-gram's key packs the hashes of its characters into one 64-bit integer, with the last character
in the lowest bits. Dropping the first character is then a mask and dropping the last a shift, so
Spark derives the continuation counts and context totals of all orders with bit operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, shiftright

from spendscope.llm.columns import single_bit
from spendscope.llm.tables import SideTable
from spendscope.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_KEY_BITS = 62
_CODE_POINT_BITS = 21
_CHARS_AT_ONCE = 2**19


@dataclass(frozen=True)
class SortedLookupTable:
    """A mapping from sorted 64-bit keys to numeric values, queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model with lookup tables for each order, starting at 1.

    ``shares`` holds discounted n-gram probabilities and ``leftovers`` context backoff weights.
    """

    shares: tuple[SortedLookupTable, ...]
    leftovers: tuple[SortedLookupTable, ...]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each full-order n-gram's last character given its context."""
        bits = symbol_bits(len(self.shares))
        probability = np.full(len(ngrams), 2.0**-bits)
        for n, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), 1
        ):
            keys = ngrams & ((1 << n * bits) - 1)
            probability = (
                discounted_probs.get(keys, 0.0)
                + backoff_weights.get(keys >> bits, 1.0) * probability
            )
        return probability


def symbol_bits(order: int) -> int:
    """Return the bit width of a character hash. Code points that fit hash to themselves."""
    return min(_KEY_BITS // order, _CODE_POINT_BITS)


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` in the full ``text``, grouped by all other columns."""
    group_cols = [name for name in texts_df.columns if name != "text"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_group = defaultdict(list)
            for row, group in enumerate(
                zip(*(batch[name].to_pylist() for name in group_cols))
            ):
                rows_by_group[group].append(row)
            for rows in rows_by_group.values():
                for ngrams, counts in _iter_ngram_counts(
                    (batch["text"][row] for row in rows), order
                ):
                    group = {
                        name: pa.repeat(batch[name][rows[0]], len(ngrams))
                        for name in group_cols
                    }
                    yield pa.record_batch({**group, "gram": ngrams, "count": counts})

    group_fields = [
        f"{name} {dtype}" for name, dtype in texts_df.select(*group_cols).dtypes
    ]
    partial_counts_df = texts_df.mapInArrow(
        count_partition, ", ".join([*group_fields, "gram long", "count long"])
    )
    return partial_counts_df.groupBy(*group_cols, "gram").agg(
        F.sum("count").alias("count")
    )


def fit_models(counts: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` from the output of `count_ngrams`.

    Every n-gram is collected to the driver, so the counts must come from a bounded sample.
    """
    ngrams_df = materialize(_count_all_orders(counts, order))
    count = col("count")
    # Ney's discount estimate. Add-one smoothing keeps it between 0 and 1 even on a tiny corpus.
    n_singletons, n_doubletons = (
        1 + count_if(count == frequency) for frequency in (1, 2)
    )
    discounts_df = ngrams_df.groupBy("lang", "n").agg(
        (n_singletons / (n_singletons + 2 * n_doubletons)).alias("discount")
    )
    discounted_prob = ((count - col("discount")) / col("total")).alias("share")
    joined_df = SideTable.of(discounts_df).join(ngrams_df, ["lang", "n"])
    table = (
        joined_df.select("lang", "n", "gram", discounted_prob).toArrow().sort_by("gram")
    )
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: _build_model(table.filter(pc.field("lang") == lang), order)
        for lang in languages
    }


def compute_information_bits(
    texts: pa.Array, models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's information content in bits per model, and its character count."""
    bits = np.zeros((len(texts), len(models)))
    n_chars = np.zeros(len(texts), np.int64)
    for rows, chunks in _iter_ngram_blocks(texts, order):
        lengths = np.array([len(chunk) for chunk in chunks])
        encoded = pa.array(np.concatenate(chunks)).dictionary_encode()
        # Binary search is several times faster when the lookup keys are sorted.
        unique_ngrams, ranks = np.unique(encoded.dictionary, return_inverse=True)
        indices = ranks.take(encoded.indices)
        np.add.at(n_chars, rows, lengths)
        for model_bits, model in zip(bits.T, models):
            char_bits = (-np.log2(model.probabilities(unique_ngrams))).take(indices)
            np.add.at(
                model_bits, rows, np.add.reduceat(char_bits, lengths.cumsum() - lengths)
            )
    return bits, n_chars


def _iter_ngram_counts(
    texts: Iterable[pa.Scalar], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct n-grams and their counts, merging blocks until the size limit is reached."""
    ngrams = counts = np.zeros(0, np.int64)
    for _, chunks in _iter_ngram_blocks(texts, order):
        block_ngrams, block_counts = np.unique(
            np.concatenate(chunks), return_counts=True
        )
        if len(ngrams) + len(block_ngrams) > _CHARS_AT_ONCE:
            yield ngrams, counts
            ngrams, counts = block_ngrams, block_counts
        else:
            ngrams, indices = np.unique(
                np.r_[ngrams, block_ngrams], return_inverse=True
            )
            counts = np.bincount(indices, np.r_[counts, block_counts]).astype(np.int64)
    yield ngrams, counts


def _iter_ngram_blocks(
    texts: Iterable[pa.Scalar], order: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield bounded blocks of row indices and their n-gram chunks, with one n-gram per character.

    Texts are lower-cased and left-padded with spaces, and control characters are treated as spaces.
    """
    bits = symbol_bits(order)
    rows, chunks, n_buffered = [], [], 0
    for row, text in enumerate(texts):
        padded = " " * (order - 1) + (text.as_py() or "").lower()
        for start in range(0, len(padded) - order + 1, _CHARS_AT_ONCE):
            window = padded[start : start + _CHARS_AT_ONCE + order - 1].encode(
                "utf-32-le"
            )
            code_points = np.maximum(np.frombuffer(window, "<i4"), ord(" "))
            symbols = (
                (code_points ^ (code_points >> bits)) & ((1 << bits) - 1)
            ).astype(np.int64)
            ngrams = symbols[order - 1 :].copy()
            for lag in range(1, order):
                ngrams |= symbols[order - 1 - lag : -lag] << lag * bits
            rows.append(row)
            chunks.append(ngrams)
            n_buffered += len(ngrams)
            if n_buffered >= _CHARS_AT_ONCE:
                yield rows, chunks
                rows, chunks, n_buffered = [], [], 0
    if rows:
        yield rows, chunks


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` and context ``total`` for each ``lang``, order ``n`` and ``gram``.

    Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    A context has at most one row per symbol, so its window partition is bounded.
    """
    bits, n = symbol_bits(order), col("n")

    def extract_suffix(length: Column) -> Column:
        return col("gram").bitwiseAND(single_bit(length * bits) - 1).alias("gram")

    lengths = explode(lit(list(range(2, order + 1))).cast("array<int>")).alias("n")
    suffixes_df = (
        counts.select("lang", "gram", lengths)
        .select("lang", "n", extract_suffix(n))
        .distinct()
    )
    lower_order_df = suffixes_df.groupBy(
        "lang", (n - 1).alias("n"), extract_suffix(n - 1)
    ).count()
    ngrams_df = lower_order_df.unionByName(
        counts.select("lang", lit(order).alias("n"), "gram", "count")
    )
    context_window = Window.partitionBy("lang", "n", shiftright("gram", bits))
    return ngrams_df.withColumn("total", F.sum("count").over(context_window))


def _build_model(ngrams: pa.Table, order: int) -> CharacterModel:
    discounted_probs, backoff_weights = [], []
    for n in range(1, order + 1):
        order_ngrams = ngrams.filter(pc.field("n") == n)
        keys = order_ngrams["gram"].to_numpy()
        values = order_ngrams["share"].to_numpy()
        contexts, context_indices = np.unique(
            keys >> symbol_bits(order), return_inverse=True
        )
        discounted_probs.append(SortedLookupTable(keys, values))
        backoff_weights.append(
            SortedLookupTable(contexts, 1 - np.bincount(context_indices, values))
        )
    return CharacterModel(tuple(discounted_probs), tuple(backoff_weights))
