"""Exact BM25 ranking that uses bit-sliced Bloom signatures to prune most documents before scoring.

The index is a persisted table with one row per block of documents, built without shuffling the
texts. A document's signature contains each term once per frequency tier that the term reaches
(Wong and Lee, 1990). Summing a query's weights over the slices gives an upper bound on each
document's score, and only documents whose bound reaches the current top-k are scored exactly.

Queries run against the index in size-limited batches. Each task emits only its top-k documents per
query, so neither common terms nor large groups of duplicates increase the shuffle size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    floor,
    inline,
    ln,
    monotonically_increasing_id,
    row_number,
    struct,
)

from spendscope.llm.bit_slices import BitSlices
from spendscope.llm.tables import SideTable, materialize_large_rows
from spendscope.llm.word_blocks import (
    Words,
    hashes,
    split_batches_by_size,
    offsets,
    text_as_bytes,
)
from spendscope.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Minimum term frequency of each tier. A term belongs to every tier whose threshold it meets.
TIERS = (1, 2, 4)
# Soft limit: a query batch is flushed once its terms and weights exceed this size.
QUERY_BATCH_BYTES = 2**20

_CELLS_AT_ONCE = 2**20
_TIER_SALT = 0x9E3779B97F4A7C15
_QUERIES = pa.schema(
    {
        "query": pa.int64(),
        "terms": pa.list_(pa.binary()),
        "weights": pa.list_(pa.int64()),
    }
)
# Dtypes of the per-block arrays that are opaque to Spark and therefore stored as binary columns.
_PACKED = {
    "slices": "<i8",
    "heights": "<i8",
    "lengths": "<i8",
    "n_distinct": "<i4",
    "term_ids": "<i4",
    "frequencies": "<i4",
}
_BLOCK = """doc_ids array<long>, terms array<binary>, n_holders array<long>, n_docs long,
    n_terms long, """ + ", ".join(
    f"{name} binary" for name in _PACKED
)


class Bm25(NamedTuple):
    """BM25 in integer arithmetic, so scores and ties do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, scaled by 1000."""
        scaled_lengths = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))

    @staticmethod
    def earned(frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, ``tf / (tf + length_norm)``, scaled by 10**6."""
        frequencies = frequencies.astype(np.int64)
        return 10**9 * frequencies // np.maximum(1000 * frequencies + damping, 1)


USUAL_BM25 = Bm25()


@dataclass(frozen=True)
class SearchIndex:
    """Persisted index ``blocks`` for ``n_docs`` non-empty documents with ``n_terms`` total terms.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    blocks: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> SearchIndex:
        """Index the full texts and write to the new directory ``path``, or to the shared workspace.

        Null and empty texts have no terms and are neither counted nor searchable. Duplicate rows
        are counted and indexed separately. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        texts = docs.select(col("doc_id").cast("long"), text_as_bytes())
        return cls.of(
            materialize_large_rows(
                texts.mapInArrow(_build_index_blocks, _BLOCK), "search-index", path
            )
        )

    @classmethod
    def of(cls, blocks: DataFrame) -> SearchIndex:
        """Load an index from a table written by `build`, or from a union of such tables."""
        totals = blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        return cls(blocks, *(total or 0 for total in totals))

    def search(
        self, items: DataFrame, top: int = 10, bm25: Bm25 = USUAL_BM25
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of each ``text``'s top matches.

        Only positive scores are returned, so an item may have fewer than ``top`` rows, and has none
        if its text is null or empty or the index is empty. Repeated query terms count once per
        occurrence. Ties are broken by ascending id, with nulls last. Texts are never truncated,
        duplicate items each get their own results, and other columns are ignored.
        """
        if top < 1:
            raise ValueError("top must be at least 1")
        query_id = monotonically_increasing_id().alias("query")
        queries = materialize(items.select(query_id, "item_id", text_as_bytes()))
        batches = _iter_query_batches(self._weighted_terms(queries))
        hits = reduce(
            DataFrame.union, (self._best(batch, top, bm25) for batch in batches)
        )
        return hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")

    def _weighted_terms(self, queries: DataFrame) -> SideTable:
        """Return each ``query``'s indexed terms, with a ``weight`` based on their exact IDF."""
        query_terms = queries.select("query", "text").mapInArrow(
            _extract_query_terms, "query long, term binary, repeats long"
        )
        query_terms = materialize(query_terms)
        doc_freqs = self.blocks.select(inline(arrays_zip("terms", "n_holders"))).toDF(
            "term", "n"
        )
        doc_freqs = SideTable.of(query_terms.select("term").distinct()).join_few(
            doc_freqs, ["term"], "inner"
        )
        idf = floor(1000 * ln(float(2 * self.n_docs + 2) / (2 * F.sum("n") + 1)))
        idf_table = SideTable.of(doc_freqs.groupBy("term").agg(idf.alias("rarity")))
        weighted = idf_table.join(query_terms, ["term"], "inner")
        return SideTable.of(
            weighted.selectExpr("query", "term", "repeats * rarity AS weight")
        )

    def _best(self, queries: pa.RecordBatch, top: int, bm25: Bm25) -> DataFrame:
        broadcast_queries = self.blocks.sparkSession.sparkContext.broadcast(queries)
        damping = partial(bm25.damping, n_docs=self.n_docs, n_terms=self.n_terms)
        partition_hits = self.blocks.select("doc_ids", "terms", *_PACKED).mapInArrow(
            partial(_search_blocks, broadcast_queries, top, damping),
            "query long, doc_id long, score long",
        )
        window = Window.partitionBy("query").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked = partition_hits.withColumn("rank", row_number().over(window))
        top_hits = materialize(ranked.filter(col("rank") <= top))
        broadcast_queries.unpersist()
        return top_hits


def _iter_query_batches(terms: SideTable) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete queries, or a single empty batch if there are no queries."""
    queries = (
        terms.table.repartition(1 + terms.n_bytes // QUERY_BATCH_BYTES, "query")
        .groupBy("query")
        .agg(collect_list(struct("term", "weight")).alias("own"))
        .selectExpr("query", "own.term AS terms", "own.weight AS weights")
    )
    batch, n_bytes = [], 0
    for query in queries.toLocalIterator():
        if n_bytes > QUERY_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _QUERIES)
            batch, n_bytes = [], 0
        batch.append(query.asDict())
        n_bytes += sum(len(term) + 16 for term in query.terms)
    yield pa.RecordBatch.from_pylist(batch, _QUERIES)


def _build_postings(
    doc_indices: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document indices, term ids and term frequencies, sorted by document and term."""
    pairs, frequencies = np.unique(
        doc_indices.astype(np.int64) << 32 | words.ids, return_counts=True
    )
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), frequencies


def _tier_keys(term_hashes: np.ndarray, tier: int) -> np.ndarray:
    return term_hashes ^ np.uint64(tier * _TIER_SALT % 2**64)


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches):
        words = Words.of(block["text"], SEPARATORS)
        row_indices, terms, frequencies = _build_postings(words.text, words)
        columns = [
            block["query"].take(row_indices),
            words.vocabulary.take(terms),
            frequencies,
        ]
        yield pa.record_batch(columns, ["query", "term", "repeats"])


def _build_index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches):
        words = Words.of(block["text"], SEPARATORS)
        if len(words.ids):
            yield _build_index_row(block["doc_id"], words)


def _build_index_row(doc_ids: pa.Array, words: Words) -> pa.RecordBatch:
    """Build one index row from the documents that have terms, sorted by descending length."""
    lengths = np.bincount(words.text, minlength=len(doc_ids))
    order = np.argsort(-lengths, kind="stable")
    non_empty = order[: np.count_nonzero(lengths)]
    doc_indices, terms, frequencies = _build_postings(
        np.argsort(order)[words.text], words
    )

    term_hashes = hashes(words.vocabulary)
    signatures = BitSlices.of(
        np.concatenate([doc_indices[frequencies >= tier] for tier in TIERS]),
        np.concatenate(
            [_tier_keys(term_hashes, t)[terms[frequencies >= t]] for t in TIERS]
        ),
        len(non_empty),
    )
    list_values = doc_ids.take(non_empty), words.vocabulary, np.bincount(terms)
    packed = (
        *signatures,
        lengths[non_empty],
        np.bincount(doc_indices),
        terms,
        frequencies,
    )
    columns = [
        *(pa.ListArray.from_arrays([0, len(values)], values) for values in list_values),
        [len(non_empty)],
        [len(words.ids)],
        *(
            [values.astype(dtype).tobytes()]
            for values, dtype in zip(packed, _PACKED.values())
        ),
    ]
    names = ["doc_ids", "terms", "n_holders", "n_docs", "n_terms", *_PACKED]
    return pa.record_batch(columns, names)


class _IndexBlock:
    """A deserialized index row, prepared for the distinct ``terms`` of a query batch."""

    def __init__(
        self, row: pa.RecordBatch, terms: pa.Array, term_hashes: np.ndarray, damping
    ):
        slices, heights, lengths, n_distinct, term_ids, self._frequencies = (
            np.frombuffer(row[name][0].as_buffer(), dtype)
            for name, dtype in _PACKED.items()
        )
        doc_ids = row["doc_ids"].flatten()
        self.ids = np.stack(
            [np.asarray(doc_ids.is_null()), doc_ids.fill_null(0).to_numpy()]
        )
        self._damping = damping(lengths)
        self._pairs = np.repeat(np.arange(len(lengths)) << 32, n_distinct) | term_ids
        self._term_ids = (
            pc.index_in(terms, row["terms"].flatten()).fill_null(-1).to_numpy()
        )

        signatures = BitSlices(slices, heights)
        tier_bitmaps = [
            signatures.bitmaps(_tier_keys(term_hashes, tier)) for tier in TIERS
        ]
        self._bitmaps = np.bitwise_and.accumulate(tier_bitmaps)
        max_tf = np.maximum.reduceat(self._frequencies, offsets(n_distinct)[:-1])
        tf_bounds = [*(np.minimum(tier - 1, max_tf) for tier in TIERS), max_tf]
        self._tier_gains = np.diff(
            Bm25.earned(np.array(tf_bounds), self._damping), axis=0
        )

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return score upper bounds, assuming each signature hit has its tier's max frequency."""
        n_docs = len(self._damping)
        weight_sums = np.zeros((len(TIERS), n_docs), np.int64)
        for chunk in _iter_term_chunks(len(terms), n_docs):
            present = np.unpackbits(
                self._bitmaps[:, terms[chunk]], axis=2, count=n_docs
            )
            weight_sums += np.einsum("t,ltd->ld", weights[chunk], present)
        return (weight_sums * self._tier_gains).sum(axis=0)

    def scores(
        self, doc_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the exact BM25 scores of the given documents."""
        scores = np.zeros(len(doc_indices), np.int64)
        for chunk in _iter_term_chunks(len(terms), len(doc_indices)):
            pairs = doc_indices[:, None] << 32 | self._term_ids[terms[chunk]]
            positions = np.searchsorted(self._pairs[:-1], pairs)
            frequencies = self._frequencies[positions] * (
                self._pairs[positions] == pairs
            )
            scores += (
                Bm25.earned(frequencies, self._damping[doc_indices, None])
                @ weights[chunk]
            )
        return scores


def _iter_term_chunks(n_terms: int, n_docs: int) -> Iterator[slice]:
    chunk_size = max(1, _CELLS_AT_ONCE // n_docs)
    return (slice(start, start + chunk_size) for start in range(0, n_terms, chunk_size))


def _update_top_k(
    best: np.ndarray,
    top: int,
    block: _IndexBlock,
    terms: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Merge a block's hits into a query's top-k ``best``, whose rows are score, null flag and id.

    Candidates are scored by descending upper bound, in batches that double in size, until no bound
    reaches the k-th best score. An equal bound is not pruned, since that document may win the tie.
    """
    bounds = block.bounds(terms, weights)
    candidates = np.flatnonzero(bounds)
    batch_size = top
    while True:
        if best.shape[1] == top:
            candidates = candidates[bounds[candidates] >= best[0, -1]]
        if not len(candidates):
            return best
        doc_indices, candidates = np.split(
            candidates[np.argsort(-bounds[candidates])], [batch_size]
        )
        scored = np.vstack(
            [block.scores(doc_indices, terms, weights), block.ids[:, doc_indices]]
        )
        score, is_null, doc_id = best = np.hstack([best, scored[:, scored[0] > 0]])
        best = best[:, np.lexsort([doc_id, is_null, -score])[:top]]
        batch_size = 2 * batch_size


def _search_blocks(
    shared: Broadcast, top: int, damping, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = shared.value
    encoded_terms = queries["terms"].flatten().dictionary_encode()
    term_hashes = hashes(encoded_terms.dictionary)
    terms = encoded_terms.indices.to_numpy()
    weights = queries["weights"].flatten().to_numpy()
    query_slices = [
        slice(*bounds) for bounds in pairwise(queries["terms"].offsets.to_pylist())
    ]
    top_hits = [np.empty((3, 0), np.int64)] * len(queries)
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _IndexBlock(row, encoded_terms.dictionary, term_hashes, damping)
        top_hits = [
            _update_top_k(hits, top, block, terms[s], weights[s])
            for hits, s in zip(top_hits, query_slices)
        ]
    if top_hits:
        score, is_null, doc_id = np.hstack(top_hits)
        query_ids = np.repeat(
            queries["query"].to_numpy(), [hits.shape[1] for hits in top_hits]
        )
        doc_ids = pa.array(doc_id, mask=is_null == 1)
        yield pa.record_batch({"query": query_ids, "doc_id": doc_ids, "score": score})
