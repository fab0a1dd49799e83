"""Tests for BM25 search against a brute-force reference that scores every document for every item."""

import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm import bit_slices, queries, queries_sql, search, word_blocks
from spendscope.llm.bit_slices import BitSlices
from spendscope.llm.search import Bm25, SearchIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows

DOCS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, 5 + 7 * n, "abC") for n in range(90)),
            "a-b_c " * 50_000,
        ]
    ),
    *(
        (doc_id, "a tied copy")
        for doc_id in [None, -5, 2**62, 200, 200, *range(300, 330)]
    ),
    (None, "lonely one"),
]
ITEMS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "TIED tied copy",
            "absent",
            "lonely",
            generate_text(0, 5000, "abc"),
        ]
    ),
    *((20 + n, generate_text(100 + n, 6, "abc")) for n in range(8)),
    (None, "two line"),
    (40, "c"),
    (40, "c"),
]


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_bm25(docs, items, top_k=10, k1=8, b=75):
    corpus = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_terms = sum(tf.total() for _, tf in corpus)
    doc_freq = Counter(t for _, tf in corpus for t in tf)
    idf = {
        t: math.floor(1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq[t] + 1)))
        for t in doc_freq
    }

    def score(query_terms, tf):
        length_norm = 100 - b + b * tf.total() * len(corpus) // n_terms
        matched_terms = [term for term in query_terms if term in tf]
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t in matched_terms
        )

    for item_id, text in items:
        query_terms = extract_terms(text)
        ranked = sorted(
            (-score(query_terms, tf), doc_id is None, doc_id or 0)
            for doc_id, tf in corpus
        )
        for rank, (neg_score, is_null, doc_id) in enumerate(ranked[:top_k], 1):
            if neg_score:
                yield item_id, rank, None if is_null else doc_id, -neg_score


def create_items_df(spark, items):
    return with_conflicting_columns(
        create_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")
    )


def test_report_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_search(spark, sample_dir)
    assert_matches_sql(result, queries_sql.TOP_DOCUMENTS_SQL, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


@pytest.mark.parametrize("bits_per_key", [16, 1])
def test_edge_case_ranking_is_exact_regardless_of_signature_density(
    spark, monkeypatch, bits_per_key
):
    monkeypatch.setattr(bit_slices, "BITS_PER_KEY", bits_per_key)
    index = SearchIndex.build(with_conflicting_columns(create_docs_df(spark, DOCS)))
    assert collect_sorted_rows(
        index.search(create_items_df(spark, ITEMS))
    ) == sort_rows(brute_force_bm25(DOCS, ITEMS))


def test_small_block_and_batch_sizes_do_not_affect_results(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(search, "QUERY_BATCH_BYTES", 600)
    monkeypatch.setattr(search, "_CELLS_AT_ONCE", 200)
    index = SearchIndex.build(create_docs_df(spark, DOCS))
    hits_df = index.search(create_items_df(spark, ITEMS), top=3, bm25=Bm25(12, 40))
    assert collect_sorted_rows(hits_df) == sort_rows(
        brute_force_bm25(DOCS, ITEMS, 3, 12, 40)
    )


def test_searches_union_of_stored_indexes(spark, tmp_path):
    paths = [f"{tmp_path}/old", f"{tmp_path}/new"]
    for path, docs in zip(paths, (DOCS[::2], DOCS[1::2])):
        SearchIndex.build(create_docs_df(spark, docs), path)
    hits_df = SearchIndex.of(spark.read.parquet(*paths)).search(
        create_items_df(spark, ITEMS)
    )
    assert collect_sorted_rows(hits_df) == sort_rows(brute_force_bm25(DOCS, ITEMS))


def test_empty_inputs_return_no_hits(spark):
    docs = create_docs_df(spark, DOCS[:6])
    items = create_items_df(spark, ITEMS[:6])
    for docs_df, items_df in [(docs.limit(0), items), (docs, items.limit(0))]:
        result = SearchIndex.build(docs_df).search(items_df)
        assert (result.columns, result.collect()) == (
            ["item_id", "rank", "doc_id", "score"],
            [],
        )


def test_signatures_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=2000, dtype=np.uint64)
    has_key = rng.random((2000, 150)) < 0.05
    key_idx, doc_idx = np.nonzero(has_key)
    matches = np.unpackbits(
        BitSlices.of(doc_idx, keys[key_idx], 150).bitmaps(keys), axis=1, count=150
    )
    assert matches[has_key].all() and 0 < matches[~has_key].mean() < 0.01


def test_score_upper_bounds_are_valid_and_prune_most_documents(sample_docs):
    texts = pa.array([doc["text"] for doc in sample_docs], pa.binary())
    words = word_blocks.Words.of(texts, search.SEPARATORS)
    row = search._build_index_row(pa.array(range(len(texts))), words)
    damping = partial(Bm25().damping, n_docs=len(texts), n_terms=len(words.ids))
    term_ids = np.unique(words.ids[5000:5040])
    terms = words.vocabulary.take(term_ids)
    doc_freqs = row["n_holders"].flatten().to_numpy()[term_ids]
    block = search._IndexBlock(row, terms, word_blocks.hashes(terms), damping)
    query = np.arange(len(terms)), (1000 * np.log(len(texts) / doc_freqs)).astype(
        np.int64
    )
    bounds = block.bounds(*query)
    scores = block.scores(np.arange(len(bounds)), *query)
    assert (bounds >= scores).all() and (bounds >= np.sort(scores)[-10]).mean() < 0.05
