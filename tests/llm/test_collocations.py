"""Tests for collocation extraction against a brute-force n-gram count."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from spendscope.llm import phrase_counts, queries, queries_sql, word_blocks
from spendscope.llm.collocations import cohesion_score, find_collocations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, columns, collect_sorted_rows

ROWS = [
    *((text, lang) for text in EDGE_CASE_TEXTS * 10 for lang in (None, "")),
    *(
        (generate_text(seed, 900, "aB").replace("aaa ", "aaa, "), "xx")
        for seed in range(8)
    ),
    ("Two\t words; " * 5, "und"),
    ("so " * 60_000, "yy"),
    ("New York City! " * 10 + "new york. " * 10 + "york city? " * 11, "en"),
    ("left\nright\x0bleft:right " * 30, "en"),
    ("nine times only. " * 9, "zz"),
]


def brute_force_collocations(
    rows, max_words=3, min_count=10, nested_percent=50, top=2000
):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts["und" if lang is None else lang].update(runs(words, max_words))
    for lang, freq in sorted(counts.items()):
        n = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase, a in freq.items() if len(phrase) > 1 and a >= min_count
        }
        nested = {
            subphrase
            for phrase in candidates
            for subphrase in runs(phrase, len(phrase) - 1)
            if 100 * freq[phrase] >= nested_percent * freq[subphrase]
        }
        scored = []
        for phrase in candidates - nested:
            a, splits = freq[phrase], [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [10**6 * a * a // (left * right) for left, right in splits]
            weakest_split = splits[scores.index(min(scores))]
            scored.append((-min(scores), -a, " ".join(phrase).encode(), *weakest_split))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def runs(words, max_n):
    return [
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    texts, langs = zip(*ROWS)
    return with_conflicting_columns(
        documents(spark, texts, [None] * len(texts), lang=langs)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.collocations(spark, sample_dir)
    assert_matches_sql(result, queries_sql.COLLOCATIONS_SQL, sample_dir)
    assert {dtype for _, dtype in result.drop("lang", "phrase").dtypes} == {"bigint"}


def test_edge_cases_match_brute_force(docs):
    actual = collect_sorted_rows(find_collocations(docs))
    assert actual == list(brute_force_collocations(ROWS))
    english_phrases = [phrase for lang, _, phrase, *_ in actual if lang == "en"]
    assert english_phrases == ["york city", "new york city", "right left"]


def test_hash_collisions_across_blocks_do_not_affect_results(
    docs, shuffled_joins, monkeypatch
):
    # This base forces collisions: swapping words two positions apart gives the same fingerprint.
    monkeypatch.setattr(phrase_counts, "_BASE", 2**64 - 1)
    monkeypatch.setattr(phrase_counts, "FINGERPRINT_BITS", 8)
    monkeypatch.setattr(phrase_counts, "GRAMS_PER_BUCKET", 20_000)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 3000)
    params = {"max_words": 4, "min_count": 3, "nested_percent": 80, "top": 60}
    assert collect_sorted_rows(find_collocations(docs, **params)) == list(
        brute_force_collocations(ROWS, **params)
    )


def test_bigrams_only_without_lang_column(docs):
    expected = brute_force_collocations([(text, None) for text, _ in ROWS], max_words=2)
    assert collect_sorted_rows(
        find_collocations(docs.drop("lang"), max_words=2)
    ) == list(expected)


def test_empty_input_returns_no_collocations(docs):
    result = find_collocations(docs.limit(0))
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result.collect() == []


def test_rolling_hash_matches_polynomial_hash():
    values = np.random.default_rng(0).integers(2**64, size=50, dtype=np.uint64)
    actual = phrase_counts.RollingHash(values).of(np.arange(48), 3)
    powers = [phrase_counts._BASE**n for n in range(3)]
    assert actual.tolist() == [
        values[i : i + 3].astype(object) @ powers % 2**64 for i in range(48)
    ]


def test_cohesion_score_is_exact_beyond_64_bits(spark):
    a = 9 * 10**15
    counts = columns(spark, a=[a, a, a // 3], l=[a, a + 1, a], r=[a, a, a - 1])
    actual = counts.select(cohesion_score(*map(col, "alr")))
    assert collect_sorted_rows(actual) == [(111_111,), (999_999,), (1_000_000,)]
