import random

import pytest
import xxhash

from spendscope.llm import queries
from spendscope.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import columns, collect_sorted_rows


def plain_fingerprint(text):
    words = corpora.split_words(corpora.lower_ascii(text))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def are_close(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 3


def test_report_matches_all_pairs_comparison(spark, sample_dir, sample_docs):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in sample_docs
    }
    components = corpora.find_connected_components(
        fingerprints, lambda a, b: are_close(fingerprints[a], fingerprints[b])
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", min(components[n]), len(components[n]))
        for n in sorted(fingerprints)
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_fingerprints_match_reference_on_edge_cases_and_long_texts(spark):
    texts = [*corpora.EDGE_CASE_TEXTS, "a b c d", generate_text(1, 70_000)]
    actual = collect_sorted_rows(
        find_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    )
    assert [row[1] % 2**64 for row in actual] == list(map(plain_fingerprint, texts))
    assert [row[2] for row in actual[:4]] == [0, 0, 0, 3]


@pytest.mark.parametrize("bucket_rows", [1024, 24])
def test_skewed_buckets_preserve_connected_components(spark, bucket_rows):
    rng = random.Random(2)
    varying_bits = [63, *rng.sample(range(63), 21)]
    unsigned_fingerprints = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.25) for _ in range(400)
    }
    fingerprints = [value - 2**64 * (value >> 63) for value in unsigned_fingerprints]
    edges = set(
        collect_sorted_rows(
            build_fingerprint_edges(
                columns(spark, fingerprint=fingerprints), 3, 1, bucket_rows
            )
        )
    )
    expected = corpora.find_connected_components(fingerprints, are_close)
    assert (
        corpora.find_connected_components(fingerprints, lambda a, b: (a, b) in edges)
        == expected
    )
    assert 1 < max(map(len, expected.values())) < len(fingerprints)


def test_deduplication_keeps_one_row_per_component(spark, either_join):
    text = generate_text(3, 3000)
    other_text = generate_text(4, 300)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (5, other_text),
        (9, None),
        (8, ""),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduped_df = drop_near_duplicates(docs)
    assert set(collect_sorted_rows(deduped_df, "doc_id", "text")) == {
        (5, text),
        (5, other_text),
        (8, ""),
    }
    assert deduped_df.count() == 3
    corpora.assert_columns_preserved(deduped_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
