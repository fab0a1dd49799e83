import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from spendscope.llm import queries
from spendscope.llm.bpe import BytePairCodec, merge_symbols
from spendscope.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import columns, collect_sorted_rows

FRAGMENTS = [
    *"ab'sS 1.\n\t\r\x1c\x1f\x85\u00a0\u180e\u2028\u3000\u0301ΣİÉ😀½\u1100\u1161",
    *("  ", "'ll", "the", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>"),
]


def library_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_library(spark, path, texts):
    codec = BytePairCodec(spark, path)
    tokenizer = Tokenizer.from_file(path)
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", codec.encode("text")
    )
    actual = collect_sorted_rows(docs.select("doc_id", "ids", codec.decode("ids")))
    assert [row[1:] for row in actual] == [
        library_round_trip(tokenizer, text) for text in texts
    ]


def altered(tmp_path, section, **overrides):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text()
    )
    config[section] |= overrides
    (tmp_path / "altered.json").write_text(json.dumps(config))
    return str(tmp_path / "altered.json")


def test_round_trip_query_matches_library(spark, sample_dir, sample_docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc in sample_docs:
        ids, decoded = library_round_trip(tokenizer, doc["text"])
        digests = sha256(" ".join(map(str, ids))), sha256(decoded)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_edge_case_texts_match_library(spark, name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        generate_text(1, 20_000),
    ]
    assert_matches_library(spark, resolve_tokenizer_path(name), texts)


def test_prefix_space_tokenizer_encodes_unsplit_text(spark, tmp_path):
    path = altered(tmp_path, "pre_tokenizer", add_prefix_space=True)
    assert_matches_library(spark, path, ["two\nlines and\ttabs"])


def test_decodes_truncated_utf8_and_unknown_ids(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    ids = [*tokenizer.encode("a😀").ids[:-1], 10**6, 65]
    decoded = columns(spark, ids=[ids, None]).select(
        BytePairCodec(spark, path).decode("ids")
    )
    assert collect_sorted_rows(decoded) == [(None,), (tokenizer.decode(ids),)]


def test_merge_breaks_ties_leftmost_and_skips_stale_pairs():
    assert merge_symbols([1, 1, 1], {(1, 1): (0, 2)}) == [2, 1]
    assert merge_symbols([1, 2, 3], {(1, 2): (1, 4), (2, 3): (0, 5)}) == [1, 5]
    assert merge_symbols(
        [1, 2, 3], {(1, 2): (1, 4), (2, 3): (0, 5), (1, 5): (2, 6)}
    ) == [6]
    assert merge_symbols([], {}) == []


def test_rejects_unsupported_options(spark, tmp_path):
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(spark, altered(tmp_path, "model", dropout=0.1))


def test_encode_handles_empty_input(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(queries.WORD_TOKENIZER))
    assert documents(spark, []).select(codec.encode("text")).collect() == []
