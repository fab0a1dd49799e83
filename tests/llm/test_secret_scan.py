"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re

import pytest

from spendscope.llm import queries, trigrams
from spendscope.llm.secret_scan import (
    BASE_RULES,
    SECRET_RULES,
    find_secrets,
    redact_secrets,
)
from tests.llm import corpora
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_sorted_rows

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA" + "X" * 16


def plain_spans(text):
    rules = [
        ("assign", re.compile(SECRET_ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def holds(query, text):
    term_matches = (
        term in text if isinstance(term, str) else holds(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_report_matches_full_scan(spark, sample_dir, sample_docs):
    expected = []
    for doc in sample_docs:
        spans = plain_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        expected.append(
            (doc["doc_id"], *counts, corpora.sha256(serialized_spans), serialized_spans)
        )
    assert collect_sorted_rows(queries.secret_report(spark, sample_dir)) == expected


def test_spans_in_random_texts_match_full_scan(spark, either_join):
    fragments = [
        "token",
        "PassWord",
        "API_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
    ]
    fragments += ["abc", "abcdef012345", ACCESS_KEY, "AKIA", "\n", "é"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(200)
    ] + corpora.EDGE_CASE_TEXTS
    texts += [
        "token: token: abcdefgh",
        "é" * 511 + "secret=abcdef",
        "é token=abcdef " * 3000,
    ]
    secrets_df = find_secrets(
        with_conflicting_columns(documents(spark, texts)), BASE_RULES
    )
    assert [
        list(map(tuple, spans)) for _, spans in collect_sorted_rows(secrets_df)
    ] == list(map(plain_spans, texts))


def test_rows_with_duplicate_ids_keep_separate_spans(spark):
    ids, texts = zip(
        (None, ACCESS_KEY), (0, "clean"), (-7, ACCESS_KEY), (-7, ACCESS_KEY), (-7, "")
    )
    actual = collect_sorted_rows(find_secrets(documents(spark, texts, ids), BASE_RULES))
    assert [(doc_id, len(spans)) for doc_id, spans in actual] == [
        (None, 1),
        (-7, 0),
        (-7, 1),
        (-7, 1),
        (0, 0),
    ]


def test_detects_known_secret_formats_with_full_index(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 16,
        "google_key": "AIza" + "x" * 35,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_password": "://user:madeup@",
    }
    docs = documents(spark, [f"see {text} here" for text in examples.values()])
    actual = collect_sorted_rows(find_secrets(docs, index=trigrams.build_index(docs)))
    assert [list(map(tuple, spans)) for _, spans in actual] == [
        [(kind, 4, 4 + len(text))] for kind, text in examples.items()
    ]


def test_index_returns_only_documents_with_all_trigrams(spark):
    docs = documents(
        spark, ["my API_KEY", "api and key", "apikey", "nothing"], [0, 1, 2, 64]
    )
    candidates_df = trigrams.search(
        trigrams.build_index(docs), [trigrams.build_trigram_query("api_?key")]
    )
    assert collect_sorted_rows(candidates_df) == [(0, 1 << 0, "1"), (0, 1 << 2, "1")]


def test_only_hex_rule_requires_full_scan():
    unindexed_rules = [
        rule
        for rule in SECRET_RULES
        if trigrams.build_trigram_query(rule.pattern) == trigrams.MATCH_ALL
    ]
    assert [rule.kind for rule in unindexed_rules] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "(abc)?", "abc|d", r"abc\p{L}", "[a[bc]]de", "(?iu)key"]
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    atoms = "a b C abc [ab] [^a] . (ab|ca) (a|bcb) (?:abca|b+) (?!cc)a".split()
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcC", k=12)) for _ in range(200)]
    for _ in range(400):
        quantifiers = rng.choices(["", "", "", "?", "*", "+", "{2}", "{1,3}"], k=4)
        pattern = "".join(rng.choice(atoms) + quantifier for quantifier in quantifiers)
        query = trigrams.build_trigram_query(pattern)
        assert all(
            holds(query, text.lower()) for text in texts if re.search(pattern, text)
        )


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"é token={ACCESS_KEY}/x, then {'0a' * 12}", ACCESS_KEY, "clean", "", None]
    docs = with_conflicting_columns(
        documents(spark, texts).selectExpr("*", "-1L AS n_chars")
    )
    redacted_df = redact_secrets(docs, BASE_RULES, mask="***", length_column="n_chars")
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        (0, "é ***, then ***", 15),
        (1, "***", 3),
        (2, "clean", -1),
        (3, "", -1),
        (4, None, -1),
    ]
    corpora.assert_columns_preserved(redacted_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, []), BASE_RULES).isEmpty()
