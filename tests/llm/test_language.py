import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm import kneser_ney, queries
from spendscope.llm.language import LanguageIdentifier
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

ALPHABETS = {"el": "αβγδεζηθ", "xx": "abcdefgh", "yy": "efghijkl"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(n, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(150)
    ]
    texts, langs = zip(
        *rows, (generate_text(0, 500, "stuvwxyz"), None), (None, "zz"), ("123", "zz")
    )
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, texts, lang=langs))
    )


def reference_kneser_ney_bits(corpus, text, order):
    """Return the text's information content in bits under textbook interpolated Kneser-Ney."""

    def extract_ngrams(line):
        return [(" " * (order - 1) + line)[n : n + order] for n in range(len(line))]

    counts = {
        order: Counter(ngram for line in corpus for ngram in extract_ngrams(line))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram):
        if not ngram:
            return 2.0 ** -kneser_ney.symbol_bits(order)
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            1 + list(ngram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff = discount * len(context_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff) / sum(context_counts)

    return -sum(np.log2(probability(ngram)) for ngram in extract_ngrams(text))


def fitted(spark, corpus):
    train_df = documents(spark, corpus, lang=["xx"] * len(corpus)).drop("doc_id")
    return kneser_ney.fit_models(kneser_ney.count_ngrams(train_df, 4), 4)["xx"]


def test_model_matches_reference_kneser_ney(spark, monkeypatch):
    corpus = [generate_text(n, 40, "abcdé") for n in range(5)]
    texts = [generate_text(9, 20, "abcdéz"), "a"]
    model = fitted(spark, corpus)
    monkeypatch.setattr(kneser_ney, "_CHARS_AT_ONCE", 7)
    bits, n_chars = kneser_ney.compute_information_bits(pa.array(texts), [model], 4)
    assert bits[:, 0] == pytest.approx(
        [reference_kneser_ney_bits(corpus, text, 4) for text in texts]
    )
    assert n_chars.tolist() == list(map(len, texts))


def test_training_sample_is_capped_and_retains_all_ngrams(spark):
    texts = [chr(0x4E00 + n) * 5 for n in range(300)] + ["一" * 5] * 300
    docs = documents(spark, texts, lang=["zh"] * 600)
    model = LanguageIdentifier.fit(docs, texts_per_language=40).models["zh"]
    assert [len(level.keys) for level in model.shares] == [40, 80, 120, 160]


def test_prediction_and_rejection_match_reference_on_small_corpus(spark):
    rows = [
        (generate_text(n, 12, ALPHABETS[lang]), lang)
        for lang in ("xx", "yy")
        for n in range(50)
    ]
    docs = documents(spark, [text for text, _ in rows], lang=[lang for _, lang in rows])
    train_rows = collect_sorted_rows(
        docs.filter("pmod(xxhash64(text), 10) != 0"), "text", "lang"
    )
    unseen_texts = [
        generate_text(99, 6, alphabet) for alphabet in ("abcdef", "ghijkl", "stuvwxyz")
    ]
    predictions = collect_sorted_rows(
        LanguageIdentifier.fit(docs).identify(documents(spark, unseen_texts))
    )
    for text, (_, lang, _, cross_entropy, _) in zip(unseen_texts, predictions):
        bits = {
            k: reference_kneser_ney_bits(
                [t for t, label in train_rows if label == k], text, 4
            )
            for k in ("xx", "yy")
        }
        assert lang == min(bits, key=bits.get)
        assert cross_entropy == pytest.approx(bits[lang] / len(text))
    assert [(row[2] > 0.5, row[4]) for row in predictions] == [(True, False)] * 2 + [
        (False, True)
    ]


def test_identifies_held_out_documents(spark, sample_dir, sample_docs):
    predictions = {
        row.doc_id: row for row in queries.language_id(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    held_out = [
        (predictions[doc["doc_id"]], doc)
        for doc in sample_docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert np.mean([row.lang_pred == doc["lang"] for row, doc in held_out]) > 0.98
    assert np.mean([row.rejected for row, _ in held_out]) < 0.01


def test_rejects_only_unknown_languages(spark, identifier):
    known_texts = [
        generate_text(1000 + n, 2 + 3 * n, ALPHABETS["yy"]) for n in range(60)
    ]
    unknown_texts = [generate_text(n, 20, "stuvwxyz") for n in range(20)]
    predictions = collect_sorted_rows(
        identifier.identify(documents(spark, known_texts + unknown_texts))
    )
    assert [row[-1] for row in predictions] == [False] * 60 + [True] * 20
    assert {row[1] for row in predictions[:60]} == {"yy"}
    assert {row[1] for row in predictions[60:]} <= set(ALPHABETS)
    assert max(row[2] for row in predictions[60:]) < 0.01


def test_handles_edge_case_rows(spark, identifier):
    mostly_greek = generate_text(1, 2000, ALPHABETS["xx"]) + generate_text(
        1, 400_000, ALPHABETS["el"]
    )
    rows = [(None, "ΑΒΓ"), (1, None), (2, ""), (3, "12 😀!"), (4, mostly_greek)]
    docs = with_conflicting_columns(
        corpora.create_docs_df(spark, [*rows, (5, "cab"), (5, "cab")])
    )
    predictions = collect_sorted_rows(identifier.identify(docs))
    assert [row[1] for row in predictions] == [
        "el",
        "und",
        "und",
        "und",
        "el",
        "xx",
        "xx",
    ]
    assert predictions[1] == (1, "und", 0.0, None, True)
    accepted_df = identifier.drop_rejected(docs)
    assert collect_sorted_rows(accepted_df, "doc_id") == [(None,), (4,), (5,), (5,)]
    corpora.assert_columns_preserved(accepted_df, docs)


def test_breaks_ties_by_language_sort_order(spark):
    docs = documents(spark, ["same text"] * 2, lang=["b", "a"])
    predictions_df = LanguageIdentifier.fit(docs).identify(docs)
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score", "rejected")
        == [("a", 0.5, False)] * 2
    )


def test_fit_and_identify_handle_empty_input(spark, identifier):
    empty_df = documents(spark, [], lang=[])
    predictions_df = LanguageIdentifier.fit(empty_df).identify(
        documents(spark, ["text"])
    )
    assert collect_sorted_rows(predictions_df) == [(0, "und", 0.0, None, False)]
    assert identifier.identify(empty_df).collect() == []
