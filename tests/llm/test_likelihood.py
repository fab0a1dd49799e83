"""Check lattice likelihoods against brute-force segmentation and a reference forward algorithm."""

import math
import zlib
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm import likelihood, queries, word_blocks
from spendscope.llm.lattice import Lattice, Vocabulary
from spendscope.llm.likelihood import LanguageModel, read_vocabulary
from spendscope.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

SCORES = {
    "▁": -2.5,
    "▁a": -1.5,
    "a": -2.1,
    "b": -2.2,
    "ab": -1.7,
    "bab": -3.3,
    "é": -4.5,
}
SMALL_VOCABULARY = Vocabulary.of(SCORES)
SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


@pytest.fixture(scope="module")
def published():
    return read_vocabulary(resolve_tokenizer_path(queries.PIECE_VOCABULARY))


def enumerate_segmentations(text, weights):
    """Yield every segmentation of the text into vocabulary pieces, with its probability."""
    if not text:
        yield [], 1.0
    for piece in (text[:n] for n in range(1, len(text) + 1) if text[:n] in weights):
        for rest, probability in enumerate_segmentations(text[len(piece) :], weights):
            yield [piece, *rest], weights[piece] * probability


def compute_whole_text_score(text, vocabulary):
    """Return the log10 likelihood from one forward pass over the whole text, not word by word."""
    scores = dict(zip(vocabulary.pieces, vocabulary.scores))
    max_piece_len = max(map(len, scores))
    encoded = "".join(
        f" {word}" for word in [*split_words(lower_ascii(text)), "\n"]
    ).encode()
    log_alpha = [0.0]
    for end in range(1, len(encoded) + 1):
        starts = [
            n
            for n in range(max(0, end - max_piece_len), end)
            if encoded[n:end] in scores
        ]
        log_alpha.append(
            np.logaddexp.reduce([log_alpha[n] + scores[encoded[n:end]] for n in starts])
        )
    return log_alpha[-1] / math.log(10)


def compute_trained_scores(texts, vocabulary, train_texts):
    """Score each text by interpolating discounted word counts with subword likelihoods."""

    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    eos_score = compute_whole_text_score("", vocabulary)

    @cache
    def score_token(token):
        subword_score = (
            compute_whole_text_score(token, vocabulary) - eos_score
            if token
            else eos_score
        )
        log_backoff = subword_score * math.log(10) + math.log(0.75 * len(counts))
        log_discounted_count = (
            math.log(counts[token] - 0.75) if token in counts else -math.inf
        )
        return (
            np.logaddexp(log_backoff, log_discounted_count) - math.log(counts.total())
        ) / math.log(10)

    return [math.fsum(map(score_token, tokenize(text))) for text in texts]


def compute_base_scores(rows, train_texts):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), base_score


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sort_rows(expected)):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_forward_backward_matches_brute_force_segmentation():
    words = [
        "".join(w).encode() for n in range(1, 5) for w in product("abé?", repeat=n)
    ]
    weights = dict(zip(SMALL_VOCABULARY.pieces, np.exp(SMALL_VOCABULARY.scores)))
    counts = np.arange(len(words)) % 3
    word_probs, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        segmentations = list(enumerate_segmentations(b" " + word, weights))
        word_probs.append(sum(probability for _, probability in segmentations))
        for pieces, probability in segmentations:
            for piece in pieces:
                expected_counts[piece] += count * probability / word_probs[-1]
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY)
    assert lattice.log_likelihoods() == pytest.approx(np.log(word_probs))
    assert lattice.expected_uses(counts) == pytest.approx(
        [expected_counts[piece] for piece in SMALL_VOCABULARY.pieces]
    )


def test_vocabulary_is_normalized_and_preserves_probability_ratios(published):
    weights = dict(zip(SMALL_VOCABULARY.pieces, SMALL_VOCABULARY.scores))
    assert weights[b" a"] - weights[b"bab"] == pytest.approx(
        SCORES["▁a"] - SCORES["bab"]
    )
    weights = dict(zip(published.pieces, np.exp(published.scores)))
    assert sum(weights.values()) == pytest.approx(1) and b" The" not in weights
    assert weights[b" the"] > weights[b" theory"] > weights[b"\xff"] > 0


@pytest.mark.parametrize("n_common", [0, 40, 10**6])
def test_edge_case_rows_match_reference_scores(
    spark, shuffled_joins, monkeypatch, n_common
):
    monkeypatch.setattr(likelihood, "MAX_COMMON_WORDS", n_common)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 500)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 40,
        *(generate_text(seed, 80, "abA") for seed in range(6)),
    ]
    unseen_texts = ["unheard of", generate_text(9, 8000, "abé"), "ab" * 15_000]
    rows = [
        *enumerate(train_texts + unseen_texts),
        (None, "ab b"),
        (3, "one"),
        (3, "other"),
    ]
    model = LanguageModel.fit(
        with_conflicting_columns(documents(spark, train_texts)), SMALL_VOCABULARY
    )
    actual = collect_sorted_rows(
        model.score(with_conflicting_columns(create_docs_df(spark, rows))),
        *SCORE_COLUMNS,
    )
    scores = compute_trained_scores(
        [text for _, text in rows], model.vocabulary, train_texts
    )
    assert_close(
        actual,
        [(*base, s) for base, s in zip(compute_base_scores(rows, train_texts), scores)],
    )


def test_untrained_model_falls_back_to_vocabulary_scores(spark):
    docs = documents(spark, ["ab bab", None])
    model = LanguageModel.fit(docs.limit(0), SMALL_VOCABULARY)
    scores = [
        compute_whole_text_score(text, SMALL_VOCABULARY) for text in ("ab bab", "")
    ]
    expected = [(0, 3, 0, 0.0, scores[0]), (1, 1, 0, 0.0, scores[1])]
    assert_close(collect_sorted_rows(model.score(docs), *SCORE_COLUMNS), expected)
    assert model.score(docs.limit(0)).collect() == []
    assert (
        LanguageModel.fit(docs, SMALL_VOCABULARY, adaptation=0).vocabulary
        is SMALL_VOCABULARY
    )


def test_adaptation_lowers_perplexity_more_for_held_out_text_than_noise(
    spark, sample_docs, published
):
    texts = [doc["text"] for doc in sample_docs]
    held_out_df = documents(
        spark, [" ".join(texts[:50]), generate_text(1, 500, "qxzjkvw0123")]
    )
    before, after = (
        collect_sorted_rows(model.score(held_out_df), "doc_id", "perplexity")
        for adaptation in (0, 0.5)
        for model in [
            LanguageModel.fit(documents(spark, texts[50:]), published, adaptation)
        ]
    )
    text_gain, noise_gain = (old / new for (_, old), (_, new) in zip(before, after))
    assert text_gain > 20 and noise_gain < 2 and before[0][1] < before[1][1]


def test_held_out_text_of_known_words_scores_close_to_unigram_baseline(
    spark, published
):
    # The words are synthetic, so each one splits into several vocabulary pieces.
    words = generate_text(0, 300).split()
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words, 200)) for _ in range(55)]
    model = LanguageModel.fit(documents(spark, texts[5:]), published)
    scores = collect_sorted_rows(
        model.score(documents(spark, texts[:5])), "score", "base_score"
    )
    assert [score / base_score for score, base_score in scores] == pytest.approx(
        [1] * 5, abs=0.02
    )


def test_report_trains_on_90_percent_split(spark, sample_dir, sample_docs):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    report = (
        queries.document_likelihoods(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    actual = list(report[SCORE_COLUMNS[:-1]].itertuples(index=False, name=None))
    assert_close(actual, list(compute_base_scores(rows, train_texts)))
    assert set(report.doc_id[report.held_out]) == held_out_ids
    assert set(report.train_tokens) == {report.n_tokens[~report.held_out].sum()}
    assert np.isfinite(report.score).all() and (report.score < 0).all()
