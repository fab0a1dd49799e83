import random
import re
from collections import Counter

import pyarrow.parquet as pq
import numpy as np
import pytest
from pyspark.sql.functions import col

from spendscope.llm import queries
from spendscope.llm.label_model import LabelModel
from spendscope.llm.quality import score_quality, text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import columns, collect_sorted_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_matches_reference_counts_and_labels(spark, sample_dir, sample_docs):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in sample_docs:
        row, counts = rows_by_id[doc["doc_id"]], plain_counts(doc["text"])
        assert row[1:6] == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[-1] > counts[0])
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    eligible_labels = [
        label for label in labels if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        rows_by_id[x["doc_id"]].kept == x["quality"] for x in eligible_labels
    ) > 0.98 * len(eligible_labels)


def test_text_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAb#é \n\t\r\u00a0", k=80)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        generate_text(1, 100_000, "ab"),
    ]
    stats_df = text_statistics(with_conflicting_columns(documents(spark, texts)))
    assert [row[1:] for row in collect_sorted_rows(stats_df, *BASE_COLUMNS)] == list(
        map(plain_counts, texts)
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.5]
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=20_000)
    votes = {
        f"rule_{n}": [
            (rng.random() < 0.8) * (y if rng.random() < accuracy else -y)
            for y in true_labels
        ]
        for n, accuracy in enumerate(accuracies)
    }
    votes_df = columns(spark, **votes)
    vote_cols = list(map(col, votes))
    model = LabelModel.fit(votes_df, vote_cols)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    assert model.belief((1, 0, -1, -1, -1)) > 0.5 > model.belief((-1, 0, 0, 1, 1))
    for *pattern, posterior in (
        votes_df.distinct().select("*", model.posterior(vote_cols)).collect()
    ):
        assert posterior == pytest.approx(model.belief(pattern))


def test_fit_on_aggregated_patterns_matches_row_level_em(spark):
    rng = np.random.default_rng(0)
    votes = rng.choice([1, 1, -1], (600, 1)) * rng.choice([1, 1, 1, 1, 0, -1], (600, 4))

    def estimate_accuracies(weights, label):
        return (weights @ (votes == label) / 600 + 0.0014) / (
            weights @ (votes != 0) / 600 + 0.002
        )

    def compute_likelihoods(accuracy, label):
        return np.select(
            [votes == label, votes == -label], [accuracy, 1 - accuracy], 1
        ).prod(1)

    posteriors = 1.0 * (votes >= 0).all(axis=1)
    for _ in range(3000):
        prior = (posteriors.mean() + 0.0014) / 1.002
        joint_good = prior * compute_likelihoods(estimate_accuracies(posteriors, 1), 1)
        posteriors = joint_good / (
            joint_good
            + (1 - prior)
            * compute_likelihoods(estimate_accuracies(1 - posteriors, -1), -1)
        )
    model = LabelModel.fit(
        columns(spark, **dict(zip("abcd", votes.T))), list(map(col, "abcd"))
    )
    assert list(map(model.belief, votes)) == pytest.approx(posteriors, abs=1e-6)


def test_min_quality_threshold_is_inclusive(spark):
    docs = documents(spark, [generate_text(1, 80)])
    quality = score_quality(docs)[0].first().quality
    thresholds = quality, np.nextafter(quality, 2).item()
    assert [score_quality(docs, min_quality=q)[0].first().kept for q in thresholds] == [
        True,
        False,
    ]


def test_single_negative_vote_does_not_reject_document(spark):
    clean_texts = [generate_text(n, 80) for n in range(60)]
    uppercase_texts = [text.upper() for text in clean_texts[:6]]
    noisy_texts = [text.replace(" ", " ### ") for text in clean_texts[:15]]
    scored_df, _ = score_quality(
        documents(spark, clean_texts + uppercase_texts + noisy_texts)
    )
    verdicts = [
        row[1:]
        for row in collect_sorted_rows(scored_df, "doc_id", "kept", "objections")
    ]
    assert verdicts[:66] == [(True, "")] * 60 + [(True, "capitals")] * 6
    assert not any(kept for kept, _ in verdicts[66:])


def test_clean_documents_pass_at_base_filter_thresholds(spark):
    words = generate_text(1, 75).split()
    half_repeated = " ".join(words + words[:25])
    texts = [
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(2, 49),
        half_repeated,
        f"{half_repeated} {words[25]}",
    ]
    scored_df, _ = score_quality(
        documents(spark, [*texts, None], [None, 0, 1, 2, 3, 4])
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "base_failed", "kept")
    assert [row[1] for row in actual] == [False, False, True, False, True, True]
    assert actual[0][2] and actual[1][2]


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, []))[0].isEmpty()
