"""Tests for fold assignment, feature selection and model evaluation."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spendscope.learning import evaluation
from spendscope.learning.folds import assign_folds
from spendscope.learning.forest import (
    ForestConfig,
    assign_rows_to_trees,
    build_training_blocks,
    train_trees,
    permutation_importances,
)
from spendscope.learning.selection import HitCounter, rank_importance, select_features
from tests.support import columns, collect_sorted_rows


@pytest.mark.parametrize(
    "n_rows, sizes",
    [(25, [3, 2, 3, 2, 3, 2, 2, 3, 2, 3]), (10, [1] * 10), (1, [1]), (0, [])],
)
def test_folds_are_equal_width_intervals(spark, n_rows, sizes):
    folds_df = assign_folds(spark.range(n_rows), order=["id"])
    assert collect_sorted_rows(folds_df.groupBy("fold").count()) == list(
        enumerate(sizes, 1)
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data spanning several blocks, with a label driven by `wide` and `narrow`."""
    rng = np.random.default_rng(4)
    wide, narrow, noise = (
        rng.integers(cardinality, size=9000) for cardinality in (400, 3, 50)
    )
    return columns(
        spark,
        txn_id=range(9000),
        wide=wide.astype(str),
        narrow=np.array(["", " ", "É"])[narrow],
        noise=noise.astype(str),
        unique=np.arange(9000).astype(str),
        constant=["same"] * 9000,
        vaccine=rng.binomial(1, 0.05 + 0.6 * (wide % 3 == 0) + 0.3 * (narrow == 0)),
    )


def test_only_informative_features_are_confirmed(planted):
    features = ["constant", "narrow", "noise", "unique", "wide"]
    selection = select_features(planted, features)
    decisions = ["rejected", "confirmed", "rejected", "rejected", "confirmed"]
    assert collect_sorted_rows(selection.decisions) == list(zip(features, decisions))
    assert collect_sorted_rows(selection.summary(), "position", "feature")[3:] == [
        (4, "narrow"),
        (5, "wide"),
    ]
    assert {n for _, n in selection.history.groupBy("run").count().collect()} == {5}


def test_importances_depend_on_seed_not_partitioning(planted):
    def compute_importances(df, seed):
        history = select_features(df, ["narrow", "noise"], seed, max_runs=2).history
        return [importance for *_, importance in collect_sorted_rows(history)]

    baseline = compute_importances(planted, 1)
    assert compute_importances(planted.repartition(5), 1) == pytest.approx(baseline)
    assert compute_importances(planted, 2) != pytest.approx(baseline)


@pytest.mark.parametrize("n_rows", [30, 1000, 200_000])
def test_forest_size_is_independent_of_row_count(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id AS txn_id", "0 AS label", "1.5D AS value")
    config = ForestConfig(7, rows_per_tree=400)
    assigned_df = assign_rows_to_trees(df, n_rows, "label", ["value"], config, seed=0)
    block_sizes = [
        len(block.rows)
        for block in build_training_blocks(assigned_df, config).collect()
    ]
    assert block_sizes == pytest.approx([min(n_rows, 400)] * 7, rel=0.2)


def test_importances_are_driven_by_rows_outside_training_blocks(spark):
    config = ForestConfig(12, rows_per_tree=200)
    features = ["telling", "other"]
    df = spark.range(30_000).selectExpr(
        "id txn_id",
        "int(id % 2) label",
        "double(id % 2) telling",
        "double(id % 7) other",
    )
    assigned_df = assign_rows_to_trees(df, 30_000, "label", features, config, seed=0)
    trees = train_trees(
        build_training_blocks(assigned_df, config), [0, 1], [1], config, seed=0
    )
    flipped_df = assigned_df.withColumn("label", expr("if(in_block, label, 1 - label)"))
    baseline, flipped = (
        collect_sorted_rows(permutation_importances(d, trees, 2, config))
        for d in (assigned_df, flipped_df)
    )
    assert assigned_df.count() == 30_000 and baseline[0][2] > 5 and flipped[0][2] < -5


def test_single_class_input_leaves_features_tentative(planted):
    selection = select_features(planted.filter("vaccine = 1"), ["wide"])
    assert collect_sorted_rows(
        selection.summary(), "decision", "median_importance"
    ) == [("tentative", None)]
    assert collect_sorted_rows(selection.attribute_ranking())[2:] == [
        ("shadowMin", [], None, 3, None),
        ("wide", [], None, 4, "tentative"),
    ]


def test_five_features_need_nine_consistent_runs_to_reach_significance():
    counter = HitCounter("abcde", significance=0.01)
    for run in range(9):
        assert len(counter.having("tentative")) == 5
        counter.record(
            {"a": 2, "b": 0, "c": 1, "d": 2 * (run % 2), "e": run + 1}, best_shadow=1
        )
    assert (counter.having("confirmed"), counter.having("rejected")) == (
        ["a"],
        ["b", "c"],
    )


def test_ranking_ignores_non_finite_importances(spark):
    importances = [1, 3, -math.inf, math.nan, math.inf, None, 2]
    history = columns(spark, feature=[*"aaaabbc"], importance=importances)
    assert collect_sorted_rows(rank_importance(history)) == [
        ("a", 2, 2, 2),
        ("b", 0, None, 1),
        ("c", 1, 2, 3),
    ]


def test_probability_at_threshold_predicts_negative_class(spark):
    scored_df = columns(
        spark, probability=[0.9, 0.6, 0.5, 0.2, 0.1], vaccine=[1, 0, 1, 0, 0]
    )
    cells = collect_sorted_rows(evaluation.confusion_matrix(scored_df))
    assert cells == [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 1)]
    metrics = evaluation.compute_metrics(scored_df).first()
    assert (metrics.accuracy, metrics.auc) == pytest.approx((0.6, 5 / 6))


@pytest.mark.usefixtures("many_partitions")
def test_auc_and_threshold_curve_match_brute_force(spark):
    rng = np.random.default_rng(6)
    scores = rng.integers(201, size=1500) / 200
    labels = rng.binomial(1, scores)
    scored_df = columns(spark, probability=scores, vaccine=labels)
    positive_scores = scores[labels == 1]
    negative_scores = scores[labels == 0]
    concordance = (np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert evaluation.compute_metrics(scored_df).first().auc == pytest.approx(
        concordance.mean(), rel=1e-12
    )
    assert collect_sorted_rows(
        evaluation.threshold_curve(scored_df), "threshold_pct", "tp", "tn"
    ) == [
        (pct, (positive_scores > pct / 100).sum(), (negative_scores <= pct / 100).sum())
        for pct in range(101)
    ]


def test_empty_input_yields_zero_counts_and_null_ratios(spark):
    scored_df = columns(spark, probability=[0.5], vaccine=[1]).limit(0)
    assert collect_sorted_rows(evaluation.compute_metrics(scored_df)) == [
        (0,) * 6 + (None,) * 6
    ]
    assert (
        collect_sorted_rows(evaluation.confusion_matrix(scored_df), "n_rows")
        == [(0,)] * 4
    )
    assert collect_sorted_rows(evaluation.threshold_curve(scored_df)) == [
        (pct, 0, 0, 0, 0) for pct in range(101)
    ]
