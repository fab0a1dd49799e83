"""Test nearest-neighbour search and joint scores against brute-force NumPy implementations."""

import numpy as np
import pytest

from spendscope.learning.folds import PatternCounts
from spendscope.learning.joint_scores import SHRINKAGE_ROWS, JointScores
from spendscope.learning.knn import NeighbourClassifier
from spendscope.learning.neighbours import count_nearest_neighbours
from tests.support import columns, collect_sorted_rows

K_VALUES = [1, 4, 9]


def generate_skewed_points(rng, n_points, n_axes):
    """Return distinct points from a uniform sample, a dense cluster and a lattice with many distance ties."""
    shape = (n_points, n_axes)
    cluster = 2**19 + rng.integers(-300, 300, shape)
    lattice = 250_000 * rng.integers(5, size=shape)
    return np.unique(
        np.vstack([rng.integers(10**6, size=shape), cluster, lattice]), axis=0
    )


@pytest.mark.parametrize("n_axes, is_salted", [(1, False), (3, False), (2, True)])
def test_search_finds_exact_nearest_neighbours_including_ties(
    spark, request, n_axes, is_salted
):
    if is_salted:
        request.getfixturevalue("without_broadcasts")
    rng = np.random.default_rng(n_axes)
    axes = ["x", "y", "z"][:n_axes]
    base_points = generate_skewed_points(rng, 1500, n_axes)
    queries = generate_skewed_points(rng, 100, n_axes)
    # Fold 2 has fewer rows than the largest k, and fold 3 has none.
    points = np.vstack([base_points, base_points[:2]])
    folds = np.array([1] * len(base_points) + [2, 2])
    n_rows = np.where(folds == 1, rng.choice([1, 1, 1, 2, 50], len(points)), 1)
    positives = rng.binomial(n_rows, 0.5)

    expected = []
    for fold in (1, 2):
        for query in queries:
            distances = ((points - query) ** 2).sum(axis=1)
            sorted_distances = np.sort(
                np.repeat(distances[folds == fold], n_rows[folds == fold])
            )
            for k in K_VALUES:
                is_neighbour = (folds == fold) & (distances <= sorted_distances[:k][-1])
                expected.append(
                    (
                        fold,
                        *query,
                        k,
                        n_rows[is_neighbour].sum(),
                        positives[is_neighbour].sum(),
                    )
                )

    training_data = dict(
        zip(axes, points.T), fold=folds, n_rows=n_rows, positives=positives
    )
    query_data = dict(
        zip(axes, np.tile(queries.T, 3)), fold=np.repeat([1, 2, 3], len(queries))
    )
    result_df = count_nearest_neighbours(
        columns(spark, **training_data), columns(spark, **query_data), axes, K_VALUES
    )
    assert collect_sorted_rows(result_df) == expected


def test_predicts_zero_for_tied_vote_or_empty_training_set(spark):
    training_df = columns(spark, vendor=["a", "a"], vaccine=[0, 1])
    query_df = columns(spark, vendor=["b"])
    for df, expected in [
        (training_df, ("b", 2, 1, 0)),
        (training_df.limit(0), ("b", 0, 0, 0)),
    ]:
        classifier = NeighbourClassifier.fit(PatternCounts.count(df, ["vendor"]), k=1)
        assert collect_sorted_rows(classifier.with_vote(query_df)) == [expected]


def test_joint_scores_match_ridge_regression_on_informative_features(spark):
    rng = np.random.default_rng(2)
    vendor, agency, noise = rng.integers(3, size=(3, 600))
    labels = (vendor + agency > 2).astype(int)
    features = dict(
        agency=agency.astype(str), noise=noise.astype(str), vendor=vendor.astype(str)
    )
    df = columns(
        spark, fold=np.arange(600, dtype="int32") % 2 + 1, vaccine=labels, **features
    )
    scores = JointScores.fit(PatternCounts.count(df, list(features)))

    design_matrix = np.hstack([np.eye(3)[agency], np.eye(3)[vendor]])
    design_matrix -= design_matrix.mean(axis=0)
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + SHRINKAGE_ROWS * np.eye(6),
        design_matrix.T @ labels,
    )
    score_rows = collect_sorted_rows(
        scores.table(), "kept", "feature", "level", "score"
    )
    assert score_rows[:3] == [(False, "noise", level, None) for level in "012"]
    assert [score for *_, score in score_rows[3:]] == pytest.approx(expected, abs=1e-3)
    assert (
        scores.classifier()
        .with_vote(df.drop("fold"))
        .filter("prediction != vaccine")
        .isEmpty()
    )
