"""Tests for the SVM classifiers, using an exact kernel-matrix solver as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit

from spendscope.learning import design, hinge, newton, preconditioner, svm
from spendscope.learning.additive import AdditiveModel
from spendscope.learning.calibration import fit_sigmoid, fit_sigmoids
from spendscope.learning.encoding import LevelIndexer
from spendscope.learning.folds import PatternCounts
from tests.support import columns, collect_sorted_rows, watching_collects

FEATURES = ["vendor", "agency"]
THREE_FEATURES = [*FEATURES, "industry"]
VENDORS = np.array(["", "\u00c9", "E\u0301", "a.b", 'a","b', "V5"])


def solve_exact_margins(kernel, labels, cost=1.0):
    """Solve the SVM dual with SMO (maximal violating pair selection) and return the margins."""
    signs = 2.0 * labels - 1
    lower = np.minimum(0, cost * signs)
    upper = np.maximum(0, cost * signs)
    dual_coefs = np.zeros(len(labels))
    gradient = signs.copy()
    while True:
        i = np.where(dual_coefs < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-6:
            return kernel @ dual_coefs + gradient[i]
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper[i] - dual_coefs[i], dual_coefs[j] - lower[j])
        step = min(max_step, (gradient[i] - gradient[j]) / curvature)
        dual_coefs[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def hinge_loss(margins, labels):
    return np.maximum(0, 1 - (2 * labels - 1) * margins).sum()


def primal_objective(margins, kernel, labels):
    """Return half the squared norm of the weights implied by the margins, plus the hinge loss."""
    centred = (
        kernel - kernel.mean(axis=0) - kernel.mean(axis=1)[:, None] + kernel.mean()
    )
    squared_norm = margins @ np.linalg.pinv(centred, 1e-9, hermitian=True) @ margins
    return squared_norm / 2 + hinge_loss(margins, labels)


def assert_nearly_optimal(margins, kernel, labels):
    optimum = primal_objective(solve_exact_margins(kernel, labels), kernel, labels)
    assert (
        optimum - 1e-3 <= primal_objective(margins, kernel, labels) <= 1.005 * optimum
    )


def collect_margins(classifier, df):
    return np.array(
        [
            margin
            for _, margin in collect_sorted_rows(
                classifier.with_margin(df), "id", "margin"
            )
        ]
    )


@pytest.fixture(scope="module")
def purchases(spark):
    """Return a labelled DataFrame, its labels and its linear kernel matrix.

    With one-hot encoding, each kernel entry is the number of features on which two rows match.
    """
    rng = np.random.default_rng(1)
    vendor = rng.integers(6, size=400)
    agency = rng.integers(3, size=400)
    labels = (vendor + 1.5 * agency + rng.normal(size=400) > 4.5).astype(int)
    df = columns(
        spark,
        id=range(400),
        vendor=VENDORS[vendor],
        agency=agency.astype(str),
        vaccine=labels,
    )
    return df, labels, 1.0 * (vendor[:, None] == vendor) + (agency[:, None] == agency)


@pytest.fixture(scope="module")
def long_tail(spark):
    """Like `purchases`, but with three features and hundreds of vendors with one or two rows."""
    rng = np.random.default_rng(2)
    levels = [rng.zipf(1.2, 800), rng.integers(4, size=800), rng.integers(6, size=800)]
    labels = rng.binomial(1, 0.1 + 0.4 * (levels[0] % 2) + 0.4 * (levels[2] > 2))
    feature_values = {
        name: level.astype(str) for name, level in zip(THREE_FEATURES, levels)
    }
    linear_kernel = sum(1.0 * (level[:, None] == level) for level in levels)
    return (
        columns(spark, id=range(800), vaccine=labels, **feature_values),
        labels,
        linear_kernel,
    )


def rbf_kernel(linear_kernel, gamma):
    return np.exp(-gamma * 2 * (linear_kernel.max() - linear_kernel))


def test_linear_margins_match_exact_solution(purchases):
    df, labels, linear_kernel = purchases
    margins = collect_margins(svm.fit_linear(PatternCounts.count(df, FEATURES)), df)
    assert margins == pytest.approx(
        solve_exact_margins(linear_kernel, labels), abs=0.05
    )
    assert_nearly_optimal(margins, linear_kernel, labels)


def test_rbf_margins_match_exact_solution(purchases, monkeypatch):
    monkeypatch.setattr(design, "CELLS_PER_SHARD", 4)
    df, labels, linear_kernel = purchases
    kernel = rbf_kernel(linear_kernel, 1 / 9)
    margins = collect_margins(svm.fit_radial(PatternCounts.count(df, FEATURES)), df)
    assert margins == pytest.approx(solve_exact_margins(kernel, labels), abs=0.05)
    assert_nearly_optimal(margins, kernel, labels)


def test_fit_is_independent_of_task_count(long_tail, many_partitions, monkeypatch):
    df, _, _ = long_tail
    patterns = PatternCounts.count(df, THREE_FEATURES)
    baseline = collect_margins(svm.fit_linear(patterns), df)
    monkeypatch.setattr(design, "CELLS_PER_SHARD", 20)
    monkeypatch.setattr(design, "MIN_CELLS_PER_TASK", 150)
    monkeypatch.setattr(preconditioner, "_LEVELS_AT_ONCE", 4)
    assert collect_margins(svm.fit_linear(patterns), df) == pytest.approx(
        baseline, abs=1e-6
    )


def test_shard_passes_checkpoint_one_row_per_shard_and_match_cell_solver(
    long_tail, monkeypatch
):
    df, _, _ = long_tail
    patterns = PatternCounts.count(df, THREE_FEATURES)
    checkpointed_dfs = []
    original_checkpoint = type(df).checkpoint

    def checkpoint_spy(self):
        checkpointed_dfs.append(original_checkpoint(self))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(df), "checkpoint", checkpoint_spy)
    shard_margins = collect_margins(svm.fit_linear(patterns), df)
    assert sum(table.count() >= patterns.n_patterns for table in checkpointed_dfs) == 2
    monkeypatch.setattr(hinge, "ShardPasses", hinge._CellSolver)
    assert collect_margins(svm.fit_linear(patterns), df) == pytest.approx(
        shard_margins, abs=1e-6
    )


def test_fits_high_cardinality_features_without_collecting_levels(spark):
    # Each block of four rows has its own two vendors and two agencies, so every block has the
    # same solution.
    vendor, agency, labels = np.array([[0, 0, 1, 1], [0, 1, 0, 1], [1, 0, 0, 0]])
    *block_cols, label_col = (
        lit(v.tolist())[expr("int(id % 4)")] for v in (vendor, agency, labels)
    )
    feature_cols = (concat_ws("-", expr("id div 4"), col) for col in block_cols)
    df = (
        spark.range(200_000)
        .select("id", *feature_cols, label_col)
        .toDF("id", *FEATURES, "vaccine")
    )
    with watching_collects() as collect_sizes:
        classifier = svm.fit_linear(PatternCounts.count(df, FEATURES))
    assert [lookup.n_rows for lookup in classifier.model.weights.lookups.values()] == [
        100_000
    ] * 2
    assert max(collect_sizes) <= len(FEATURES)
    expected = solve_exact_margins(
        1.0 * (vendor[:, None] == vendor) + (agency[:, None] == agency), labels
    )
    assert collect_margins(classifier, df.filter("id >= 199996")) == pytest.approx(
        expected, abs=0.05
    )


def test_least_squares_matches_closed_form_with_most_levels_outside_core(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(design, "CORE_SIZE", 3)
    rng = np.random.default_rng(5)
    vendor, agency = rng.integers(40, size=(2, 500))
    labels = rng.binomial(1, (vendor + agency) / 80)
    df = columns(
        spark, vendor=vendor.astype(str), agency=agency.astype(str), vaccine=labels
    )
    training_sets = PatternCounts.count(df, FEATURES).training_sets([0])
    model = AdditiveModel.fit(
        training_sets, [0], newton.least_squares, dict.fromkeys(FEATURES, 20.0)
    )

    indicators = np.hstack([np.eye(40)[agency], np.eye(40)[vendor]])
    indicators -= indicators.mean(axis=0)
    expected = np.linalg.solve(
        indicators.T @ indicators + 20 * np.eye(80), indicators.T @ labels
    )
    actual = collect_sorted_rows(
        model.weights.table.selectExpr("feature", "int(level)", "weight")
    )
    assert [weight for *_, weight in actual] == pytest.approx(expected, abs=1e-5)


def test_fit_raises_on_non_convergence(purchases, monkeypatch):
    monkeypatch.setattr(hinge, "MAX_PASSES", 2)
    with pytest.raises(hinge.ConvergenceError):
        svm.fit_linear(PatternCounts.count(purchases[0], FEATURES))


def test_fit_converges_when_loss_dominates_penalty(purchases):
    df, labels, linear_kernel = purchases
    # A very high cost simulates the loss-to-penalty ratio of billions of rows.
    margins = collect_margins(
        svm.fit_linear(PatternCounts.count(df, FEATURES), cost=1e7), df
    )
    reference_margins = solve_exact_margins(linear_kernel, labels, cost=100)
    assert hinge_loss(margins, labels) <= 1.001 * hinge_loss(reference_margins, labels)


def test_rbf_fit_keeps_rare_vendors_and_matches_exact_solution(long_tail):
    df, labels, linear_kernel = long_tail
    n_vendors = df.select("vendor").distinct().count()
    classifier = svm.fit_radial(PatternCounts.count(df, THREE_FEATURES))
    assert classifier.model.weights.lookups["vendor"].n_rows == n_vendors > 250
    expected = solve_exact_margins(
        rbf_kernel(linear_kernel, 1 / (n_vendors + 10)), labels
    )
    assert collect_margins(classifier, df) == pytest.approx(expected, abs=0.005)


def test_rbf_kernel_learns_xor_interaction(spark, store):
    labels = [0, 1, 1, 0] * 10
    df = columns(
        spark, id=range(40), vendor=[*"aabb"] * 10, agency=[*"xy"] * 20, vaccine=labels
    )
    with store.publish() as release:
        svm.fit_radial(PatternCounts.count(df, FEATURES), gamma=1.0).save(release)
    margins = collect_margins(svm.SvmClassifier.load(store.latest()), df)
    assert margins == pytest.approx(2 * np.array(labels) - 1, abs=0.05)


def test_pairwise_feature_cross_applies_when_third_feature_is_unseen(spark):
    def make_purchases(n_rows, industry_prefix):
        feature_values = {
            "vendor": [*"aabb"] * (n_rows // 4),
            "agency": [*"xy"] * (n_rows // 2),
        }
        industries = [f"{industry_prefix} {n}" for n in range(n_rows)]
        labels = [0, 1, 1, 0] * (n_rows // 4)
        return columns(
            spark,
            id=range(n_rows),
            industry=industries,
            vaccine=labels,
            **feature_values,
        )

    classifier = svm.fit_radial(
        PatternCounts.count(make_purchases(80, "seen"), THREE_FEATURES), gamma=0.5
    )
    margins = collect_margins(classifier, make_purchases(4, "unseen"))
    assert (margins * [-1, 1, 1, -1] > 0.5).all()


def test_feature_cross_weights_sum_to_rbf_kernel():
    weights = svm.kernel_weights(THREE_FEATURES, gamma=0.3)
    for n_matching in range(4):
        matching_features = set(THREE_FEATURES[:n_matching])
        total = sum(
            w
            for cross, w in weights.items()
            if set(cross.split("__")) <= matching_features
        )
        assert total + np.exp(-1.8) == pytest.approx(np.exp(-0.6 * (3 - n_matching)))
    assert len(weights) == 7


def test_probabilities_stay_calibrated_when_most_vendors_have_one_row(spark):
    agency = np.arange(3000) % 2
    labels = np.random.default_rng(3).binomial(1, 0.25 + 0.5 * agency)
    vendors = np.arange(3000).astype(str)
    train_df = columns(spark, vendor=vendors, agency=agency.astype(str), vaccine=labels)
    test_df = columns(spark, vendor=["UNSEEN"] * 2, agency=["0", "1"])
    actual = collect_sorted_rows(
        svm.fit_calibrated(train_df, FEATURES).with_probability(test_df)
    )
    assert [probability for *_, probability in actual] == pytest.approx(
        [0.25, 0.75], abs=0.03
    )


def test_save_load_round_trip_preserves_probabilities(spark, purchases, store):
    patterns = PatternCounts.count(purchases[0], FEATURES)
    classifier = svm.fit_with_probabilities(patterns)
    with store.publish() as release:
        classifier.save(release)
    test_df = columns(spark, vendor=["", "UNSEEN", "V5"], agency=["0", "UNSEEN", "2"])
    expected = collect_sorted_rows(classifier.with_probability(test_df))
    assert (
        collect_sorted_rows(
            svm.SvmClassifier.load(store.latest()).with_probability(test_df)
        )
        == expected
    )
    assert 0 < expected[0][-1] < expected[1][-1] < expected[2][-1] < 1


def test_out_of_fold_probabilities_have_no_label_leakage(purchases):
    df = purchases[0].withColumn("fold", (F.col("id") % 3 + 1).cast("int"))
    flipped_df = df.withColumn("vaccine", expr("if(fold = 1, 1 - vaccine, vaccine)"))
    before, after = (
        collect_sorted_rows(
            svm.out_of_fold_probabilities(input_df, FEATURES),
            "fold",
            "id",
            "probability",
        )
        for input_df in (df, flipped_df)
    )
    assert len(before) == 400
    assert [a == b for a, b in zip(before, after)] == [fold == 1 for fold, *_ in before]


def test_each_fold_model_is_optimal_on_its_training_split(purchases):
    df, labels, linear_kernel = purchases
    patterns = PatternCounts.count(
        df.withColumn("fold", expr("int(id % 2 + 1)")), FEATURES
    )
    classifier = svm.fit_linear(patterns, folds=[1, 2])
    margins = collect_margins(
        classifier, df.withColumn("fold", expr("int(2 - id % 2)"))
    )
    for split in (slice(0, None, 2), slice(1, None, 2)):
        assert_nearly_optimal(
            margins[split], linear_kernel[split, split], labels[split]
        )


def test_single_class_training_split_gives_constant_probability_and_null_accuracy(
    spark,
):
    df = columns(spark, fold=[1, 1, 2, 2], vendor=[*"abab"], vaccine=[0, 0, 0, 1])
    scored_df = svm.out_of_fold_probabilities(df, ["vendor"]).filter("fold = 2")
    assert [row.probability for row in scored_df.collect()] == pytest.approx(
        [0.25, 0.25]
    )
    accuracy_df = svm.accuracy_by_fold(PatternCounts.count(df, ["vendor"]))
    assert collect_sorted_rows(accuracy_df) == [(1, 2, 0, 0.5), (2, 2, 1, None)]


def test_fit_sigmoid_recovers_true_parameters():
    margins = np.linspace(-3, 3, 61)
    n_rows = np.full(61, 1e6)
    positives = n_rows / (1 + np.exp(-(1.7 * margins - 0.4)))
    assert fit_sigmoid(margins, n_rows, positives) == pytest.approx(
        (1.7, -0.4), abs=1e-4
    )


def test_calibration_does_not_clip_large_margins(spark):
    margins = np.linspace(-60, 60, 121)
    positives = np.rint(1e6 / (1 + np.exp(-margins / 20))).astype(int)
    df = columns(
        spark, fold=[1] * 121, margin=margins, n_rows=[10**6] * 121, positives=positives
    )
    assert fit_sigmoids(df, [1])[1] == pytest.approx((0.05, 0), abs=1e-4)


def test_indicators_one_hot_encode_known_levels(spark, store):
    train_df = columns(spark, vendor=["b", "", "a"], agency=["x", "x", "y"])
    with store.publish() as release:
        release.write("levels", LevelIndexer.fit(train_df, FEATURES).levels.table)
    indexer = LevelIndexer.load(store.read("levels"), FEATURES)
    encoded_df = indexer.encode(
        columns(spark, id=[1, 2], vendor=["b", "new"], agency=["x", "y"])
    )
    vectors = encoded_df.orderBy("id").select(indexer.indicators()).collect()
    assert [list(vector.toArray()) for (vector,) in vectors] == [
        [0, 0, 1, 1, 0],
        [0, 0, 0, 0, 1],
    ]


def test_indicators_do_not_collide_with_over_a_million_levels(spark):
    levels_df = spark.range(2**20 + 1).selectExpr(
        "'vendor' feature", "string(id) level", "id index"
    )
    indexer = LevelIndexer.load(levels_df, ["vendor"])
    encoded_df = indexer.encode(columns(spark, vendor=["0", str(2**20)]))
    vectors = encoded_df.select(indexer.indicators()).collect()
    assert sorted(list(vector.indices) for (vector,) in vectors) == [[0], [2**20]]
