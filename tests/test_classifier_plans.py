"""Evaluate the fitted classifiers on the sample data against a single-feature positive-rate baseline."""

import math

import numpy as np
import pandas as pd
import pytest

from spendscope.jobs import comparison, study
from spendscope.learning.cohort import DRUG_PURCHASES, LINEAR_FEATURES
from spendscope.learning.estimates import estimate_spend
from spendscope.learning.knn import NeighbourClassifier
from spendscope.learning.selection import HitCounter
from spendscope.periods import TRAINING_PERIOD, Period
from spendscope.plans import classifiers, streams, vaccines
from spendscope.plans.vaccines_sql import FOLD, WITH_COHORT
from tests.support import (
    connect_database,
    create_df,
    collect_sorted_rows,
    stopped_before_publishing,
    make_transaction,
)


def load_cohort_rows(data_dir, table, source="contract_actions", key="txn_id"):
    sql = f"{WITH_COHORT.replace('contract_actions', source)} SELECT *, {FOLD} AS fold"
    rows = connect_database(data_dir).sql(f"{sql} FROM {table}").df()
    return rows.drop_duplicates(key).set_index(key).sort_index()


def predict_baseline(training, test, feature="vendor_name"):
    rates = training.groupby(feature).vaccine.mean()
    return test[feature].map(rates).fillna(training.vaccine.mean())


def predict_out_of_fold_baseline(rows):
    return pd.concat(
        predict_baseline(rows[rows.fold != fold], test)
        for fold, test in rows.groupby("fold")
    )


def accuracy(scores, rows):
    return ((scores[rows.index] > 0.5) == rows.vaccine).mean()


def mean_squared_error(scores, rows):
    return ((scores[rows.index] - rows.vaccine) ** 2).mean()


def compute_auc(scores, rows):
    positive_scores, negative_scores = (
        scores[rows.index[rows.vaccine == label]].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def replay_feature_decision(importances, max_shadow_importances):
    """Return the deciding run and the decision for a feature, using one-sided binomial tests (p = 0.5)."""
    for n, hits in enumerate(
        np.cumsum([a > b for a, b in zip(importances, max_shadow_importances)]), 1
    ):
        for decision, tail in [
            ("confirmed", range(hits, n + 1)),
            ("rejected", range(hits + 1)),
        ]:
            if sum(math.comb(n, k) for k in tail) / 2**n < 0.002:
                return n, decision
    return 100, "tentative"


def collect_one_row_per_key(result, rows):
    result_pdf = result.toPandas().set_index(rows.index.name).sort_index()
    assert list(result_pdf.index) == list(rows.index)
    return result_pdf


@pytest.fixture(scope="module")
def basic_rows(sample_dir):
    return load_cohort_rows(sample_dir, "basic")


@pytest.fixture(scope="module")
def study_rows(sample_dir):
    return load_cohort_rows(sample_dir, "study")


@pytest.mark.parametrize("query", [classifiers.kernel_svm_predict])
def test_kernel_svm_is_comparable_to_industry_baseline(
    query, sample_results, basic_rows
):
    test = basic_rows[basic_rows.fiscal_year == 2017]
    result = collect_one_row_per_key(sample_results[query].result(), test)
    baseline = predict_baseline(basic_rows, test, "naics_description")
    assert accuracy(result.prediction, test) >= accuracy(baseline, test) - 0.02
    assert compute_auc(result.margin, test) >= compute_auc(baseline, test)


@pytest.mark.parametrize("query", [classifiers.linear_svm_probability])
def test_linear_svm_generalizes_to_next_year(query, sample_results, study_rows):
    test = study_rows[study_rows.fiscal_year == 2017]
    result = collect_one_row_per_key(sample_results[query].result(), test)
    baseline = predict_baseline(
        study_rows[study_rows.fiscal_year.between(2014, 2016)], test
    )
    assert (
        mean_squared_error(result.probability, test)
        <= mean_squared_error(baseline, test) + 0.02
    )
    assert (result.prediction == (result.probability > 0.5)).all()


@pytest.mark.parametrize("query", [classifiers.cross_val_predict])
def test_cross_validation_scores_all_rows_comparably_to_baseline(
    query, sample_results, study_rows
):
    result = collect_one_row_per_key(sample_results[query].result(), study_rows)
    assert (result.fold == study_rows.fold).all() and result.probability.between(
        0, 1
    ).all()
    baseline_mse = mean_squared_error(
        predict_out_of_fold_baseline(study_rows), study_rows
    )
    assert mean_squared_error(result.probability, study_rows) <= baseline_mse + 0.02


@pytest.mark.parametrize("query", [classifiers.probability_calibration])
def test_probabilities_are_calibrated(query, sample_results, study_rows):
    bands = sample_results[query].result().toPandas()
    assert bands.n_rows.sum() == len(study_rows)
    assert bands.n_rows @ bands.actual_rate == pytest.approx(study_rows.vaccine.sum())
    assert bands.mean_probability.between((bands.band - 1) / 10, bands.band / 10).all()
    calibration_errors = (bands.mean_probability - bands.actual_rate).abs()
    assert np.average(calibration_errors, weights=bands.n_rows) < 0.06


def test_spend_without_description_is_estimated_from_vendor_history(spark):
    default_features = dict.fromkeys(LINEAR_FEATURES, "SAME")

    def make_purchase(vendor, description, *date_and_amount):
        fields = default_features | {
            "vendor_name": vendor,
            "description_of_requirement": description,
        }
        return make_transaction(0, *date_and_amount, **fields)

    labeled_rows = [
        make_purchase("SERUMS", "VACCINE"),
        make_purchase("GAUZES", "GAUZE"),
    ] * 98
    unlabeled_rows = [
        make_purchase("SERUMS", None, "2016-01-01", "1000"),
        make_purchase("GAUZES", " \n", "2017-01-01", "1000"),
        make_purchase(None, "", None, "-1000"),
    ]
    result = collect_sorted_rows(
        estimate_spend(create_df(spark, labeled_rows + unlabeled_rows), DRUG_PURCHASES)
    )
    expected_totals = [
        (None, 0, -1000),
        (2015, 98, 0),
        (2016, 0, 1000),
        (2017, 0, 1000),
    ]
    assert [row[:3] for row in result] == expected_totals
    assert [float(row[3]) for row in result] == pytest.approx(
        [-500, 98, 990, 10], abs=1
    )


@pytest.mark.parametrize("query", [classifiers.yearly_holdout_evaluation])
def test_yearly_holdout_accuracy_is_comparable_to_baseline(
    query, sample_results, study_rows
):
    rows = study_rows[study_rows.fiscal_year.between(2013, 2017)]
    result = collect_sorted_rows(sample_results[query].result())
    for actual, (year, test) in zip(result, rows.groupby("fiscal_year"), strict=True):
        assert actual[:3] == (year, len(test), test.vaccine.sum())
        assert (
            actual[3]
            >= accuracy(predict_baseline(rows[rows.fiscal_year != year], test), test)
            - 0.04
        )


@pytest.mark.parametrize("query", [classifiers.missed_vaccine_candidates])
def test_missed_candidates_come_from_vaccine_vendors(query, sample_results, study_rows):
    result = sample_results[query].result().toPandas()
    ranked = result.sort_values(["probability", "txn_id"], ascending=[False, True])
    assert list(ranked.position) == list(range(1, 101))
    rates = predict_baseline(study_rows, study_rows[study_rows.vaccine == 0])
    assert rates[result.txn_id].mean() >= 0.7 * rates.nlargest(100).mean()


@pytest.mark.parametrize("query", [streams.stream_vaccine_scoring])
def test_streaming_scores_are_comparable_to_baseline(
    query, sample_results, sample_dir, basic_rows
):
    feed = load_cohort_rows(sample_dir, "basic", "action_feed", "change_id")
    test, training = (
        rows.dropna(subset="contracting_agency_name") for rows in (feed, basic_rows)
    )
    result = collect_one_row_per_key(sample_results[query].result(), test)
    baseline_mse = mean_squared_error(predict_baseline(training, test), test)
    assert mean_squared_error(result.probability, test) <= baseline_mse + 0.03


def test_knn_with_joint_scores_generalizes_to_next_year(
    spark, sample_dir, basic_rows, store
):
    scores = classifiers.knn_joint_level_scores(spark, sample_dir, store.folder.root)
    assert ("vendor_name", True) in collect_sorted_rows(scores, "feature", "kept")
    training, test = (
        basic_rows[basic_rows.fiscal_year == year] for year in (2016, 2017)
    )
    classifier = NeighbourClassifier.load(store.latest())
    result = collect_one_row_per_key(
        classifier.with_vote(vaccines.scoring_set(spark, sample_dir)), test
    )
    assert (
        accuracy(result.prediction, test)
        >= accuracy(predict_baseline(training, test), test) - 0.03
    )


def test_feature_decisions_are_reproducible_from_importance_history(
    spark, sample_dir, store
):
    result = classifiers.select_features(spark, sample_dir, store.folder.root)
    history = store.read("importance_history").toPandas()
    assert len(history) == 5 * history.run.max() <= 500
    medians = (
        history[np.isfinite(history.importance)].groupby("feature").importance.median()
    )
    assert dict(
        collect_sorted_rows(result, "feature", "median_importance")
    ) == pytest.approx(dict(medians))
    assert medians.idxmax() == "vendor_name"

    counter = HitCounter(list(medians.index), significance=0.01)
    for run, shadow_max in collect_sorted_rows(
        store.read("shadow_history"), "run", "best"
    ):
        counter.record(
            history[history.run == run].set_index("feature").importance, shadow_max
        )
    assert counter.decisions == dict(collect_sorted_rows(result, "feature", "decision"))

    ranking = classifiers.feature_importance_history(
        spark, sample_dir, store.folder.root
    )
    assert (
        dict(collect_sorted_rows(ranking.dropna(), "attribute", "decision"))
        == counter.decisions
    )
    importances = dict(collect_sorted_rows(ranking, "attribute", "importances"))
    decision_runs = []
    for feature, decision in counter.decisions.items():
        n_runs, replayed_decision = replay_feature_decision(
            importances[feature], importances["shadowMax"]
        )
        assert replayed_decision == decision
        assert len(importances[feature]) == (
            n_runs if decision == "rejected" else counter.runs
        )
        decision_runs.append(n_runs)
    assert (
        max(decision_runs)
        == len(importances["shadowMin"])
        == len(importances["shadowMean"])
        == counter.runs
    )
    sorted_by_median = sorted(
        importances, key=lambda name: (np.median(importances[name]), name)
    )
    assert collect_sorted_rows(ranking, "position", "attribute") == list(
        enumerate(sorted_by_median, 1)
    )
    assert store.read("attribute_history").count() == sum(
        map(len, importances.values())
    )


def test_comparison_evaluates_all_models_and_reloads_them_on_restart(
    spark, sample_dir, basic_rows, store, monkeypatch
):
    def run_comparison():
        return classifiers.classifier_comparison(
            spark, sample_dir, store.folder.root, TRAINING_PERIOD
        )

    with stopped_before_publishing():
        run_comparison()
    monkeypatch.setattr(
        comparison, "_write_models", lambda *_: pytest.fail("fitted again")
    )
    report = run_comparison().toPandas().set_index("model")

    training = basic_rows[basic_rows.fiscal_year.between(2014, 2016)]
    test = basic_rows[basic_rows.fiscal_year == 2017]
    predictions = collect_one_row_per_key(store.read("predictions"), test)
    for model, row in report.iterrows():
        confusion_counts = np.bincount(
            2 * predictions[model] + test.vaccine, minlength=4
        )
        assert [row.tn, row.fn, row.fp, row.tp] == list(
            confusion_counts
        ) and row.n_rows == len(test)
        baseline = predict_baseline(
            training, test, "naics_description" if model == "radial" else "vendor_name"
        )
        assert row.accuracy >= accuracy(baseline, test) - 0.03
        assert row.best == (row.accuracy == report.accuracy.max())
    assert sorted(report.index) == sorted(comparison.MODELS)


def test_comparison_on_empty_period_has_null_accuracy(spark, sample_dir):
    empty_period = Period.fiscal(1900)
    report = classifiers.classifier_comparison(
        spark, sample_dir, learning=empty_period, scoring=empty_period
    )
    assert (
        collect_sorted_rows(report, "n_rows", "accuracy", "best")
        == [(0, None, True)] * 3
    )


def test_interrupted_study_resumes_without_refitting(
    spark, sample_dir, study_rows, store, monkeypatch
):
    with stopped_before_publishing():
        classifiers.classifier_study(spark, sample_dir, store.folder.root)
    assert store.latest().tables == []

    for step in ("select_features", "cross_validate"):
        monkeypatch.setattr(study, step, lambda *_: pytest.fail("fitted again"))
    [metrics] = classifiers.classifier_study(
        spark, sample_dir, store.folder.root
    ).collect()

    probabilities = collect_one_row_per_key(
        store.read("probabilities"), study_rows
    ).probability
    assert (metrics.n_rows, metrics.positives) == (
        len(study_rows),
        study_rows.vaccine.sum(),
    )
    assert metrics.accuracy == pytest.approx(accuracy(probabilities, study_rows))
    assert metrics.auc == pytest.approx(compute_auc(probabilities, study_rows))
    assert (
        metrics.accuracy
        >= accuracy(predict_out_of_fold_baseline(study_rows), study_rows) - 0.02
    )
    confusion_counts = [
        n_rows for *_, n_rows in collect_sorted_rows(store.read("confusion"))
    ]
    assert confusion_counts == [metrics.tn, metrics.fn, metrics.fp, metrics.tp]
    decisions = dict(collect_sorted_rows(store.read("features"), "feature", "decision"))
    assert decisions["vendor_name"] == decisions["naics_description"] == "confirmed"
    assert decisions["product_or_service_description"] == "rejected"
