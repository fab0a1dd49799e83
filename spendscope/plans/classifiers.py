"""Queries that train, apply and evaluate vaccine classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendscope.jobs.comparison import compare_classifiers
from spendscope.jobs.study import cross_validate, run_study, write_feature_selection
from spendscope.learning import evaluation, knn, selection, svm
from spendscope.learning.cohort import (
    BASIC_FEATURES,
    DRUG_PURCHASES,
    LABEL,
    LINEAR_FEATURES,
    STUDY_FEATURES,
)
from spendscope.learning.estimates import estimate_spend
from spendscope.learning.folds import PatternCounts, assign_folds
from spendscope.learning.forest import DEFAULT_FOREST_CONFIG, ForestConfig
from spendscope.learning.joint_scores import JointScores
from spendscope.learning.knn import NeighbourClassifier
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans.inputs import ARCHIVE_TABLE, read_raw_archive
from spendscope.plans.vaccines import (
    LEARNING_YEAR,
    scoring_set,
    study_set,
    training_set,
)
from spendscope.sources.store import TableStore
from spendscope.sources.tables import table_path
from spendscope.workspace import create_local_df


def kernel_svm_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring: Period = TEST_PERIOD,
) -> DataFrame:
    """Fit and save an RBF-kernel SVM on all drug purchases, then classify the scoring period."""
    examples = DRUG_PURCHASES.examples(
        read_raw_archive(spark, data_dir), BASIC_FEATURES
    )
    with TableStore(spark, output_dir).publish() as release:
        svm.fit_radial(PatternCounts.count(examples, BASIC_FEATURES)).save(release)
    scored = svm.SvmClassifier.load(release).with_margin(
        scoring_set(spark, data_dir, scoring)
    )
    return scored.select(
        "txn_id", "margin", (col("margin") > 0).cast("int").alias("prediction")
    )


def linear_svm_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Fit and save a calibrated linear SVM on the training period, then score the test period."""
    study_df = study_set(spark, data_dir)
    with TableStore(spark, output_dir).publish() as release:
        svm.fit_calibrated(training.of(study_df), LINEAR_FEATURES).save(release)
    purchases = test.of(study_df).select("txn_id", LABEL, *LINEAR_FEATURES)
    scored = svm.SvmClassifier.load(release).with_probability(purchases)
    return scored.select("txn_id", LABEL, "probability", evaluation.predicted_label())


def cross_val_predict(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Return each study row's out-of-fold vaccine probability from a linear classifier."""
    scored = cross_validate(study_set(spark, data_dir), n_folds)
    return scored.select("txn_id", "fold", LABEL, "probability")


def missed_vaccine_candidates(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the highest-scoring purchases whose description does not label them as vaccines."""
    scored = cross_validate(study_set(spark, data_dir))
    return evaluation.top_unlabeled_candidates(scored, top, shown=["vendor_name"])


def probability_calibration(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compute the calibration curve of the out-of-fold probabilities over ``n_bands`` bins."""
    return evaluation.calibration_curve(
        cross_validate(study_set(spark, data_dir)), n_bands
    )


def estimated_vaccine_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vaccine spend by fiscal year, including purchases without a description."""
    return estimate_spend(read_raw_archive(spark, data_dir), DRUG_PURCHASES)


def yearly_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear classifier's accuracy with leave-one-year-out cross-validation."""
    year_folds = study_set(spark, data_dir).withColumnRenamed("test_year", "fold")
    patterns = PatternCounts.count(year_folds.dropna(subset="fold"), LINEAR_FEATURES)
    return svm.accuracy_by_fold(patterns).withColumnRenamed("fold", "fiscal_year")


def select_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    n_trees: int = DEFAULT_FOREST_CONFIG.n_trees,
    rows_per_tree: int = DEFAULT_FOREST_CONFIG.rows_per_tree,
    depth: int = DEFAULT_FOREST_CONFIG.depth,
    n_bins: int = DEFAULT_FOREST_CONFIG.n_bins,
) -> DataFrame:
    """Select the features that separate vaccines from other drugs better than chance.

    Also saves the importance history. Each forest has ``n_trees`` trees regardless of table size.
    Each tree is trained on a random sample of about ``rows_per_tree`` labelled rows, with maximum
    depth ``depth`` and ``n_bins`` bins per feature.
    """
    forest = ForestConfig(n_trees, rows_per_tree, depth, n_bins)
    with TableStore(spark, output_dir).publish() as release:
        write_feature_selection(release, study_set(spark, data_dir), seed, forest)
    return release.read("features").select("feature", "decision", "median_importance")


def feature_importance_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    n_trees: int = DEFAULT_FOREST_CONFIG.n_trees,
    rows_per_tree: int = DEFAULT_FOREST_CONFIG.rows_per_tree,
    depth: int = DEFAULT_FOREST_CONFIG.depth,
    n_bins: int = DEFAULT_FOREST_CONFIG.n_bins,
) -> DataFrame:
    """Rank features alongside their shadow features and save the importances from every run.

    Given the same parameters, the decisions match those of `select_features`.
    """
    study_df = study_set(spark, data_dir)
    forest = ForestConfig(n_trees, rows_per_tree, depth, n_bins)
    result = selection.select_features(study_df, STUDY_FEATURES, seed, forest=forest)
    with TableStore(spark, output_dir).publish() as release:
        release.write("attribute_history", result.attribute_history().coalesce(1))
        release.write("attributes", result.attribute_ranking())
    return release.read("attributes")


def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning: Period = LEARNING_YEAR,
    scoring: Period = TEST_PERIOD,
    seed: int = 0,
) -> DataFrame:
    """Fit and save linear SVM, RBF SVM and k-NN models, then compare them on the scoring period."""
    store = TableStore(spark, output_dir)
    return compare_classifiers(
        table_path(data_dir, ARCHIVE_TABLE), store, learning, scoring, seed
    )


def classifier_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    n_trees: int = DEFAULT_FOREST_CONFIG.n_trees,
    rows_per_tree: int = DEFAULT_FOREST_CONFIG.rows_per_tree,
    depth: int = DEFAULT_FOREST_CONFIG.depth,
    n_bins: int = DEFAULT_FOREST_CONFIG.n_bins,
) -> DataFrame:
    """Run and publish the full classifier study, and return its summary metrics.

    See `select_features` for the random forest parameters.
    """
    store = TableStore(spark, output_dir)
    forest = ForestConfig(n_trees, rows_per_tree, depth, n_bins)
    metrics = run_study(table_path(data_dir, ARCHIVE_TABLE), store, seed, forest=forest)
    return metrics.select(
        "n_rows", "positives", "tp", "fp", "fn", "tn", "accuracy", "auc"
    )


def knn_level_rates(
    spark: SparkSession, data_dir: str, learning: Period = LEARNING_YEAR
) -> DataFrame:
    """Compute the vaccine rate of each category level, used as its target encoding for k-NN."""
    patterns = PatternCounts.count(
        training_set(spark, data_dir, learning), BASIC_FEATURES
    )
    return knn.compute_level_rates(patterns).drop("fold")


def knn_vote(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    learning: Period = LEARNING_YEAR,
    scoring: Period = TEST_PERIOD,
) -> DataFrame:
    """Return the majority vote of each scoring row's k nearest training rows, including ties."""
    patterns = PatternCounts.count(
        training_set(spark, data_dir, learning), BASIC_FEATURES
    )
    scored = NeighbourClassifier.fit(patterns, k).with_vote(
        scoring_set(spark, data_dir, scoring)
    )
    return scored.drop(*BASIC_FEATURES)


def knn_choose_k(
    spark: SparkSession, data_dir: str, learning: Period = LEARNING_YEAR
) -> DataFrame:
    """Return the cross-validation error count for each candidate k and flag the best one."""
    errors = knn.cross_validate_k(
        _count_fold_patterns(spark, data_dir, learning, n_folds=10)
    )
    return create_local_df(
        spark,
        "k int, errors bigint, chosen boolean",
        k=list(errors),
        errors=list(errors.values()),
        chosen=[k == knn.select_best_k(errors) for k in errors],
    )


def categorical_knn_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning: Period = LEARNING_YEAR,
    scoring: Period = TEST_PERIOD,
) -> DataFrame:
    """Fit and save a k-NN classifier with a cross-validated k, then classify the scoring set."""
    patterns = _count_fold_patterns(spark, data_dir, learning, n_folds=10)
    with TableStore(spark, output_dir).publish() as release:
        NeighbourClassifier.fit(patterns).save(release)
    classifier = NeighbourClassifier.load(release)
    scored = classifier.with_vote(scoring_set(spark, data_dir, scoring))
    return scored.select("txn_id", "prediction", lit(classifier.k).alias("k"))


def knn_joint_level_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning: Period = LEARNING_YEAR,
    n_folds: int = 10,
) -> DataFrame:
    """Return jointly fitted encodings of the category levels and save the resulting classifier."""
    scores = JointScores.fit(_count_fold_patterns(spark, data_dir, learning, n_folds))
    with TableStore(spark, output_dir).publish() as release:
        scores.classifier().save(release)
    return scores.table()


def _count_fold_patterns(
    spark: SparkSession, data_dir: str, period: Period, n_folds: int
) -> PatternCounts:
    purchases = period.of(read_raw_archive(spark, data_dir))
    examples = DRUG_PURCHASES.examples(purchases, BASIC_FEATURES, "date_signed")
    return PatternCounts.count(assign_folds(examples, n_folds), BASIC_FEATURES)
