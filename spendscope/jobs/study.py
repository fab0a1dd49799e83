"""Classifier study: label the cohort, run feature selection and cross-validate a classifier."""

from pyspark.sql import DataFrame

from spendscope.learning import evaluation
from spendscope.learning.cohort import (
    DRUG_PURCHASES,
    LABEL,
    LINEAR_FEATURES,
    STUDY_FEATURES,
    Cohort,
)
from spendscope.learning.folds import assign_folds
from spendscope.learning.forest import DEFAULT_FOREST_CONFIG, ForestConfig
from spendscope.learning.selection import select_features
from spendscope.learning.svm import out_of_fold_probabilities
from spendscope.sources.files import fingerprint
from spendscope.sources.store import Release, TableStore
from spendscope.sources.tables import read_transactions


def run_study(
    archive_path: str,
    store: TableStore,
    seed: int = 0,
    cohort: Cohort = DRUG_PURCHASES,
    forest: ForestConfig = DEFAULT_FOREST_CONFIG,
) -> DataFrame:
    """Run the full study, publish its tables atomically and return the one-row ``metrics``.

    The other tables are ``study``, ``probabilities``, ``confusion`` and those written by
    `write_feature_selection`. A restart on the same archive resumes after the last completed step.
    """
    spark = store.spark
    inputs = [fingerprint(spark, archive_path), seed, cohort, forest]
    study_df = cohort.study_table(read_transactions(spark, archive_path))
    with store.publish() as release:
        release.step("study", inputs, lambda: release.write("study", study_df))
        stored_df = release.read("study")
        release.step(
            "features",
            inputs,
            lambda: write_feature_selection(release, stored_df, seed, forest),
        )
        release.step(
            "probabilities", inputs, lambda: _write_probabilities(release, stored_df)
        )
        scored_df = release.read("probabilities")
        release.write("confusion", evaluation.confusion_matrix(scored_df))
        release.write("metrics", evaluation.compute_metrics(scored_df))
    return release.read("metrics")


def write_feature_selection(
    release: Release, study_df: DataFrame, seed: int, forest: ForestConfig
) -> None:
    """Write ``importance_history``, ``shadow_history`` and the selection result, ``features``."""
    selection = select_features(study_df, STUDY_FEATURES, seed, forest=forest)
    release.write("importance_history", selection.history)
    release.write("shadow_history", selection.shadows)
    release.write("features", selection.summary())


def cross_validate(study_df: DataFrame, n_folds: int = 10) -> DataFrame:
    """Split the study rows into folds by date and add out-of-fold probabilities."""
    examples_df = assign_folds(
        study_df.select("txn_id", "date_signed", *LINEAR_FEATURES, LABEL), n_folds
    )
    return out_of_fold_probabilities(examples_df, LINEAR_FEATURES)


def _write_probabilities(release: Release, study_df: DataFrame) -> None:
    scored_df = cross_validate(study_df).select("txn_id", "fold", LABEL, "probability")
    release.write("probabilities", scored_df)
