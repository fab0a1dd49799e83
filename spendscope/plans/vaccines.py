"""Queries that label drug purchases, prepare them for modelling and evaluate the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spendscope.functions.dates import fiscal_year
from spendscope.learning import evaluation, folds
from spendscope.learning.cohort import (
    BASIC_FEATURES,
    DRUG_PURCHASES,
    LABEL,
    STUDY_COLUMNS,
)
from spendscope.learning.encoding import LevelIndexer
from spendscope.operators import audits
from spendscope.periods import TEST_PERIOD, Period
from spendscope.plans.inputs import read_raw_archive
from spendscope.sources.store import TableStore
from spendscope.workspace import materialize

LEARNING_YEAR = Period.fiscal(2016)


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health department's drug purchases with all columns."""
    return read_raw_archive(spark, data_dir).filter(DRUG_PURCHASES.contains())


def keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transaction is in the drug cohort and whether it mentions a vaccine."""
    return read_raw_archive(spark, data_dir).select(
        "txn_id",
        DRUG_PURCHASES.contains().alias("in_cohort"),
        DRUG_PURCHASES.label().alias(LABEL),
    )


def vaccine_spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vaccine spend and total drug spend by fiscal year and funding agency."""
    return DRUG_PURCHASES.spend_by(
        read_raw_archive(spark, data_dir),
        fiscal_year().alias("fiscal_year"),
        "funding_agency_name",
    )


def training_set(
    spark: SparkSession, data_dir: str, period: Period = LEARNING_YEAR
) -> DataFrame:
    """Return the labelled three-feature training set for the nearest-neighbour classifier."""
    return DRUG_PURCHASES.examples(
        period.of(read_raw_archive(spark, data_dir)), BASIC_FEATURES
    )


def scoring_set(
    spark: SparkSession, data_dir: str, period: Period = TEST_PERIOD
) -> DataFrame:
    """Return the unlabelled three-feature dataset of purchases to classify."""
    return training_set(spark, data_dir, period).drop(LABEL)


def study_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled five-feature dataset of complete drug purchases, with test years."""
    return DRUG_PURCHASES.study_table(read_raw_archive(spark, data_dir))


def study_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per column, the drug purchases and spend excluded from the study due to nulls."""
    return audits.summarize_missing_values(
        filter_cohort(spark, data_dir), STUDY_COLUMNS
    )


def assign_folds(spark: SparkSession, data_dir: str, n_folds: int = 10) -> DataFrame:
    """Assign each study row a position in date order and a cross-validation fold."""
    txn_dates_df = study_set(spark, data_dir).select("txn_id", "date_signed")
    return folds.assign_folds(txn_dates_df, n_folds).drop("date_signed")


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a category indexer on the training set, then encode the training and scoring sets.

    Publishes the ``levels`` table for reuse and the ``encoded`` table with its ``indicators``.
    """
    purchases_df = Period(LEARNING_YEAR.first, TEST_PERIOD.last).of(
        read_raw_archive(spark, data_dir)
    )
    role = when(LEARNING_YEAR.contains(), "training").otherwise("scoring")
    features_df = materialize(
        DRUG_PURCHASES.examples(purchases_df, BASIC_FEATURES, role.alias("role")).drop(
            LABEL
        )
    )
    encoder = LevelIndexer.fit(
        features_df.filter(col("role") == "training"), BASIC_FEATURES
    )
    encoded_df = encoder.encode(features_df).select(
        "txn_id",
        "role",
        col("naics_description_index").alias("naics_index"),
        col("funding_agency_name_index").alias("agency_index"),
        col("vendor_name_index").alias("vendor_index"),
        encoder.indicators().alias("indicators"),
    )
    with TableStore(spark, output_dir).publish() as release:
        release.write("levels", encoder.levels.table)
        release.write("encoded", encoded_df)
    return release.read("encoded").drop("indicators")


def vendor_baseline(
    spark: SparkSession, data_dir: str, period: Period = TEST_PERIOD
) -> DataFrame:
    """Score a period's purchases by each vendor's historical vaccine rate, as a baseline model."""
    purchases_df = DRUG_PURCHASES.labelled(read_raw_archive(spark, data_dir))
    history_df = purchases_df.filter(col("date_signed") < lit(period.first))
    scored_df = evaluation.with_baseline(
        period.of(purchases_df), history_df, "vendor_name"
    )
    return scored_df.select("txn_id", LABEL, "probability")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the vendor baseline."""
    return evaluation.confusion_matrix(vendor_baseline(spark, data_dir))


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vendor baseline's accuracy, precision, recall, specificity, F1 and ROC AUC."""
    return evaluation.compute_metrics(vendor_baseline(spark, data_dir)).select(
        "n_rows", "accuracy", "precision", "recall", "specificity", "f1", "auc"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vendor baseline's true and false positives and negatives at each threshold."""
    return evaluation.threshold_curve(vendor_baseline(spark, data_dir))
