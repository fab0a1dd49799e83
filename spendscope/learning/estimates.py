"""Estimate the spend that keyword matching misses because purchases have no description."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from spendscope.functions.dates import fiscal_year
from spendscope.functions.money import spend
from spendscope.learning import svm
from spendscope.learning.cohort import LABEL, LINEAR_FEATURES, Cohort
from spendscope.workspace import materialize


def estimate_spend(transactions: DataFrame, cohort: Cohort) -> DataFrame:
    """Return ``keyword_spend``, ``undescribed_spend`` and ``estimated_spend`` by fiscal year.

    The estimate is the keyword spend plus each undescribed amount weighted by its probability from
    a classifier trained on the described purchases. Null features are treated as unseen values.
    """
    has_description = col("described")
    purchases = materialize(
        cohort.labelled(transactions).select(
            "txn_id",
            fiscal_year().alias("fiscal_year"),
            *LINEAR_FEATURES,
            LABEL,
            "dollars_obligated",
            coalesce("description_of_requirement", lit(""))
            .rlike(r"\S")
            .alias("described"),
        )
    )
    training_df = purchases.filter(has_description).dropna(subset=list(LINEAR_FEATURES))
    classifier = svm.fit_calibrated(training_df, LINEAR_FEATURES)

    weight = (
        when(has_description, col(LABEL))
        .otherwise(col("probability"))
        .cast("decimal(7,6)")
    )
    return (
        classifier.with_probability(purchases)
        .withColumn("expected", weight * col("dollars_obligated"))
        .groupBy("fiscal_year")
        .agg(
            spend(where=col(LABEL) == 1).alias("keyword_spend"),
            spend(where=~has_description).alias("undescribed_spend"),
            spend("expected").alias("estimated_spend"),
        )
    )
