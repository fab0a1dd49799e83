"""Binary classification metrics, computed on rows with a ``probability`` and the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
)

from spendscope.learning.cohort import LABEL
from spendscope.operators.joins import LookupTable
from spendscope.operators.ledger import sum_counts
from spendscope.operators.ordering import with_running_total
from spendscope.workspace import materialize

DECISION_THRESHOLD = 0.5


def predicted_label() -> Column:
    """Return the ``prediction`` column: 1 if the probability is strictly above 0.5, else 0."""
    return (col("probability") > DECISION_THRESHOLD).cast("int").alias("prediction")


def with_baseline(df: DataFrame, history_df: DataFrame, feature: str) -> DataFrame:
    """Add a baseline ``probability``: the historical positive rate for the row's ``feature`` value.

    This is the mean label of the ``history_df`` rows with the same value, or 0.5 if there are none.
    """
    rates = LookupTable.of(
        history_df.groupBy(feature).agg(avg(LABEL).alias("probability"))
    )
    return rates.join(df, [feature], spread_by=["txn_id"]).fillna(
        DECISION_THRESHOLD, "probability"
    )


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each of the four combinations of ``prediction`` and label."""
    cells = (
        struct(
            lit(prediction).alias("prediction"),
            lit(label).alias(LABEL),
            count_if((predicted_label() == prediction) & (col(LABEL) == label)).alias(
                "n_rows"
            ),
        )
        for prediction in (0, 1)
        for label in (0, 1)
    )
    return scored_df.agg(array(*cells).alias("cells")).select(inline("cells"))


def compute_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row of confusion counts and metrics. Ratios with a zero denominator are null.

    ``auc`` is exact: the fraction of positive-negative pairs in which the positive scores higher,
    with ties counting as half. It is computed from a running total over the distinct scores.
    """
    label_counts = materialize(_count_labels(scored_df, col("probability")))
    positives = col("positives")
    negatives = col("negatives")
    predicts_positive = predicted_label() == 1
    doubled_u_statistic = positives.cast("decimal(19,0)") * (
        2 * col("running_total") - negatives
    )
    counts = with_running_total(label_counts, ["probability"], "negatives").agg(
        *_confusion_counts(predicts_positive),
        F.sum(doubled_u_statistic).cast("double").alias("half_wins"),
    )
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    return counts.select(
        (tp + fp + fn + tn).alias("n_rows"),
        (tp + fn).alias("positives"),
        *(tp, fp, fn, tn),
        try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, tp + fn).alias("recall"),
        try_divide(tn, tn + fp).alias("specificity"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        try_divide("half_wins", 2.0 * (tp + fn) * (tn + fp)).alias("auc"),
    )


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Return confusion counts for predicting 1 above each ``threshold_pct`` from 0 to 100.

    Rows are pre-aggregated by how many thresholds they exceed, so at most 102 groups are exploded.
    """
    nearest_pct = rint(col("probability") * 100)
    n_passed = nearest_pct.cast("int") + (col("probability") > nearest_pct / 100).cast(
        "int"
    )
    placeholder_df = scored_df.sparkSession.range(1).select(lit(0).alias("n_passed"))
    return (
        _count_labels(scored_df, n_passed.alias("n_passed"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy("threshold_pct")
        .agg(*_confusion_counts(col("threshold_pct") < col("n_passed")))
    )


def calibration_curve(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean probability and actual positive rate per equal-width bin, numbered from 1."""
    bin_number = least(floor(col("probability") * n_bins) + 1, lit(n_bins)).cast("int")
    return scored_df.groupBy(bin_number.alias("band")).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("actual_rate"),
    )


def top_unlabeled_candidates(
    scored_df: DataFrame, top_n: int, shown: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` highest-probability rows labelled 0, ranked by ``position``."""
    order = [desc("probability"), col("txn_id")]
    top_df = scored_df.filter(col(LABEL) == 0).orderBy(*order).limit(top_n)
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return top_df.select(position, "txn_id", *shown, "probability")


def _count_labels(scored_df: DataFrame, group_col: Column) -> DataFrame:
    return scored_df.groupBy(group_col).agg(
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    )


def _confusion_counts(predicts_positive: Column) -> list[Column]:
    return [
        sum_counts("positives", where=predicts_positive).alias("tp"),
        sum_counts("negatives", where=predicts_positive).alias("fp"),
        sum_counts("positives", where=~predicts_positive).alias("fn"),
        sum_counts("negatives", where=~predicts_positive).alias("tn"),
    ]
