"""Compare three classifiers, trained on one period and evaluated on another."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from spendscope.learning import svm
from spendscope.learning.cohort import BASIC_FEATURES, DRUG_PURCHASES, LABEL, Cohort
from spendscope.learning.folds import PatternCounts
from spendscope.learning.knn import NeighbourClassifier
from spendscope.periods import Period
from spendscope.sources.files import fingerprint
from spendscope.sources.store import Release, TableStore
from spendscope.sources.tables import read_transactions

MODELS = ("linear", "radial", "knn")
N_FOLDS = 10


def compare_classifiers(
    archive_path: str,
    store: TableStore,
    training: Period,
    test: Period,
    seed: int = 0,
    cohort: Cohort = DRUG_PURCHASES,
) -> DataFrame:
    """Publish the `MODELS`, test ``predictions`` and ``comparison``; return the comparison.

    ``seed`` only affects the cross-validation folds used to tune the number of neighbours. A
    restart on the same archive skips training if the interrupted run had saved its models.
    """
    archive_df = read_transactions(store.spark, archive_path)
    train_df, test_df = (
        cohort.examples(period.of(archive_df), BASIC_FEATURES)
        for period in (training, test)
    )
    inputs = [fingerprint(store.spark, archive_path), training, seed, cohort]
    with store.publish() as release:
        release.step("models", inputs, lambda: _write_models(release, train_df, seed))
        predictions_df = with_predictions(release, test_df).select(
            "txn_id", LABEL, *MODELS
        )
        release.write(
            "comparison",
            _summarize_model_results(release.write("predictions", predictions_df)),
        )
    return release.read("comparison")


def with_predictions(release: Release, purchases: DataFrame) -> DataFrame:
    """Add a predicted label column for each of the `MODELS` saved in ``release``."""
    for kernel in ("linear", "radial"):
        scored_df = svm.SvmClassifier.load(release, kernel).with_margin(purchases)
        purchases = scored_df.withColumn(kernel, (col("margin") > 0).cast("int")).drop(
            "margin"
        )
    knn_scored_df = NeighbourClassifier.load(release).with_vote(purchases)
    return knn_scored_df.select(*purchases.columns, col("prediction").alias("knn"))


def _write_models(release: Release, train_df: DataFrame, seed: int) -> None:
    """Fit and save the models. Each fit is a series of many small jobs, so they run in parallel."""
    fold = pmod(xxhash64(lit(seed), "txn_id"), N_FOLDS).cast("int") + 1
    pattern_counts = PatternCounts.count(
        train_df.withColumn("fold", fold), BASIC_FEATURES
    )
    fit_functions = svm.fit_linear, svm.fit_radial, NeighbourClassifier.fit
    with ThreadPoolExecutor(len(fit_functions)) as pool:
        linear_model, radial_model, knn_model = pool.map(
            lambda fit: fit(pattern_counts), fit_functions
        )
    linear_model.save(release, "linear")
    radial_model.save(release, "radial")
    knn_model.save(release)


def _summarize_model_results(predictions_df: DataFrame) -> DataFrame:
    """Return one metrics row per model, even for empty input. All top scorers are ``best``."""
    confusion_cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    model_metrics = (
        struct(
            lit(model).alias("model"),
            count("*").alias("n_rows"),
            count_if(col(LABEL) == 1).alias("positives"),
            *(
                count_if((col(model) == predicted) & (col(LABEL) == actual)).alias(name)
                for name, (predicted, actual) in confusion_cells.items()
            ),
        )
        for model in MODELS
    )
    n_correct = col("tp") + col("tn")
    return (
        predictions_df.agg(array(*model_metrics).alias("rows"))
        .select(inline("rows"))
        .withColumn("accuracy", try_divide(n_correct, "n_rows"))
        .withColumn("best", n_correct == F.max(n_correct).over(Window.partitionBy()))
    )
