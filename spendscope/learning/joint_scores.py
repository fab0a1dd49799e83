"""Numeric scores for categorical levels, fitted jointly across features (Buttrey, 1998).

Per-feature rates double-count evidence when features are correlated, as vendor and industry are.
Joint scores are those whose sum best separates the labels. For binary labels, they are the
coefficients of a least-squares regression of the label on all indicators. They are fitted by
backfitting with conjugate gradient acceleration, without collecting any levels to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rint, when

from spendscope.functions.constants import lookup_value
from spendscope.learning.additive import AdditiveModel
from spendscope.learning.folds import (
    NO_HOLDOUT_FOLD,
    PatternCounts,
    label_count_aggregates,
)
from spendscope.learning.knn import (
    CANDIDATE_KS,
    COORDINATE_SCALE,
    Embedding,
    NeighbourClassifier,
    select_best_k,
    compute_level_rates,
    count_vote_errors,
)
from spendscope.learning.newton import least_squares

# L2 penalty in pseudo-rows. Shrinks scores towards 0 so rare levels do not get extreme values.
SHRINKAGE_ROWS = 5.0

_COORDINATE_CENTER = COORDINATE_SCALE // 2


@dataclass(frozen=True)
class JointScores:
    """Scores for the selected features, with the cross-validation error count for each k."""

    patterns: PatternCounts
    model: AdditiveModel
    errors: dict[int, int]

    @classmethod
    def fit(cls, patterns: PatternCounts) -> JointScores:
        """Fit scores with backward elimination, dropping features while k-NN error does not rise.

        Each fold of ``patterns`` is evaluated with scores fitted on the other folds. Errors are
        summed over all k, since using only the best k would overfit to noise.
        """
        selected = patterns.features
        while True:
            model = _fit_scores(replace(patterns, features=selected))
            *ablation_errors, baseline_errors = _compute_ablation_errors(
                patterns, model
            )
            totals = [sum(errors_by_k.values()) for errors_by_k in ablation_errors]
            if len(selected) == 1 or min(totals) > sum(baseline_errors.values()):
                return cls(patterns, model, baseline_errors)
            feature_to_drop = selected[totals.index(min(totals))]
            selected = tuple(
                feature for feature in selected if feature != feature_to_drop
            )

    def table(self) -> DataFrame:
        """Return each level's ``n_rows`` and ``score``; the score is null unless ``kept`` is true."""
        scores_df = self.model.weights.table.withColumnRenamed("weight", "score")
        is_selected = col("feature").isin(list(self.model.features))
        return (
            compute_level_rates(self.patterns)
            .join(scores_df, ["fold", "feature", "level"], "left")
            .select("feature", "level", "n_rows", "score", is_selected.alias("kept"))
        )

    def classifier(self) -> NeighbourClassifier:
        """Fit a nearest-neighbour classifier on these scores."""
        return NeighbourClassifier.fit(
            self.patterns, select_best_k(self.errors), _build_embedding(self.model)
        )


def _fit_scores(patterns: PatternCounts) -> AdditiveModel:
    penalties = dict.fromkeys(patterns.features, SHRINKAGE_ROWS)
    folds = [NO_HOLDOUT_FOLD, *patterns.folds]
    return AdditiveModel.fit(
        patterns.training_sets(folds), folds, least_squares, penalties
    )


def _compute_ablation_errors(
    patterns: PatternCounts, model: AdditiveModel
) -> list[dict[int, int]]:
    """Return the errors per k with each feature ablated in turn, then with all features.

    Each trial gets its own fold IDs so that a single neighbour search covers all trials.
    """
    embedding = _build_embedding(model)
    axes = embedding.axes
    n_trials = len(embedding.axes) + 1
    trial = col("trial")
    masked_axes = [
        when(trial == i, 0).otherwise(col(a)).alias(a) for i, a in enumerate(axes)
    ]
    train_df, holdout_df = (
        points_df.withColumn("trial", explode(lit(list(range(n_trials)))))
        .groupBy((col("fold") * n_trials + trial).alias("fold"), *masked_axes)
        .agg(*label_count_aggregates())
        for points_df in embedding.split(patterns)
    )
    errors = [dict.fromkeys(CANDIDATE_KS, 0) for _ in range(n_trials)]
    for row in count_vote_errors(train_df, holdout_df, axes).collect():
        errors[row.fold % n_trials][row.k] += row.errors
    return errors


def _build_embedding(model: AdditiveModel) -> Embedding:
    """Rescale scores to [0, `COORDINATE_SCALE`], one scale per model. Unseen levels score 0."""
    max_weights = (
        model.weights.table.groupBy("fold").agg(F.max(F.abs("weight"))).collect()
    )
    scale = lookup_value(
        "fold", {fold: max(max_weight, 1.0) for fold, max_weight in max_weights}
    )
    coordinate = rint(_COORDINATE_CENTER * (1 + col("weight") / scale)).cast("long")
    coordinates = model.weights.converted("weight", "coordinate", coordinate)
    return Embedding(coordinates, dict.fromkeys(model.intercepts, _COORDINATE_CENTER))
