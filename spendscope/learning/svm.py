"""Support vector classifiers over categorical features, with a linear or radial (RBF) kernel.

On one-hot features the RBF kernel reduces to a linear one, so no kernel matrix is needed. Two rows
that differ in d of their m features have the kernel value a^d, where a = exp(-2 gamma). This equals
the sum of a^(m - t) (1 - a)^t over every subset of t features on which they agree. Each feature
cross therefore becomes another categorical feature: three features give seven in total, and the
number roughly doubles with each additional feature.

Every level of every cross gets a weight, however rare, and `spendscope.learning.hinge` fits them
with the same algorithm regardless of data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, to_json, when

from spendscope.functions.constants import lookup_value
from spendscope.learning.additive import AdditiveModel
from spendscope.learning.calibration import Sigmoid, fit_sigmoids
from spendscope.learning.encoding import LevelLookup, unpivot_features
from spendscope.learning.folds import (
    NO_HOLDOUT_FOLD,
    PatternCounts,
    split_training_counts,
    with_default_fold,
)
from spendscope.learning.hinge import least_hinge_loss
from spendscope.sources.store import Release

CALIBRATION_SPLITS = 3

_CROSS_SEPARATOR = "__"


@dataclass(frozen=True)
class SvmClassifier:
    """Support vector classifiers, one per held-out fold, with optional calibration sigmoids."""

    model: AdditiveModel
    sigmoids: dict[int, Sigmoid] | None = None

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add a ``margin`` column, which is positive when the predicted label is 1."""
        crossed_df = _with_feature_crosses(df, self.model.features)
        return self.model.with_margin(crossed_df).select(*df.columns, "margin")

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the calibrated probability of label 1."""
        if self.sigmoids is None:
            raise ValueError("the classifier has not been calibrated")
        slope = lookup_value(
            "fold", {fold: sigmoid.slope for fold, sigmoid in self.sigmoids.items()}
        )
        offset = lookup_value(
            "fold", {fold: sigmoid.offset for fold, sigmoid in self.sigmoids.items()}
        )
        probability = 1 / (1 + exp(-(slope * col("margin") + offset)))
        scored_df = self.with_margin(with_default_fold(df))
        return scored_df.select(*df.columns, probability.alias("probability"))

    def save(self, release: Release, name: str = "classifier") -> None:
        """Write the level weights to table ``name`` and the model metadata to ``release.notes``."""
        release.write(name, self.model.weights.table)
        release.notes[name] = {
            "features": self.model.features,
            "intercepts": list(self.model.intercepts.items()),
            "sigmoids": self.sigmoids and list(self.sigmoids.items()),
        }

    @classmethod
    def load(cls, release: Release, name: str = "classifier") -> SvmClassifier:
        """Load a classifier written by `save`."""
        metadata = release.notes[name]
        weights = LevelLookup.of_stored(release.read(name), metadata["features"])
        model = AdditiveModel(weights, dict(metadata["intercepts"]))
        sigmoids = metadata["sigmoids"] and {
            fold: Sigmoid(*params) for fold, params in metadata["sigmoids"]
        }
        return cls(model, sigmoids)


def fit_linear(
    patterns: PatternCounts,
    cost: float = 1.0,
    folds: Sequence[int] = (NO_HOLDOUT_FOLD,),
) -> SvmClassifier:
    """Fit one linear classifier per held-out fold, or by default a single one on all patterns."""
    train_df = patterns.training_sets(folds)
    penalties = dict.fromkeys(patterns.features, 1 / cost)
    return SvmClassifier(
        AdditiveModel.fit(train_df, folds, least_hinge_loss, penalties)
    )


def fit_with_probabilities(
    patterns: PatternCounts,
    cost: float = 1.0,
    folds: Sequence[int] = (NO_HOLDOUT_FOLD,),
) -> SvmClassifier:
    """Fit classifiers as in `fit_linear` and calibrate them on held-out margins (Platt scaling).

    Training margins are overconfident, because a vendor with one row gets a weight that overfits
    that row. Each model's training rows are therefore divided into `CALIBRATION_SPLITS` splits, and
    each split is scored by an auxiliary model trained on the others (Platt, 1999). All models are
    trained in the same passes over the data.
    """
    first_aux_fold = max(folds, default=0) + 1
    aux_fold_offsets = {
        fold: first_aux_fold + i * CALIBRATION_SPLITS for i, fold in enumerate(folds)
    }
    train_df = patterns.training_sets(folds)
    splits_df = split_training_counts(
        train_df, patterns.features, CALIBRATION_SPLITS
    ).withColumns(
        {
            "owner": col("fold"),
            "fold": (lookup_value("fold", aux_fold_offsets) + col("part")).cast("int"),
        }
    )
    aux_train_df = splits_df.selectExpr(
        "fold",
        *patterns.features,
        "other_rows AS n_rows",
        "other_positives AS positives",
    )
    model = AdditiveModel.fit(
        train_df.unionByName(aux_train_df.filter("n_rows > 0")),
        [
            *folds,
            *range(first_aux_fold, first_aux_fold + len(folds) * CALIBRATION_SPLITS),
        ],
        least_hinge_loss,
        dict.fromkeys(patterns.features, 1 / cost),
    )
    margins_df = model.with_margin(splits_df.filter("n_rows > 0")).withColumn(
        "fold", col("owner")
    )
    return SvmClassifier(model.only(folds), fit_sigmoids(margins_df, folds))


def fit_calibrated(
    examples: DataFrame, features: Sequence[str], cost: float = 1.0
) -> SvmClassifier:
    """Fit a single calibrated linear classifier on labelled rows."""
    return fit_with_probabilities(PatternCounts.count(examples, features), cost)


def fit_radial(
    patterns: PatternCounts, cost: float = 1.0, gamma: float | None = None
) -> SvmClassifier:
    """Fit an RBF-kernel classifier. ``gamma`` defaults to 1 / the number of one-hot features."""
    features = patterns.features
    if gamma is None:
        gamma = 1 / max(
            1, unpivot_features(patterns.table, features).distinct().count()
        )
    penalties = {
        name: 1 / (cost * w) for name, w in kernel_weights(features, gamma).items()
    }
    crossed_df = _with_feature_crosses(
        patterns.training_sets([NO_HOLDOUT_FOLD]), list(penalties)
    )
    return SvmClassifier(
        AdditiveModel.fit(crossed_df, [NO_HOLDOUT_FOLD], least_hinge_loss, penalties)
    )


def kernel_weights(features: Sequence[str], gamma: float) -> dict[str, float]:
    """Return each feature cross's contribution to the RBF kernel when two rows match on it."""
    m = len(features)
    a = math.exp(-2 * gamma)
    one_minus_a = -math.expm1(-2 * gamma)
    return {
        _CROSS_SEPARATOR.join(cross): a ** (m - t) * one_minus_a**t
        for t in range(1, m + 1)
        for cross in combinations(features, t)
    }


def out_of_fold_probabilities(
    examples: DataFrame, features: Sequence[str], cost: float = 1.0
) -> DataFrame:
    """Add a ``probability`` from a linear classifier trained with the row's ``fold`` held out."""
    patterns = PatternCounts.count(examples, features)
    return fit_with_probabilities(
        patterns, cost, list(patterns.folds)
    ).with_probability(examples)


def accuracy_by_fold(patterns: PatternCounts, cost: float = 1.0) -> DataFrame:
    """Return ``n_rows``, ``positives`` and the cross-validation ``accuracy`` for each fold.

    The accuracy is null if the training folds do not contain both labels.
    """
    classifier = fit_linear(patterns, cost, list(patterns.folds))
    valid_folds = [
        fold for fold in patterns.folds if patterns.tally_without(fold).has_both_labels
    ]
    positives = col("positives")
    negatives = col("n_rows") - col("positives")
    accuracy = F.sum(when(col("margin") > 0, positives).otherwise(negatives)) / F.sum(
        "n_rows"
    )
    return (
        classifier.with_margin(patterns.table)
        .groupBy("fold")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("positives").alias("positives"),
            when(col("fold").isin(valid_folds), accuracy).alias("accuracy"),
        )
    )


def _with_feature_crosses(df: DataFrame, features: Sequence[str]) -> DataFrame:
    crosses = (name for name in features if name not in df.columns)
    return df.withColumns(
        {name: to_json(array(*name.split(_CROSS_SEPARATOR))) for name in crosses}
    )
