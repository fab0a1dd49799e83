"""Linear models over one-hot encoded features, stored as weight tables.

With one-hot encoding, a prediction is an intercept plus one weight for each of a row's levels.
Storing the weights in a table keeps them human-readable and lets scoring use joins, not vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, zeroifnull

from spendscope.functions.constants import lookup_value
from spendscope.learning.design import DesignMatrix
from spendscope.learning.encoding import LevelLookup, unpivot_features
from spendscope.learning.folds import label_count_aggregates, with_default_fold
from spendscope.workspace import materialize


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and a ``weight`` per level for each held-out fold."""

    weights: LevelLookup
    intercepts: dict[int, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        folds: Collection[int],
        solver: Callable[[DesignMatrix, Collection[int]], DataFrame],
        penalties: Mapping[str, float],
    ) -> AdditiveModel:
        """Fit one model per fold with ``solver``, on the output of `PatternCounts.training_sets`.

        The keys of ``penalties`` define the features. Single-class training sets skip the solver
        and get a constant margin of 1 or -1.
        """
        features = list(penalties)
        cells = materialize(
            training_df.groupBy("fold", *features).agg(*label_count_aggregates())
        )
        totals = (
            cells.groupBy("fold")
            .agg(*label_count_aggregates(), count("*").alias("size"))
            .collect()
        )
        intercepts = dict.fromkeys(folds, -1.0) | {
            row.fold: 1.0 for row in totals if row.positives
        }
        if trainable_folds := sorted(
            row.fold for row in totals if 0 < row.positives < row.n_rows
        ):
            fold_sizes = [row.size for row in totals]
            design = DesignMatrix.of(
                cells.filter(col("fold").isin(trainable_folds)), penalties, fold_sizes
            )
            weights = materialize(design.weights(solver(design, trainable_folds)))
            intercepts |= dict(
                weights.filter("feature IS NULL").select("fold", "weight").collect()
            )
        else:
            weights = (
                unpivot_features(cells, features, "fold")
                .limit(0)
                .selectExpr("*", "0D weight")
            )
        return cls(
            LevelLookup.of_stored(weights.dropna(subset="feature"), features),
            intercepts,
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.weights.features

    def only(self, folds: Collection[int]) -> AdditiveModel:
        """Return only the models whose held-out fold is in ``folds``."""
        weights = self.weights.narrowed(
            lambda table: table.filter(col("fold").isin(list(folds)))
        )
        return AdditiveModel(weights, {fold: self.intercepts[fold] for fold in folds})

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the ``margin`` from the model that held out the row's fold. Unseen levels add 0."""
        weights = (zeroifnull(f"{feature}_weight") for feature in self.features)
        margin = sum(weights, lookup_value("fold", self.intercepts)).alias("margin")
        return self.weights.attach(with_default_fold(df), "weight").select(
            *df.columns, margin
        )
