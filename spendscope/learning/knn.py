"""k-nearest-neighbour classification of categorical features, following Buttrey (1998).

Each level is encoded as a number, which maps each row to a point, and the nearest training rows
vote on its label. This module encodes a level as its positive rate;
`spendscope.learning.joint_scores` fits the encodings of all features jointly instead. Coordinates
are integers in millionths, so distances and ties are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from spendscope.functions.constants import lookup_value
from spendscope.learning.encoding import LevelLookup, unpivot_features
from spendscope.learning.folds import (
    NO_HOLDOUT_FOLD,
    PatternCounts,
    label_count_aggregates,
    with_default_fold,
)
from spendscope.learning.neighbours import count_nearest_neighbours
from spendscope.operators.joins import LookupTable
from spendscope.sources.store import Release
from spendscope.workspace import materialize

COORDINATE_SCALE = 1_000_000
CANDIDATE_KS = (1, 3, 5, 7, 9)


def compute_level_rates(
    patterns: PatternCounts, folds: Sequence[int] = (NO_HOLDOUT_FOLD,)
) -> DataFrame:
    """Compute training ``n_rows``, ``positives`` and ``rate`` per holdout fold, feature and level."""
    train_df = patterns.training_sets(folds)
    return (
        unpivot_features(train_df, patterns.features, "fold", "n_rows", "positives")
        .groupBy("fold", "feature", "level")
        .agg(*label_count_aggregates())
        .withColumn("rate", col("positives") / col("n_rows"))
    )


@dataclass(frozen=True)
class Embedding:
    """The ``coordinate`` of each feature level per holdout fold, with a default for unseen levels."""

    coordinates: LevelLookup
    unseen: dict[int, int]

    @classmethod
    def by_rates(
        cls, patterns: PatternCounts, folds: Sequence[int] = (NO_HOLDOUT_FOLD,)
    ) -> Embedding:
        """Encode each level as its training positive rate, and unseen levels as the overall rate."""
        coordinate = expr(f"positives * {COORDINATE_SCALE} div n_rows").alias(
            "coordinate"
        )
        levels_df = compute_level_rates(patterns, folds).select(
            "fold", "feature", "level", coordinate
        )
        counts = {fold: patterns.tally_without(fold) for fold in folds}
        unseen = {
            fold: c.positives * COORDINATE_SCALE // max(c.n_rows, 1)
            for fold, c in counts.items()
        }
        return cls(
            LevelLookup.of_stored(materialize(levels_df), patterns.features), unseen
        )

    @property
    def axes(self) -> list[str]:
        return [f"{feature}_coordinate" for feature in self.coordinates.features]

    def place(self, df: DataFrame) -> DataFrame:
        """Add one coordinate column per feature (see `axes`), using the model of each ``fold``."""
        embedded_df = self.coordinates.attach(with_default_fold(df), "coordinate")
        unseen = lookup_value("fold", self.unseen).cast("long")
        return embedded_df.withColumns(
            {axis: coalesce(axis, unseen) for axis in self.axes}
        )

    def points(self, patterns_df: DataFrame) -> DataFrame:
        """Aggregate pattern counts by fold and distinct point."""
        return (
            self.place(patterns_df)
            .groupBy("fold", *self.axes)
            .agg(*label_count_aggregates())
        )

    def split(self, patterns: PatternCounts) -> tuple[DataFrame, DataFrame]:
        """Return the training points and the holdout points for every fold's model."""
        model_fold = explode(lit(list(patterns.folds)).cast("array<int>"))
        exploded_df = patterns.table.withColumnRenamed("fold", "own_fold").withColumn(
            "fold", model_fold
        )
        is_holdout = (col("fold") == col("own_fold")).alias("is_left_out")
        points_df = materialize(
            self.place(exploded_df)
            .groupBy(is_holdout, "fold", *self.axes)
            .agg(*label_count_aggregates())
        )
        return points_df.filter("NOT is_left_out"), points_df.filter("is_left_out")

    def of_all_rows(self) -> Embedding:
        """Return the embedding for only the model trained on all rows."""
        coordinates = self.coordinates.narrowed(
            lambda df: df.filter(col("fold") == NO_HOLDOUT_FOLD)
        )
        return Embedding(coordinates, {NO_HOLDOUT_FOLD: self.unseen[NO_HOLDOUT_FOLD]})


def count_vote_errors(
    train_df: DataFrame,
    holdout_df: DataFrame,
    axes: Sequence[str],
    ks: Sequence[int] = CANDIDATE_KS,
) -> DataFrame:
    """Count majority-vote ``errors`` per ``fold`` and ``k`` on the materialized ``holdout_df``."""
    false_positives = when(_majority_vote() == 1, col("n_rows") - col("positives"))
    return (
        holdout_df.withColumn("k", explode(lit(list(ks))))
        .join(
            count_nearest_neighbours(train_df, holdout_df, axes, ks),
            ["fold", *axes, "k"],
            "left",
        )
        .groupBy("fold", "k")
        .agg(F.sum(false_positives.otherwise(col("positives"))).alias("errors"))
    )


def cross_validate_k(
    patterns: PatternCounts,
    ks: Sequence[int] = CANDIDATE_KS,
    embedding: Embedding | None = None,
) -> dict[int, int]:
    """Count misclassified holdout rows for each k, using one search for all folds and ks."""
    embedding = embedding or Embedding.by_rates(patterns, list(patterns.folds))
    errors = count_vote_errors(*embedding.split(patterns), embedding.axes, ks).collect()
    return {k: sum(row.errors for row in errors if row.k == k) for k in ks}


def select_best_k(errors: dict[int, int]) -> int:
    """Return the k with the fewest errors, breaking ties by the smallest k."""
    return min(errors, key=lambda k: (errors[k], k))


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN classifier that stores its training rows as ``points`` in an ``embedding``."""

    embedding: Embedding
    points: DataFrame
    k: int

    @classmethod
    def fit(
        cls,
        patterns: PatternCounts,
        k: int | None = None,
        embedding: Embedding | None = None,
    ) -> NeighbourClassifier:
        """Train on all patterns. If ``k`` is not given, select it by cross-validation."""
        folds = [NO_HOLDOUT_FOLD] if k else [NO_HOLDOUT_FOLD, *patterns.folds]
        embedding = embedding or Embedding.by_rates(patterns, folds)
        k = k or select_best_k(cross_validate_k(patterns, embedding=embedding))
        final_embedding = embedding.of_all_rows()
        return cls(
            final_embedding,
            final_embedding.points(patterns.training_sets([NO_HOLDOUT_FOLD])),
            k,
        )

    def with_vote(self, df: DataFrame) -> DataFrame:
        """Add ``neighbours``, ``positive_neighbours`` and ``prediction``. Ties predict 0."""
        join_keys = ["fold", *self.embedding.axes]
        embedded_df = materialize(self.embedding.place(df))
        queries_df = embedded_df.select(*join_keys).distinct()
        votes_df = count_nearest_neighbours(
            self.points, queries_df, self.embedding.axes, [self.k]
        )
        count_cols = ["neighbours", "positive_neighbours"]
        return (
            LookupTable.of(votes_df)
            .join(embedded_df, join_keys)
            .fillna(0, subset=count_cols)
            .select(*df.columns, *count_cols, _majority_vote().alias("prediction"))
        )

    def save(self, release: Release) -> None:
        """Write the ``level_coordinates`` and ``training_points`` tables and the model metadata."""
        release.write("level_coordinates", self.embedding.coordinates.table)
        release.write("training_points", self.points)
        release.notes["neighbours"] = {
            "features": self.embedding.coordinates.features,
            "unseen": self.embedding.unseen[NO_HOLDOUT_FOLD],
            "k": self.k,
        }

    @classmethod
    def load(cls, release: Release) -> NeighbourClassifier:
        """Load a classifier written by `save`."""
        metadata = release.notes["neighbours"]
        coordinates = LevelLookup.of_stored(
            release.read("level_coordinates"), metadata["features"]
        )
        embedding = Embedding(coordinates, {NO_HOLDOUT_FOLD: metadata["unseen"]})
        return cls(embedding, release.read("training_points"), metadata["k"])


def _majority_vote() -> Column:
    return (2 * col("positive_neighbours") > col("neighbours")).cast("int")
