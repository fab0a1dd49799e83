"""Boruta feature selection (Kursa and Rudnicki, 2010).

Each run trains a random forest on the features and on a shuffled copy, or *shadow*, of each. A
feature scores a hit when its importance exceeds that of every shadow. It is confirmed or rejected
once a binomial test (p = 0.5) finds its hit count significantly high or low.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    lit,
    median,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spendscope.functions.constants import lookup_value
from spendscope.learning.cohort import LABEL
from spendscope.learning.encoding import LevelLookup
from spendscope.learning.folds import NO_HOLDOUT_FOLD, PatternCounts
from spendscope.learning.forest import (
    DEFAULT_FOREST_CONFIG,
    ForestConfig,
    assign_rows_to_trees,
    build_training_blocks,
    train_trees,
    permutation_importances,
)
from spendscope.learning.knn import compute_level_rates
from spendscope.workspace import materialize, get_shuffle_partitions, create_local_df

CONFIRMED = "confirmed"
REJECTED = "rejected"
TENTATIVE = "tentative"

SHADOW_NAMES = {"least": "shadowMin", "mean": "shadowMean", "best": "shadowMax"}

ENCODING_FOLDS = 5
# Number of forests trained in one pass over the data before decisions are re-evaluated.
RUNS_PER_PASS = 10


@dataclass(frozen=True)
class FeatureSelection:
    """The decision for each feature, and the ``history`` of ``run``, ``feature`` and ``importance``.

    A feature's importance is negative infinity in runs after its rejection. ``shadows`` holds each
    run's minimum (``least``), ``mean`` and maximum (``best``) shadow importance. Exceeding the
    maximum counts as a hit.
    """

    decisions: DataFrame
    history: DataFrame
    shadows: DataFrame

    def summary(self) -> DataFrame:
        """Join the decisions to the `rank_importance` of the history."""
        return self.decisions.join(rank_importance(self.history), "feature", "left")

    def attribute_history(self) -> DataFrame:
        """Return the finite ``importance`` of each ``attribute`` (feature or shadow) per ``run``."""
        renamed_df = self.shadows.withColumnsRenamed(SHADOW_NAMES)
        shadows_df = renamed_df.unpivot("run", None, "attribute", "importance")
        return shadows_df.union(self.history.filter(col("importance") > -math.inf))

    def attribute_ranking(self) -> DataFrame:
        """Return each attribute's ``importances`` in run order, ranked by `rank_importance`."""
        spark = self.history.sparkSession
        history_df = self.attribute_history()
        shadows_df = create_local_df(
            spark, "feature string", feature=list(SHADOW_NAMES.values())
        )
        runs_df = self.decisions.unionByName(shadows_df, allowMissingColumns=True).join(
            history_df.withColumnRenamed("attribute", "feature"), "feature", "left"
        )
        sorted_by_run = sort_array(collect_list(struct("run", "importance")))[
            "importance"
        ]
        importances = array_compact(sorted_by_run).alias("importances")
        importances_df = runs_df.groupBy("feature", "decision").agg(importances)
        return importances_df.join(rank_importance(runs_df), "feature").selectExpr(
            "feature AS attribute",
            "importances",
            "median_importance",
            "position",
            "decision",
        )


class HitCounter:
    """Running binomial test of each feature's hits, Bonferroni-corrected for the feature count."""

    def __init__(self, features: Sequence[str], significance: float) -> None:
        self.runs = 0
        self.decisions = dict.fromkeys(features, TENTATIVE)
        self._hits = dict.fromkeys(features, 0)
        self._level = significance / len(features)

    def having(self, *decisions: str) -> list[str]:
        """Return the features whose current decision is one of ``decisions``."""
        return [
            feature
            for feature, decision in self.decisions.items()
            if decision in decisions
        ]

    def record(self, importances: Mapping[str, float], best_shadow: float) -> None:
        """Record one run, and confirm or reject tentative features that reach significance."""
        self.runs += 1
        for feature in self.having(TENTATIVE):
            self._hits[feature] += importances[feature] > best_shadow
            if self._chance_of_at_most(self.runs - self._hits[feature]) < self._level:
                self.decisions[feature] = CONFIRMED
            elif self._chance_of_at_most(self._hits[feature]) < self._level:
                self.decisions[feature] = REJECTED

    def _chance_of_at_most(self, successes: int) -> float:
        return (
            sum(math.comb(self.runs, count) for count in range(successes + 1))
            / 2**self.runs
        )


def select_features(
    examples_df: DataFrame,
    features: Sequence[str],
    seed: int = 0,
    max_runs: int = 100,
    significance: float = 0.01,
    forest: ForestConfig = DEFAULT_FOREST_CONFIG,
) -> FeatureSelection:
    """Run Boruta until every feature is decided or ``max_runs`` is reached.

    ``examples_df`` must contain labelled rows with a unique ``txn_id``. Level encoding uses all
    rows, while ``forest`` caps the number of training rows per tree. Importances are measured on
    all holdout rows. If the input has only one class, every feature stays tentative.
    """
    spark = examples_df.sparkSession
    encoded_df = _target_encode_rows(examples_df, features, forest, seed)
    blocks = encoded_df and build_training_blocks(encoded_df, forest)
    counter, history, shadows = HitCounter(features, significance), [], {}

    while blocks is not None and counter.having(TENTATIVE) and counter.runs < max_runs:
        runs = list(
            range(counter.runs + 1, min(counter.runs + RUNS_PER_PASS, max_runs) + 1)
        )
        active_indices = [
            features.index(feature) for feature in counter.having(TENTATIVE, CONFIRMED)
        ]
        trees = train_trees(blocks, active_indices, runs, forest, seed)
        importance_rows = permutation_importances(
            encoded_df, trees, len(features), forest
        ).collect()
        importance_lookup = {
            (run, column): importance for run, column, importance in importance_rows
        }
        for run in takewhile(lambda _: counter.having(TENTATIVE), runs):
            scores = [
                importance_lookup.get((run, column), 0.0)
                for column in range(2 * len(features))
            ]
            rejected = dict.fromkeys(counter.having(REJECTED), -math.inf)
            importances = dict(zip(features, scores)) | rejected
            history += [(run, feature, importances[feature]) for feature in features]
            shadows[run] = scores[len(features) :]
            counter.record(importances, best_shadow=max(shadows[run]))

    return FeatureSelection(
        create_local_df(
            spark,
            "feature string, decision string",
            feature=list(counter.decisions),
            decision=list(counter.decisions.values()),
        ),
        create_local_df(
            spark,
            "run int, feature string, importance double",
            run=[run for run, _, _ in history],
            feature=[feature for _, feature, _ in history],
            importance=[importance for _, _, importance in history],
        ),
        create_local_df(
            spark,
            "run int, least double, mean double, best double",
            run=list(shadows),
            least=list(map(min, shadows.values())),
            mean=list(map(fmean, shadows.values())),
            best=list(map(max, shadows.values())),
        ),
    )


def rank_importance(history_df: DataFrame) -> DataFrame:
    """Return each feature's ``finite_runs``, ``median_importance`` and ascending ``position``.

    The history has one row per run and feature, and the ranking one per feature, so the
    unpartitioned window is safe.
    """
    importance = col("importance")
    finite_importance = when(F.abs(importance) < math.inf, importance)
    rank_window = Window.orderBy("median_importance", "feature")
    return (
        history_df.groupBy("feature")
        .agg(
            F.count(finite_importance).alias("finite_runs"),
            median(finite_importance).alias("median_importance"),
        )
        .withColumn("position", row_number().over(rank_window))
    )


def _target_encode_rows(
    examples_df: DataFrame, features: Sequence[str], forest: ForestConfig, seed: int
) -> DataFrame | None:
    """Target-encode the rows and assign them to trees, or return None if there is only one class.

    Each level is encoded as its positive rate minus the overall rate, shrunk towards 0. Trees can
    then find the best split over any number of levels from a single ordering. Rates are computed
    out-of-fold, since a rare level would otherwise leak its label.
    """
    fold = pmod(xxhash64(lit(seed), "txn_id"), ENCODING_FOLDS).cast("int") + 1
    labelled_df = materialize(
        examples_df.select("txn_id", *features, LABEL, fold.alias("fold"))
    )
    patterns = PatternCounts.count(labelled_df, features)
    totals = patterns.tally_without(NO_HOLDOUT_FOLD)
    if not totals.has_both_labels:
        return None

    overall_rate = lookup_value(
        "fold", {f: patterns.tally_without(f).rate for f in patterns.folds}
    )
    excess_rate = (col("rate") - overall_rate) * col("n_rows") / (col("n_rows") + 1)
    rates_df = compute_level_rates(patterns, list(patterns.folds))
    encodings_df = materialize(
        rates_df.select("fold", "feature", "level", excess_rate.alias("excess"))
    )
    encoded_cols = [f"{feature}_excess" for feature in features]
    encoded_df = (
        LevelLookup.of_stored(encodings_df, features)
        .attach(labelled_df, "excess")
        .fillna(0.0, encoded_cols)
    )
    # Each row may be used by every tree, so repartition even small inputs for parallelism.
    n_partitions = get_shuffle_partitions(examples_df.sparkSession)
    partitioned_df = materialize(
        encoded_df.select("txn_id", LABEL, *encoded_cols).repartition(
            n_partitions, "txn_id"
        )
    )
    return assign_rows_to_trees(
        partitioned_df, totals.n_rows, LABEL, encoded_cols, forest, seed
    )
