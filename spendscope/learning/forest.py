"""Permutation importance from a random forest whose trees are trained on separate blocks of rows.

MLlib's forest has no out-of-bag permutation importance, and it needs one pass over the data per
level of depth. Here Spark samples a bounded-size block for each tree (Breiman, 1999) and trains the
trees in parallel. The trees form a small table that is joined to all rows, and Spark sums each
tree's loss over its out-of-bag rows. Multiple forests are evaluated in a single pass.

Per-row randomness comes from the row's ``key`` times a random multiplier, so training and
evaluation agree on its bootstrap count and shadow features regardless of partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    sqrt,
    stddev,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from spendscope.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_PRIME = 2**31 - 1
# Permuted values are sampled from this many evenly spaced quantiles of the column in the tree's block.
_PERMUTATION_POOL_SIZE = 256
# Poisson bootstrap: a row's sample count is the number of these CDF thresholds that its hash reaches.
_POISSON_THRESHOLDS = (
    _PRIME / math.e * np.cumsum([1 / math.factorial(n) for n in range(10)])
).astype(int)
_TREE_SCHEMA = """tree long, run int, bag long, shuffles array<long>, permutations array<long>,
    deck array<double>, splits array<int>, cuts array<double>, rates array<double>"""


class ForestConfig(NamedTuple):
    """Random forest hyperparameters, which fix the model size regardless of the input size.

    Each of the ``n_trees`` trees trains on a random sample of ``rows_per_tree`` labelled rows on
    average, or on all rows if there are fewer. It is ``depth`` splits deep, requires at least
    ``min_leaf_rows`` on each side of a split, and discretizes each column into ``n_bins`` bins.
    """

    n_trees: int = 48
    rows_per_tree: int = 4096
    depth: int = 6
    n_bins: int = 32
    min_leaf_rows: int = 5


DEFAULT_FOREST_CONFIG = ForestConfig()


def assign_rows_to_trees(
    df: DataFrame,
    n_rows: int,
    label_col: str,
    columns: Sequence[str],
    forest: ForestConfig,
    seed: int,
) -> DataFrame:
    """Return each row's ``key``, ``label`` and numeric ``values`` once per assigned ``tree``.

    The unique ``txn_id`` places each row on a hash ring, and the trees cover evenly spaced ranges
    of it, so blocks overlap only as much as the table size requires. A row between two ranges has
    ``in_block`` false and is used to evaluate the preceding tree.
    """
    n_trees = forest.n_trees
    range_width = n_trees * min(1.0, forest.rows_per_tree / n_rows)
    ring_pos = pmod(xxhash64("txn_id", lit(seed)), 2**40) / 2**40 * n_trees
    last_tree = floor(ring_pos)
    n_covering = floor(ring_pos) - floor(ring_pos - range_width)
    tree_ids = sequence(least(last_tree - n_covering + 1, last_tree), last_tree)
    return df.withColumn("tree", explode(tree_ids)).select(
        pmod("tree", n_trees).alias("tree"),
        (n_covering > 0).alias("in_block"),
        pmod(xxhash64("txn_id", lit(seed), lit("key")), _PRIME).alias("key"),
        col(label_col).alias("label"),
        array(*columns).alias("values"),
    )


def build_training_blocks(assigned_df: DataFrame, forest: ForestConfig) -> DataFrame:
    """Materialize one array of training ``rows`` per ``tree`` from `assign_rows_to_trees` output."""
    parallelism = assigned_df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        assigned_df.where("in_block")
        .groupBy("tree")
        .agg(sort_array(collect_list(struct("key", "label", "values"))).alias("rows"))
        .repartition(min(parallelism, forest.n_trees))
    )


def train_trees(
    blocks: DataFrame,
    feature_indices: Sequence[int],
    runs: Sequence[int],
    forest: ForestConfig,
    seed: int,
) -> DataFrame:
    """Train a tree per block and ``run`` on ``feature_indices`` plus every column's shadow feature."""

    def train_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, keys, labels, values in batch.itertuples(index=False):
                block = _TrainingBlock(
                    tree, keys, labels, values.reshape(len(keys), -1), forest
                )
                yield pd.DataFrame(
                    [block.grown(feature_indices, run, seed) for run in runs]
                )

    arrays_df = blocks.select("tree", "rows.key", "rows.label", flatten("rows.values"))
    return arrays_df.toDF("tree", "keys", "labels", "values").mapInPandas(
        train_partition, _TREE_SCHEMA
    )


def permutation_importances(
    assigned_df: DataFrame, trees: DataFrame, n_columns: int, forest: ForestConfig
) -> DataFrame:
    """Return the ``importance`` per ``run`` and ``column``; shadow indices follow the real ones.

    Importance is the mean over trees of the increase in out-of-bag squared error from permuting the
    column, divided by its standard error. `ForestConfig` bounds the size of the broadcast ``trees``.
    Only columns on a row's decision path can change its prediction, so the others are not re-scored.
    """

    def sampled_value_sql(multiplier: str, column: str) -> str:
        pool_index = (
            f"key * {multiplier} % {_PRIME} * {_PERMUTATION_POOL_SIZE} div {_PRIME}"
        )
        return f"deck[int({column} % {n_columns} * {_PERMUTATION_POOL_SIZE} + {pool_index})]"

    shadow_features = (
        expr(sampled_value_sql(f"shuffles[{n}]", str(n))) for n in range(n_columns)
    )
    out_of_bag_df = (
        assigned_df.join(broadcast(trees), "tree")
        .where(f"NOT in_block OR key * bag % {_PRIME} < {_POISSON_THRESHOLDS[0]}")
        .withColumn("values", concat("values", array(*shadow_features)))
    )
    column_index = explode(lit(list(range(2 * n_columns))))
    # Keep column 0 for every row so that its count gives the total number of out-of-bag rows.
    path_columns = ", ".join(
        ["0", *(f"intact_split{level}" for level in range(forest.depth))]
    )
    permuted_df = (
        _with_prediction_error(out_of_bag_df, "intact", "values[{split}]", forest.depth)
        .withColumn("column", column_index)
        .where(f"column IN ({path_columns})")
        .withColumn("other", expr(sampled_value_sql("permutations[column]", "column")))
    )
    value_template = "if({split} = column, other, values[{split}])"
    error_increases = map_from_entries(collect_list(struct("column", "rise")))
    standard_error = stddev("loss") / sqrt(count("*"))
    return (
        _with_prediction_error(permuted_df, "error", value_template, forest.depth)
        .groupBy("run", "column", "tree")
        .agg(
            F.sum(col("error") - col("intact")).alias("rise"),
            count("*").alias("n_rows"),
        )
        .groupBy("run", "tree")
        .agg(error_increases.alias("rises"), F.max("n_rows").alias("n_rows"))
        .withColumn("column", column_index)
        .withColumn("loss", expr("zeroifnull(rises[column]) / n_rows"))
        .groupBy("run", "column")
        .agg(zeroifnull(try_divide(avg("loss"), standard_error)).alias("importance"))
    )


def _with_prediction_error(
    df: DataFrame, output_col: str, value_template: str, depth: int
) -> DataFrame:
    """Traverse each row's tree, whose nodes are indexed as in a binary heap, and add the squared error.

    Also adds each level's split column index, which ``{split}`` refers to in ``value_template``.
    """
    df = df.withColumn("node", lit(0))
    for split in (f"{output_col}_split{level}" for level in range(depth)):
        child = (
            f"2 * node + if({value_template.format(split=split)} > cuts[node], 2, 1)"
        )
        df = df.withColumn(split, expr("splits[node]")).withColumn("node", expr(child))
    return df.withColumn(
        output_col, expr(f"pow(rates[node - {2**depth - 1}] - label, 2)")
    )


class _TrainingBlock:
    """The binned training rows for one tree, reused across runs."""

    def __init__(
        self,
        tree: int,
        keys: np.ndarray,
        labels: np.ndarray,
        values: np.ndarray,
        forest: ForestConfig,
    ) -> None:
        self._tree = tree
        self._keys = keys
        self._labels = labels
        self._forest = forest
        self._edges = np.array(
            [_compute_bin_edges(column, forest.n_bins) for column in values.T]
        )
        self._deck = np.sort(values, axis=0)[
            (2 * np.arange(_PERMUTATION_POOL_SIZE) + 1)
            * len(keys)
            // (2 * _PERMUTATION_POOL_SIZE)
        ]
        self._bins, self._deck_bins = (
            np.column_stack([*map(np.searchsorted, self._edges, matrix.T)])
            for matrix in (values, self._deck)
        )

    def grown(self, feature_indices: Sequence[int], run: int, seed: int) -> dict:
        """Train the tree for ``run``. Like real features, shadow features are shared by a run's trees."""
        n_columns = len(self._edges)
        rng = np.random.default_rng([seed, run, 1, self._tree])
        shadow_multipliers = np.random.default_rng([seed, run]).integers(
            1, _PRIME, n_columns
        )
        bag_multiplier, *permutation_multipliers = rng.integers(
            1, _PRIME, 1 + 2 * n_columns
        )
        bag_counts = np.searchsorted(
            _POISSON_THRESHOLDS, self._keys * bag_multiplier % _PRIME, side="right"
        )
        bag_rows = np.repeat(np.arange(len(bag_counts)), bag_counts)
        pool_indices = (
            self._keys[bag_rows, None]
            * shadow_multipliers
            % _PRIME
            * _PERMUTATION_POOL_SIZE
            // _PRIME
        )
        shadow_bins = np.take_along_axis(self._deck_bins, pool_indices, axis=0)
        inputs = np.hstack([self._bins[bag_rows][:, feature_indices], shadow_bins])

        splits_by_depth, leaf_rates = _train_tree(
            inputs, self._labels[bag_rows], self._forest, rng
        )
        split_columns, split_bins = map(np.concatenate, zip(*splits_by_depth))
        split_columns = np.array([*feature_indices, *range(n_columns, 2 * n_columns)])[
            split_columns
        ]
        return {
            "tree": self._tree,
            "run": run,
            "bag": bag_multiplier,
            "shuffles": shadow_multipliers,
            "permutations": permutation_multipliers,
            "deck": self._deck.T.ravel(),
            "splits": split_columns.astype(np.int32),
            "cuts": self._edges[split_columns % n_columns, split_bins],
            "rates": leaf_rates,
        }


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, padded with infinity: the distinct values, or quantiles if too many."""
    edges = np.unique(values)
    if len(edges) > n_bins:
        edges = np.quantile(values, np.arange(1, n_bins) / n_bins)
    return np.pad(edges, (0, n_bins + 1 - len(edges)), constant_values=np.inf)


def _train_tree(
    bins: np.ndarray, labels: np.ndarray, forest: ForestConfig, rng: np.random.Generator
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Fit a tree by Gini impurity; return split columns and bins per depth, and leaf positive rates."""
    n_candidates = math.isqrt(bins.shape[1])
    nodes = np.zeros(len(labels), dtype=int)
    splits = []
    for depth in range(forest.depth):
        shape = (2**depth, n_candidates, forest.n_bins)
        candidates = rng.random((2**depth, bins.shape[1])).argsort(axis=1)[
            :, :n_candidates
        ]
        histogram_indices = (
            nodes[:, None] * n_candidates + np.arange(n_candidates)
        ) * forest.n_bins
        histogram_indices += np.take_along_axis(bins, candidates[nodes], axis=1)
        n_left, n_left_pos = (
            np.bincount(indices.ravel(), minlength=math.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for indices in (histogram_indices, histogram_indices[labels == 1])
        )
        n_right = n_left[..., -1:] - n_left
        n_right_pos = n_left_pos[..., -1:] - n_left_pos
        purity = n_left_pos**2 / np.maximum(
            n_left, 1
        ) + n_right_pos**2 / np.maximum(n_right, 1)
        is_valid_split = np.minimum(n_left, n_right) >= forest.min_leaf_rows
        purity = np.where(is_valid_split, purity, -1).reshape(2**depth, -1)

        # A node with no valid split gets a threshold above the last bin, so all its rows go left.
        best_candidates, split_bins = np.divmod(purity.argmax(axis=1), forest.n_bins)
        split_bins[purity.max(axis=1) < 0] = forest.n_bins
        splits.append((candidates[np.arange(2**depth), best_candidates], split_bins))
        nodes = _route_to_children(bins, nodes, *splits[-1])
    leaf_sizes = np.bincount(nodes, minlength=2**forest.depth)
    return splits, np.bincount(nodes, labels, minlength=2**forest.depth) / np.maximum(
        leaf_sizes, 1
    )


def _route_to_children(
    bins: np.ndarray,
    nodes: np.ndarray,
    split_columns: np.ndarray,
    split_bins: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        bins[np.arange(len(nodes)), split_columns[nodes]] > split_bins[nodes]
    )
