"""A one-hot design matrix stored as one table, so linear models are fit with joins and aggregates.

A *cell* is a distinct combination of levels in the training set of one model, identified by its
``fold``. A cell's margin is a sum of *terms*: term 0 is the intercept, and the rest are features.
For each term j, a cell holds its level's ``id{j}``, a copy of that level's weight ``w{j}``, and an
equal ``share{j}`` of the level's penalty, so the full objective is a sum over cells.

Ids also determine how `spendscope.learning.preconditioner` handles a level. This affects the number
of passes needed to converge, but not the solution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from spendscope.functions.constants import lookup_value
from spendscope.learning.encoding import LevelLookup, unpivot_features
from spendscope.workspace import materialize

# Ids in [0, CORE_SIZE) form the *core*: the intercept and the levels with the lowest penalty per row.
CORE_SIZE = 256
# Negative ids mark *eliminated* levels: those of the widest feature with at most this many cells.
# Each such level's cells are co-located in one shard, and shards hold roughly this many cells.
CELLS_PER_SHARD = 100_000
# A fit runs many small jobs, so enforce a minimum task size. A single task avoids shuffles entirely.
MIN_CELLS_PER_TASK = 25_000


@dataclass(frozen=True)
class DesignMatrix:
    """Materialized ``cells`` with weights initialized to 0, and each model's ``levels`` and ids.

    ``n_outside`` counts the levels outside the core, and ``outer_terms`` lists their terms.
    ``has_loose_levels`` is true if any level is neither in the core nor eliminated.
    """

    cells: DataFrame
    levels: DataFrame
    n_terms: int
    outer_terms: tuple[int, ...]
    n_outside: int
    has_loose_levels: bool
    n_shards: int
    n_tasks: int

    @classmethod
    def of(
        cls, training: DataFrame, penalties: Mapping[str, float], fold_sizes: list[int]
    ) -> DesignMatrix:
        """Build from materialized, distinct rows of ``fold``, features, ``n_rows`` and ``positives``.

        ``penalties`` holds each feature's L2 penalty: a weight adds ``penalty * weight**2 / 2`` to
        the loss. ``fold_sizes`` holds the row count of each fold.
        """
        features = list(penalties)
        levels = _index_levels(training, penalties)
        is_loose = col("id") >= CORE_SIZE
        non_core = levels.filter(is_loose | (col("id") < 0)).groupBy("feature")
        non_core = non_core.agg(
            count("*").alias("n"), bool_or(is_loose).alias("loose")
        ).collect()

        level_lookup = LevelLookup.of_stored(levels, features)
        term_lookup = level_lookup.converted("id", "term", struct("id", "share"))
        ids = [lit(0).cast("long"), *(col(f"{name}_term.id") for name in features)]
        penalty_shares = [lit(0.0), *(col(f"{name}_term.share") for name in features)]
        shard_key = when(least(*ids) < 0, least(*ids)).otherwise(xxhash64(*ids))
        n_shards = 1 + max(fold_sizes) // CELLS_PER_SHARD
        cells = term_lookup.attach(training, "term").select(
            col("fold").cast("int"),
            pmod(xxhash64(shard_key), n_shards).alias("shard"),
            "positives",
            (col("n_rows") - col("positives")).alias("negatives"),
            *(column.alias(f"id{j}") for j, column in enumerate(ids)),
            *(column.alias(f"share{j}") for j, column in enumerate(penalty_shares)),
            *(lit(0.0).alias(f"w{j}") for j in range(len(ids))),
        )
        n_tasks = 1 + sum(fold_sizes) // MIN_CELLS_PER_TASK
        return cls(
            materialize(cells).coalesce(n_tasks),
            levels,
            n_terms=len(ids),
            outer_terms=tuple(
                sorted(1 + features.index(row.feature) for row in non_core)
            ),
            n_outside=sum(row.n for row in non_core),
            has_loose_levels=any(row.loose for row in non_core),
            n_shards=n_shards,
            n_tasks=n_tasks,
        )

    def each(self, template: str) -> list[str]:
        """Render a SQL template once per term, substituting the term index for ``{j}``."""
        return [template.format(j=j) for j in range(self.n_terms)]

    def total(self, template: str) -> str:
        """Return SQL that sums the template over all terms."""
        return f"({' + '.join(self.each(template))})"

    def array(self, template: str) -> str:
        """Return a SQL array with the template rendered for each term."""
        return f"array({', '.join(self.each(template))})"

    def per_term(self, **templates: str) -> str:
        """Return a SQL generator of one row per term, with the level ``id`` and named expressions."""
        fields = "".join(
            f", {template} AS {name}" for name, template in templates.items()
        )
        return f"inline({self.array('struct(id{j} AS id' + fields + ')')})"

    @property
    def fixed(self) -> list[str]:
        """The cell columns that stay constant during fitting."""
        return [
            "fold",
            "shard",
            "positives",
            "negatives",
            *self.each("id{j}, share{j}"),
        ]

    def copies(self, cells: DataFrame) -> DataFrame:
        """Unpivot cell weights to ``fold``, ``id`` and ``weight`` rows, without deduplicating."""
        return cells.selectExpr("fold", self.per_term(weight="w{j}"))

    def weights(self, weight_copies: DataFrame) -> DataFrame:
        """Deduplicate weights and join their ``feature`` and ``level``, both null for the intercept."""
        joined_df = weight_copies.dropDuplicates(["fold", "id"]).join(
            self.levels, ["fold", "id"], "left"
        )
        return joined_df.select("fold", "feature", "level", "weight")


def apply_projections(cells: DataFrame, *projections: Sequence[str]) -> DataFrame:
    """Apply projections in one SQL query, which is much faster to build than chained ``selectExpr``."""
    query = "{cells}"
    for projection in projections:
        query = f"(SELECT {', '.join(projection)} FROM {query})"
    return cells.sparkSession.sql(query, cells=cells)


def fold_lookup_sql(numbers: Mapping[int, float]) -> str:
    """Return SQL that looks up a value by ``fold``. Unlike a plain literal, it avoids recompilation."""
    return (
        f"map({', '.join(f'{fold}, {float(n)}D' for fold, n in numbers.items())})[fold]"
    )


def _index_levels(training: DataFrame, penalties: Mapping[str, float]) -> DataFrame:
    """Materialize each ``fold``'s levels with their ``id`` and per-cell ``share`` of the penalty."""
    level_counts = materialize(
        unpivot_features(training, list(penalties), "fold", "n_rows")
        .groupBy("fold", "feature", "level")
        .agg(count("*").alias("n_cells"), F.sum("n_rows").alias("n_rows"))
        .withColumn("penalty", lookup_value("feature", penalties))
        .withColumn("number", CORE_SIZE + monotonically_increasing_id())
    )
    cardinalities = dict(level_counts.groupBy("feature").count().collect())
    widest_feature = max(
        penalties, key=lambda feature: cardinalities[feature] / penalties[feature]
    )
    is_eliminated = (col("feature") == widest_feature) & (
        col("n_cells") <= CELLS_PER_SHARD
    )

    rank_window = Window.partitionBy("fold").orderBy(
        expr("penalty / n_rows"), "feature", "level"
    )
    ranked_df = level_counts.filter(~is_eliminated).withColumn(
        "slot", row_number().over(rank_window)
    )
    core_df = ranked_df.filter(col("slot") < CORE_SIZE).select("number", "slot")
    level_id = when(is_eliminated, -col("number")).otherwise(coalesce("slot", "number"))
    return materialize(
        level_counts.join(broadcast(core_df), "number", "left").select(
            "fold",
            "feature",
            "level",
            level_id.alias("id"),
            expr("penalty / n_cells AS share"),
        )
    )
