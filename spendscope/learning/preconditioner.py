"""Preconditioner that approximates a Newton step in one pass over a `DesignMatrix`'s cells.

By default, a level is updated by its summed gradient divided by its summed curvature, as in
backfitting. This converges slowly for correlated levels, so eliminated levels and core levels are
handled separately. No cell has two eliminated levels, so each shard can eliminate its own exactly
(a Schur complement). Spark sums the reduced systems over the fixed-size core, and one task per
model solves the result. If every level is eliminated or in the core, as with vendors and a few code
lists, the result is the exact Newton step.
"""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from spendscope.learning import design as layout
from spendscope.operators.joins import LookupTable
from spendscope.workspace import (
    materialize,
    register_pickle_by_value,
    drop_plan_statistics,
)

register_pickle_by_value(__name__)

_LEVELS_AT_ONCE = 4096


def apply_preconditioner(
    design: layout.DesignMatrix, cells: DataFrame, kept: list[str], name: str
) -> DataFrame:
    """Materialize the ``kept`` columns plus an approximate step per term, prefixed with ``name``.

    ``cells`` must be cheap to re-read and include ``curvature`` and each term's ``gradient{j}``.
    """
    in_core = f"BETWEEN 0 AND {layout.CORE_SIZE - 1}"
    core_step_sql = f"if(id{{j}} {in_core}, core[int(id{{j}})], 0D)"
    joined_df = cells.join(_compute_core_steps(design, cells), "fold")
    step_exprs = design.each(core_step_sql)
    if design.outer_terms:
        derivatives = design.per_term(
            pull="gradient{j} + if(id{j} < 0, curvature * shift, 0D)",
            bend="curvature + share{j}",
        )
        levels_df = layout.apply_projections(
            joined_df, ["*", f"{design.total(core_step_sql)} AS shift"], [derivatives]
        )
        steps_df = (
            levels_df.filter(f"id NOT {in_core}")
            .groupBy("id")
            .agg(F.expr("-sum(pull) / sum(bend)"))
        )
        step_lookup = LookupTable.of_counted(
            drop_plan_statistics(steps_df), design.n_outside
        )
        for j in design.outer_terms:
            term_lookup = replace(
                step_lookup, table=step_lookup.table.toDF(f"id{j}", f"outer{j}")
            )
            joined_df = term_lookup.join(
                joined_df, [f"id{j}"], "left", design.each("id{j}"), cells
            )
            step_exprs[j] = f"coalesce(outer{j}, {step_exprs[j]})"
    aliased_steps = (f"{expr} AS {name}{j}" for j, expr in enumerate(step_exprs))
    return materialize(
        layout.apply_projections(joined_df, [*kept, *aliased_steps])
    ).coalesce(design.n_tasks)


def _compute_core_steps(design: layout.DesignMatrix, cells: DataFrame) -> DataFrame:
    core_size = layout.CORE_SIZE

    def reduce_shard(key: tuple, shard: pa.Table) -> pa.Table:
        terms, gradient, penalty_share = (
            shard[name].combine_chunks().flatten().to_numpy().reshape(len(shard), -1).T
            for name in ("id", "gradient", "share")
        )
        ids, indices = build_local_index(terms)
        level_sums = (
            scatter_add(indices, values, len(ids))
            for values in (gradient, penalty_share)
        )
        system = build_reduced_system(
            ids, indices, shard["curvature"].to_numpy(), *level_sums, core_size
        )
        return pa.table(
            [pa.repeat(key[0], len(system[0])), *system], ["fold", "entry", "value"]
        )

    array_exprs = (
        f"{design.array(name + '{j}')} AS {name}"
        for name in ("id", "gradient", "share")
    )
    return solve_core_systems(
        cells.selectExpr("fold", "shard", "curvature", *array_exprs)
        .groupBy("fold", "shard")
        .applyInArrow(reduce_shard, "fold int, entry long, value double")
    )


def solve_core_systems(systems_df: DataFrame) -> DataFrame:
    """Return one materialized, broadcast-hinted row per ``fold`` with its ``core`` step array.

    ``systems_df`` holds the ``entry`` and ``value`` pairs from `build_reduced_system` for every
    shard of each fold.
    """

    def solve_fold(key: tuple, entries: pa.Table) -> pa.Table:
        return pa.table(
            {"fold": pa.repeat(key[0], 1), "core": [_solve_system(entries)]}
        )

    core_steps_df = (
        systems_df.groupBy("fold", "entry")
        .agg(F.sum("value").alias("value"))
        .groupBy("fold")
        .applyInArrow(solve_fold, "fold int, core array<double>")
    )
    return broadcast(materialize(drop_plan_statistics(core_steps_df)))


def build_local_index(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct IDs of a shard's term-by-cell array, and the inverse indices."""
    ids = np.sort(pa.array(terms.ravel()).unique().to_numpy())
    return ids, np.searchsorted(ids, terms)


def build_reduced_system(
    ids: np.ndarray,
    places: np.ndarray,
    curvature: np.ndarray,
    gradient: np.ndarray,
    penalty: np.ndarray,
    core_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the core Hessian with a shard's levels eliminated, and its gradient as column 0.

    ``curvature`` is per cell, while ``gradient`` and ``penalty`` are per ID. Returns the packed
    indices and values of the nonzero entries in the lower triangle.
    """
    n_eliminated, core_end = np.searchsorted(ids, [0, core_size])
    core = slice(n_eliminated, core_end)
    n = 1 + core_end - n_eliminated
    # Non-core levels accumulate in row and column 0, which the gradient then replaces.
    slots = np.pad(np.arange(1, n), (n_eliminated, len(ids) - core_end))[places]
    diagonal = scatter_add(places, curvature, len(ids))
    system = np.zeros((n, n))
    for row_slots, col_slots in combinations(slots, 2):
        system += np.bincount(row_slots * n + col_slots, curvature, n * n).reshape(n, n)
    # Diagonal jitter keeps the system nonsingular when counts are much larger than the penalty.
    system = (
        system
        + system.T
        + np.diag(np.r_[0, (1 + 1e-12) * diagonal[core] + penalty[core]])
    )
    system[1:, 0] = gradient[core]

    level = places.min(axis=0)
    for start in range(0, n_eliminated, _LEVELS_AT_ONCE):
        batch = slice(start, min(start + _LEVELS_AT_ONCE, n_eliminated))
        batch_cells = np.flatnonzero((start <= level) & (level < batch.stop))
        flat_indices = (level[batch_cells] - start) * n + slots.take(
            batch_cells, axis=1
        )
        cross_block = scatter_add(
            flat_indices, curvature[batch_cells], (batch.stop - start) * n
        ).reshape(-1, n)
        cross_block[:, 0] = gradient[batch]
        nonzero_cols = np.flatnonzero(cross_block.any(axis=0))
        cross_block = (
            cross_block.take(nonzero_cols, axis=1)
            / np.sqrt(diagonal[batch] + penalty[batch])[:, None]
        )
        system[np.ix_(nonzero_cols, nonzero_cols)] -= cross_block.T @ cross_block

    rows, columns = np.nonzero(np.tril(system))
    global_index = np.r_[0, ids[core] + 1]
    return (
        global_index[rows] * (global_index[rows] + 1) // 2 + global_index[columns],
        system[rows, columns],
    )


def _solve_system(entries: pa.Table) -> np.ndarray:
    """Solve an aggregated system for its step, given the entries of its lower triangle."""
    values = np.bincount(entries["entry"], entries["value"])
    lower = np.zeros((math.isqrt(2 * len(values)),) * 2)
    lower[np.tril_indices(len(lower))] = values
    return np.linalg.solve((lower + np.tril(lower, -1).T)[1:, 1:], -lower[1:, 0])


def scatter_add(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum per-term or per-cell ``values`` into ``size`` bins at the indices in ``places``."""
    return np.bincount(
        places.ravel(), np.broadcast_to(values, places.shape).ravel(), size
    )
