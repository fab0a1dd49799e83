"""Solver passes of `spendscope.learning.hinge` for designs with only core and shard-local levels.

In such a design, shards share only the core levels. Each shard's cells are therefore shuffled once,
into a single row of arrays with one weight per level, and stay in the same partition for all
passes. Spark sums the per-shard linear systems and objectives, then joins each model's core step
back to its shards.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrays_zip, col, inline, lit

from spendscope.learning import design as layout
from spendscope.learning.preconditioner import (
    build_local_index,
    build_reduced_system,
    solve_core_systems,
    scatter_add,
)
from spendscope.workspace import (
    materialize,
    register_pickle_by_value,
    drop_plan_statistics,
)

register_pickle_by_value(__name__)

_CELLS_PER_TASK = 1_000_000


class _Shard(NamedTuple):
    """Solver state of one shard.

    ``ids``, ``penalty`` and ``weights`` have one entry per level. The other arrays have one entry
    per sample, i.e. per (cell, label) pair: ``places`` holds each term's level index, ``duals`` the
    dual variables, and ``counts`` the row counts, negated for label 0.
    """

    ids: np.ndarray
    penalty: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    duals: np.ndarray
    smoothing: float

    @classmethod
    def at_rest(cls, cells: pa.Table, n_terms: int) -> _Shard:
        term_ids, penalty_shares = (
            np.array([cells[f"{prefix}{j}"].to_numpy() for j in range(n_terms)])
            for prefix in ("id", "share")
        )
        ids, level_indices = build_local_index(term_ids)
        counts = np.column_stack(
            [cells["positives"].to_numpy(), -cells["negatives"].to_numpy()]
        )
        cell_idx, label_idx = np.nonzero(counts)
        level_arrays = (
            ids,
            scatter_add(level_indices, penalty_shares, len(ids)),
            np.zeros(len(ids)),
        )
        sample_arrays = (
            level_indices.take(cell_idx, axis=1),
            counts[cell_idx, label_idx],
            np.zeros(len(cell_idx)),
        )
        return cls(*level_arrays, *sample_arrays, np.inf)

    @classmethod
    def unpacked(cls, serialized: bytes) -> _Shard:
        stream = io.BytesIO(serialized)
        shard = cls(*(np.load(stream) for _ in cls._fields))
        return shard._replace(places=shard.places.astype(np.intp))

    def packed(self) -> bytes:
        stream = io.BytesIO()
        level_indices = self.places.astype(np.min_scalar_type(len(self.ids)))
        counts = self.counts.astype(
            np.min_scalar_type(-1 - int(np.abs(self.counts).max()))
        )
        for array in self._replace(places=level_indices, counts=counts):
            np.save(stream, array)
        return stream.getvalue()

    def system(self, core_size: int) -> tuple[np.ndarray, np.ndarray]:
        slope, curvature = self._derivatives(*self._corners()[1:])
        gradient = (
            scatter_add(self.places, slope, len(self.ids)) + self.penalty * self.weights
        )
        return build_reduced_system(
            self.ids, self.places, curvature, gradient, self.penalty, core_size
        )

    def along_step(
        self, core_step: np.ndarray, step_sizes: Sequence[float]
    ) -> tuple[list[float], float]:
        """Return the shard's objective at each step size, and the max norm of the full step."""
        z, sign, sign_slope = self._corners()
        step, z_decrease = self._step(core_step, sign, sign_slope)

        def objective(step_size: float) -> float:
            new_z = z - step_size * z_decrease
            loss = np.abs(self.counts) * (new_z + np.sqrt(new_z**2 + self.smoothing**2))
            penalty_delta = (
                self.penalty * step_size * step * (self.weights + step_size / 2 * step)
            )
            return loss.sum() / 2 + penalty_delta.sum()

        return list(map(objective, step_sizes)), np.abs(step).max()

    def moved(
        self, core_step: np.ndarray, step_size: float, smoothing: float
    ) -> _Shard:
        _, sign, sign_slope = self._corners()
        step, z_decrease = self._step(core_step, sign, sign_slope)
        centre = 0.1 * self.duals
        duals = np.clip(
            sign - sign_slope * step_size * z_decrease, centre - 0.9, centre + 0.9
        )
        weights = self.weights + step_size * step
        return self._replace(weights=weights, duals=duals, smoothing=smoothing)

    def _corners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sample's hinge residual z, its smoothed sign, and the sign's estimated slope."""
        z = 1 - np.sign(self.counts) * self._per_case(self.weights)
        smooth_abs = np.sqrt(z**2 + self.smoothing**2)
        return z, z / smooth_abs, (1 - self.duals * z / smooth_abs) / smooth_abs

    def _derivatives(
        self, sign: np.ndarray, sign_slope: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return -self.counts * (1 + sign) / 2, np.abs(self.counts) * sign_slope / 2

    def _step(
        self, core_step: np.ndarray, sign: np.ndarray, sign_slope: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Back-substitute ``core_step`` to get every level's step and the decrease in each z."""
        slope, curvature = self._derivatives(sign, sign_slope)
        n_local = np.searchsorted(self.ids, 0)
        level_idx = self.places.min(axis=0)
        step = np.r_[np.zeros(n_local), core_step[self.ids[n_local:]]]
        loss_gradient = np.bincount(
            level_idx, slope + curvature * self._per_case(step)
        )[:n_local]
        hessian_diag = (
            np.bincount(level_idx, curvature)[:n_local] + self.penalty[:n_local]
        )
        step[:n_local] = (
            -(loss_gradient + self.penalty[:n_local] * self.weights[:n_local])
            / hessian_diag
        )
        return step, np.sign(self.counts) * self._per_case(step)

    def _per_case(self, level_values: np.ndarray) -> np.ndarray:
        return sum(level_values[indices] for indices in self.places)


@dataclass(frozen=True)
class ShardPasses:
    """Solver passes over a table of ``fold``, ``packed`` (shard state) and ``core`` (core step)."""

    design: layout.DesignMatrix

    def at_rest(self) -> DataFrame:
        """Build the initial shard table, with all weights, steps and dual variables set to 0."""
        cells = self.design.cells
        n_terms = self.design.n_terms

        def serialize_shard(key: tuple, shard_cells: pa.Table) -> pa.Table:
            columns = [
                *(pa.repeat(k, 1) for k in key),
                [_Shard.at_rest(shard_cells, n_terms).packed()],
            ]
            return pa.table(columns, ["fold", "shard", "packed"])

        parallelism = cells.sparkSession.sparkContext.defaultParallelism
        n_waves = 1 + self.design.n_tasks * layout.MIN_CELLS_PER_TASK // (
            parallelism * _CELLS_PER_TASK
        )
        n_tasks = min(self.design.n_tasks, parallelism * n_waves)
        partition_id = (col("fold") * self.design.n_shards + col("shard")) % n_tasks
        return (
            cells.drop(*self.design.each("w{j}"))
            .groupBy("fold", "shard")
            .applyInArrow(serialize_shard, "fold int, shard long, packed binary")
            .repartitionById(n_tasks, partition_id.cast("int"))
            .withColumn("core", array_repeat(lit(0.0), layout.CORE_SIZE))
        )

    def next_step(
        self, shards: DataFrame, step_sizes: Mapping[int, float], smoothing: float
    ) -> DataFrame:
        """Apply each model's scaled step, materialize the shards, and join the next core step."""
        core_size = layout.CORE_SIZE

        def update_shard(fold: int, shard: _Shard, core_step: np.ndarray) -> dict:
            updated = shard.moved(core_step, step_sizes[fold], smoothing)
            entries, values = updated.system(core_size)
            return {"packed": [updated.packed()], "entry": [entries], "value": [values]}

        updated = _map_shards(
            shards,
            update_shard,
            "packed binary, entry array<long>, value array<double>",
        )
        materialized = materialize(drop_plan_statistics(updated))
        core_steps = solve_core_systems(
            materialized.select("fold", inline(arrays_zip("entry", "value")))
        )
        return materialized.join(core_steps, "fold")

    def along_step(self, shards: DataFrame, step_sizes: Sequence[float]) -> DataFrame:
        """Return each model's ``objectives`` at ``step_sizes`` and step max norm (``largest``)."""

        def evaluate_shard(fold: int, shard: _Shard, core_step: np.ndarray) -> dict:
            objectives, max_step = shard.along_step(core_step, step_sizes)
            return {"objectives": [objectives], "largest": [max_step]}

        objective_sums = (F.sum(col("objectives")[i]) for i in range(len(step_sizes)))
        return (
            _map_shards(
                shards, evaluate_shard, "objectives array<double>, largest double"
            )
            .groupBy("fold")
            .agg(
                F.array(*objective_sums).alias("objectives"),
                F.max("largest").alias("largest"),
            )
        )

    def weights(self, shards: DataFrame, step_sizes: Mapping[int, float]) -> DataFrame:
        """Apply each model's final scaled step and return ``fold``, ``id`` and ``weight`` rows."""

        def extract_weights(fold: int, shard: _Shard, core_step: np.ndarray) -> dict:
            return {
                "id": shard.ids,
                "weight": shard.moved(core_step, step_sizes[fold], 0.0).weights,
            }

        return _map_shards(shards, extract_weights, "id long, weight double")


def _map_shards(shards: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Apply ``func(fold, shard, core_step)`` to each shard and prepend ``fold`` to its output."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, serialized, core_step in zip(*batch.columns):
                shard = _Shard.unpacked(serialized.as_py())
                result = pa.record_batch(
                    func(fold.as_py(), shard, core_step.values.to_numpy())
                )
                yield result.add_column(0, "fold", pa.repeat(fold, len(result)))

    return shards.select("fold", "packed", "core").mapInArrow(
        map_partition, f"fold int, {schema}"
    )
