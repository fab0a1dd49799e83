"""Exact solver for support vector classifiers that converges in about a dozen Newton steps.

Implements the primal-dual Newton method of Chan, Golub and Mulet (1999). A row's hinge loss is
(z + |z|) / 2, where z is 1 minus its signed margin. |z| is smoothed at zero, and the smoothing
decays with every step. For each cell and label, a dual variable estimates the final sign of z. It
stays strictly between -1 and 1, which keeps the curvature positive.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, lit

from spendscope.learning.design import DesignMatrix, fold_lookup_sql, apply_projections
from spendscope.learning.newton import ConvergenceError, with_newton_step
from spendscope.learning.shards import ShardPasses

MAX_PASSES = 200
SMOOTHING_DECAY = 0.2
LEAST_SMOOTHING = 1e-4
NEGLIGIBLE_STEP = 0.01
STEP_TOLERANCE = 0.1

_STEP_FRACTIONS = (1.0, 0.5, 0.2, 0.05, 0.01, 0.001, 0.0)
_SIGNS = {"positives": "1D", "negatives": "(-1D)"}


def least_hinge_loss(design: DesignMatrix, folds: Collection[int]) -> DataFrame:
    """Return the weights minimizing each model's total hinge loss, in `DesignMatrix.copies` format.

    The models share only the passes over the data, so a fold's labels cannot leak into its model.
    """
    solver = _CellSolver(design) if design.has_loose_levels else ShardPasses(design)
    state_df = solver.at_rest()
    step_sizes, weight_dfs = dict.fromkeys(folds, 0.0), []
    for iteration in range(MAX_PASSES):
        smoothing = max(SMOOTHING_DECAY**iteration, LEAST_SMOOTHING)
        state_df = solver.next_step(state_df, step_sizes, smoothing)
        trials = solver.along_step(state_df, _STEP_FRACTIONS).collect()
        step_sizes = {
            trial.fold: _choose_step_size(trial.objectives) for trial in trials
        }
        converged = [
            t.fold
            for t in trials
            if t.largest < NEGLIGIBLE_STEP or not step_sizes[t.fold]
        ]
        if converged and smoothing == LEAST_SMOOTHING:
            is_converged = array_contains(lit(converged), col("fold"))
            weight_dfs.append(solver.weights(state_df.filter(is_converged), step_sizes))
            state_df = state_df.filter(~is_converged)
            step_sizes = {
                fold: size for fold, size in step_sizes.items() if fold not in converged
            }
        if not step_sizes:
            return reduce(DataFrame.union, weight_dfs)
    raise ConvergenceError(f"the models {sorted(step_sizes)} did not converge")


@dataclass(frozen=True)
class _CellSolver:
    """Variant of `ShardPasses` with one row per cell, so loose-level aggregates can be joined."""

    design: DesignMatrix

    def at_rest(self) -> DataFrame:
        duals = _expand_per_label("0D AS dual_{n}, 0D AS sign_{n}, 0D AS bend_{n}")
        return apply_projections(
            self.design.cells, ["*", *duals, *self.design.each("0D AS step{j}")]
        )

    def next_step(
        self, cells: DataFrame, step_sizes: Mapping[int, float], smoothing: float
    ) -> DataFrame:
        updated_df = _apply_step(self.design, cells, step_sizes, smoothing)
        return with_newton_step(self.design, updated_df, step_sizes, STEP_TOLERANCE)

    def along_step(self, cells: DataFrame, step_sizes: Sequence[float]) -> DataFrame:
        return _evaluate_step_sizes(self.design, cells, step_sizes)

    def weights(self, cells: DataFrame, step_sizes: Mapping[int, float]) -> DataFrame:
        return self.design.copies(
            _apply_step(self.design, cells, step_sizes, LEAST_SMOOTHING)
        )


def _expand_per_label(template: str) -> list[str]:
    """Render a SQL template once per label, with ``{n}`` as its count column and ``{y}`` its sign."""
    return [template.format(n=n, y=y) for n, y in _SIGNS.items()]


def _half_sum_sql(template: str) -> str:
    """Build SQL for half the sum of a per-label template over a cell's rows."""
    return f"({' + '.join(_expand_per_label('{n} * (' + template + ')'))}) * 0.5D"


def _apply_step(
    design: DesignMatrix,
    cells: DataFrame,
    step_sizes: Mapping[int, float],
    smoothing: float,
) -> DataFrame:
    """Apply each model's scaled step and recompute the loss derivatives at the new weights.

    ``sign`` is the smoothed sign of z, and ``bend`` approximates its derivative with respect to z.
    """
    linearized_sign = "sign_{n} - {y} * bend_{n} * fraction * shift"
    dual = (
        "least(greatest("
        + linearized_sign
        + ", 0.1D * dual_{n} - 0.9D), 0.1D * dual_{n} + 0.9D)"
    )
    return apply_projections(
        cells,
        [
            "*",
            f"{fold_lookup_sql(step_sizes)} AS fraction",
            f"{design.total('step{j}')} AS shift",
        ],
        [
            *design.fixed,
            *design.each("w{j} + fraction * step{j} AS w{j}"),
            *_expand_per_label(dual + " AS dual_{n}"),
            f"{fold_lookup_sql(dict.fromkeys(step_sizes, smoothing))} AS smoothing",
        ],
        ["*", *_expand_per_label("1D - {y} * " + design.total("w{j}") + " AS z_{n}")],
        [
            "*",
            *_expand_per_label(
                "sqrt(z_{n} * z_{n} + smoothing * smoothing) AS size_{n}"
            ),
        ],
        [
            f"* EXCEPT ({', '.join(_expand_per_label('z_{n}, size_{n}'))})",
            *_expand_per_label("z_{n} / size_{n} AS sign_{n}"),
            *_expand_per_label(
                "(1D - dual_{n} * z_{n} / size_{n}) / size_{n} AS bend_{n}"
            ),
        ],
        [
            "*",
            f"{_half_sum_sql('-{y} * (1D + sign_{n})')} AS slope",
            f"{_half_sum_sql('bend_{n}')} AS curvature",
        ],
    )


def _evaluate_step_sizes(
    design: DesignMatrix, cells: DataFrame, step_sizes: Sequence[float]
) -> DataFrame:
    """Return each model's ``objectives`` at ``step_sizes`` and its ``largest`` absolute step."""

    def objective_sql(step_size: float) -> str:
        z = f"(1D - {{y}} * (margin + {step_size}D * shift))"
        loss = _half_sum_sql(f"{z} + sqrt({z} * {z} + smoothing * smoothing)")
        return f"sum({loss} + {step_size}D * (outward + {step_size / 2}D * squared))"

    metric_exprs = [
        f"{design.total('w{j}')} AS margin",
        f"{design.total('step{j}')} AS shift",
        f"{design.total('share{j} * w{j} * step{j}')} AS outward",
        f"{design.total('share{j} * step{j} * step{j}')} AS squared",
        f"greatest({', '.join(design.each('abs(step{j})'))}) AS largest",
    ]
    return (
        apply_projections(cells, ["fold", "smoothing", *_SIGNS, *metric_exprs])
        .groupBy("fold")
        .agg(
            expr(f"array({', '.join(map(objective_sql, step_sizes))}) AS objectives"),
            F.max("largest").alias("largest"),
        )
    )


def _choose_step_size(objectives: list[float]) -> float:
    """Return 1.0 unless the full step increases the objective, otherwise the best step size."""
    if objectives[0] <= objectives[-1]:
        return 1.0
    return _STEP_FRACTIONS[objectives.index(min(objectives))]
