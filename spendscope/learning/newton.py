"""Newton steps by preconditioned conjugate gradients, batched over a `DesignMatrix`'s models.

The Hessian is never formed. A Hessian-vector product is a sum within each cell followed by a sum
per level, so there is no limit on the number of features or their cardinality. Weights, steps and
directions stay in the DataFrame; only a few scalars per model and pass are collected to the driver.
"""

from collections.abc import Collection
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spendscope.learning.design import DesignMatrix, fold_lookup_sql, apply_projections
from spendscope.learning.preconditioner import apply_preconditioner

MAX_ITERATIONS = 2000
LEAST_SQUARES_TOLERANCE = 1e-6

_SLOW_CONVERGENCE_ITERATIONS = 10


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within its iteration limit."""


def with_newton_step(
    design: DesignMatrix, cells: DataFrame, folds: Collection[int], tolerance: float
) -> DataFrame:
    """Add ``step{j}`` to cells, given the loss's ``slope`` and ``curvature`` w.r.t. the margin.

    Each model's Newton system is solved to a relative residual of at most ``tolerance``. A small
    residual is less reliable when convergence is slow, so the tolerance tightens up to tenfold as
    iterations increase. Converged models are frozen, so their steps do not depend on the others.
    """
    input_cols = cells.columns
    if not design.has_loose_levels:
        gradients = design.each("slope + share{j} * w{j} AS gradient{j}")
        return apply_preconditioner(
            design, apply_projections(cells, ["*", *gradients]), input_cols, "step"
        )

    updated_slope = f"slope + curvature * {design.total('step{j}')} AS pull"
    gradients = design.each("pull + share{j} * (w{j} + step{j}) AS gradient{j}")
    cells = apply_projections(
        cells, ["*", *design.each("0D AS step{j}, 0D AS last{j}")]
    )
    initial_sq_residuals = {}
    active_folds = set(folds)
    for iteration in range(1, MAX_ITERATIONS + 1):
        cells = apply_projections(
            cells, ["*", updated_slope], ["* EXCEPT (pull)", *gradients]
        )
        cells = apply_preconditioner(design, cells, cells.columns, "guess")
        guess_coefs = dict.fromkeys(folds, 0.0)
        last_coefs = dict.fromkeys(folds, 0.0)
        for products in _compute_inner_products(design, cells):
            if (fold := products.fold) in active_folds:
                guess_coefs[fold], last_coefs[fold], sq_residual = (
                    _conjugate_gradient_step(products)
                )
                rtol = tolerance / min(iteration, _SLOW_CONVERGENCE_ITERATIONS)
                if sq_residual <= rtol**2 * initial_sq_residuals.setdefault(
                    fold, products.squares[0]
                ):
                    active_folds.remove(fold)
        cells = apply_projections(
            cells,
            [
                "*",
                f"{fold_lookup_sql(guess_coefs)} AS of_guess",
                f"{fold_lookup_sql(last_coefs)} AS of_last",
            ],
            [
                *input_cols,
                *design.each(
                    "step{j}, of_guess * guess{j} + of_last * last{j} AS last{j}"
                ),
            ],
            [*input_cols, *design.each("step{j} + last{j} AS step{j}, last{j}")],
        )
        if not active_folds:
            return cells
    raise ConvergenceError(
        f"no Newton step was found for the models {sorted(active_folds)}"
    )


def least_squares(design: DesignMatrix, folds: Collection[int]) -> DataFrame:
    """Return the weights minimizing half the squared error, a quadratic solved in one Newton step."""
    initial_df = design.cells.selectExpr(
        "*", "double(-positives) AS slope", "double(positives + negatives) AS curvature"
    )
    solved_df = with_newton_step(design, initial_df, folds, LEAST_SQUARES_TOLERANCE)
    return design.copies(
        apply_projections(solved_df, [*design.fixed, *design.each("step{j} AS w{j}")])
    )


def _compute_inner_products(design: DesignMatrix, cells: DataFrame) -> list[Row]:
    """Collect each model's inner products for a conjugate gradient iteration.

    The directions are the preconditioned direction (``guess``) and the previous update (``last``).
    Both results are flattened matrices with a column for the gradient and one for each direction's
    Hessian-vector product. ``along`` has one row per direction, and ``squares`` is the Gram matrix
    of those three vectors, weighted by the inverse of the Hessian diagonal.
    """
    directions = ["guess", "last"]
    vectors = ["gradient", "guess_pull", "last_pull"]
    term_values = design.per_term(
        guess="guess{j}",
        last="last{j}",
        gradient="gradient{j}",
        guess_pull="curvature * guess_shift + share{j} * guess{j}",
        last_pull="curvature * last_shift + share{j} * last{j}",
        diagonal="curvature + share{j}",
    )
    margin_shifts = (
        f"{design.total(name + '{j}')} AS {name}_shift" for name in directions
    )
    direction_products = (f"sum({a} * {b})" for a, b in product(directions, vectors))
    gram_entries = (f"sum({a} * {b} / diagonal)" for a, b in product(vectors, vectors))
    return (
        apply_projections(cells, ["*", *margin_shifts], ["fold", term_values])
        .groupBy("fold", "id", *directions)
        .agg(*(F.sum(name).alias(name) for name in [*vectors, "diagonal"]))
        .groupBy("fold")
        .agg(
            expr(f"array({', '.join(direction_products)}) AS along"),
            expr(f"array({', '.join(gram_entries)}) AS squares"),
        )
        .collect()
    )


def _conjugate_gradient_step(products: Row) -> tuple[float, float, float]:
    """Return the coefficients of ``guess`` and ``last``, and the resulting squared residual norm."""
    guess_slope, guess_curvature, cross_term, last_slope, _, last_curvature = (
        products.along
    )
    beta = -cross_term / last_curvature if last_curvature > 0 else 0.0
    curvature = guess_curvature + beta * cross_term
    alpha = -(guess_slope + beta * last_slope) / curvature if curvature > 0 else 0.0
    coefs = np.array([1, alpha, alpha * beta])
    return (
        alpha,
        alpha * beta,
        coefs @ np.reshape(products.squares, (3, 3)) @ coefs if alpha else 0.0,
    )
