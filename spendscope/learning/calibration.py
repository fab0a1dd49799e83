"""Calibrate classifier margins into probabilities with Platt scaling (Platt, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, rint

from spendscope.learning.folds import label_count_aggregates
from spendscope.learning.newton import ConvergenceError

# Histogram bin width for absolute margins below 2; beyond that, it doubles whenever the margin does.
# Margins are never clipped, and magnitudes up to a million fit in 11,000 bins.
BIN_WIDTH = 2**-8

_MAX_NEWTON_STEPS = 100


class Sigmoid(NamedTuple):
    """Platt scaling parameters: the log-odds of label 1 are ``slope * margin + offset``."""

    slope: float
    offset: float


def fit_sigmoids(margins_df: DataFrame, folds: Iterable[int]) -> dict[int, Sigmoid]:
    """Fit one sigmoid per model from ``fold``, ``margin``, ``n_rows`` and ``positives`` columns."""
    bin_width = BIN_WIDTH * F.pow(2, floor(log2(greatest(F.abs("margin"), lit(1.0)))))
    bin_centre = (rint(col("margin") / bin_width) * bin_width).alias("margin")
    bins = (
        margins_df.groupBy("fold", bin_centre)
        .agg(*label_count_aggregates())
        .toArrow()
        .sort_by("margin")
    )
    histogram = np.column_stack(bins.columns)
    return {
        fold: fit_sigmoid(*histogram[histogram[:, 0] == fold, 1:].T) for fold in folds
    }


def fit_sigmoid(
    margins: np.ndarray, n_rows: np.ndarray, positives: np.ndarray
) -> Sigmoid:
    """Fit a sigmoid to binned label counts by maximum likelihood, using Newton's method.

    Labels are first smoothed towards 0.5, which keeps the slope finite when the margins separate
    the classes perfectly.
    """
    negatives = n_rows - positives
    smoothed_positives = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([margins, np.ones_like(margins)])

    def loss(parameters: np.ndarray) -> float:
        log_odds = design @ parameters
        return n_rows @ np.logaddexp(0, log_odds) - smoothed_positives @ log_odds

    parameters = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -design @ parameters))
        hessian = (design.T * n_rows * probability * (1 - probability)) @ design
        step = np.linalg.pinv(hessian, 1e-12) @ (
            design.T @ (n_rows * probability - smoothed_positives)
        )
        while loss(parameters - step) > loss(parameters):
            step /= 2
        parameters -= step
        if np.abs(step).max() < 1e-9:
            return Sigmoid(*parameters.tolist())
    raise ConvergenceError("the sigmoid did not converge")
