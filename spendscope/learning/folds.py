"""Folds, and the form in which all classifiers take their training data.

Features are categorical, so training rows are first counted per *pattern*: a fold and a
combination of feature values. Models then work on the patterns, of which there are far fewer, and
a vendor with a third of the rows weighs more but is no more work.

A model is known by the fold that it leaves out. Cross-validation fits all of them from one table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    call_function,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from spendscope.learning.cohort import LABEL
from spendscope.operators.ordering import with_position
from spendscope.workspace import materialize

# The fold of rows that are not divided into folds, and that of the model that leaves nothing out.
SINGLE_FOLD = 1
NO_HOLDOUT_FOLD = 0

_MAX_RANDOM_SPLIT_ROWS = 64


def assign_folds(
    rows: DataFrame, n_folds: int = 10, order: Sequence[str] = ("date_signed", "txn_id")
) -> DataFrame:
    """Add ``position`` in ``order`` and a ``fold`` from 1 up, without shuffling or stratifying.

    The span from the first position to the last is cut into intervals of equal width, each closed
    on the right. Pass only the columns that are needed afterwards, since the rows are stored.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    rows = materialize(rows)
    span = max(rows.count() - 1, 1)
    fold = expr(f"greatest(1, ((position - 1) * {n_folds} + {span - 1}) div {span})")
    return with_position(rows, order).withColumn("fold", fold.cast("int"))


def with_default_fold(rows: DataFrame) -> DataFrame:
    """Send rows without a ``fold`` to the model that left nothing out."""
    return (
        rows
        if "fold" in rows.columns
        else rows.withColumn("fold", lit(NO_HOLDOUT_FOLD))
    )


class LabelCounts(NamedTuple):
    """How many rows there are, and how many of them are labelled 1."""

    n_rows: int
    positives: int

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.positives < self.n_rows

    @property
    def rate(self) -> float:
        return self.positives / max(self.n_rows, 1)


def label_count_aggregates() -> list[Column]:
    """Aggregates that add up ``n_rows`` and ``positives``."""
    return [F.sum("n_rows").alias("n_rows"), F.sum("positives").alias("positives")]


@dataclass(frozen=True)
class PatternCounts:
    """A stored ``table`` of ``fold``, the ``features``, ``n_rows`` and ``positives``."""

    table: DataFrame
    features: tuple[str, ...]
    n_patterns: int
    folds: dict[int, LabelCounts]

    @classmethod
    def count(cls, examples: DataFrame, features: Sequence[str]) -> PatternCounts:
        """Count labelled rows, by their ``fold`` if they have one."""
        fold = (
            col("fold")
            if "fold" in examples.columns
            else lit(SINGLE_FOLD).alias("fold")
        )
        table = materialize(
            examples.groupBy(fold, *features).agg(
                F.count("*").alias("n_rows"), F.sum(LABEL).alias("positives")
            )
        )
        totals = (
            table.groupBy("fold")
            .agg(*label_count_aggregates(), F.count("*").alias("size"))
            .collect()
        )
        folds = {
            row.fold: LabelCounts(row.n_rows, row.positives) for row in sorted(totals)
        }
        return cls(table, tuple(features), sum(row.size for row in totals), folds)

    def tally_without(self, fold: int) -> LabelCounts:
        """The training rows of the model that leaves ``fold`` out."""
        others = [tally for other, tally in self.folds.items() if other != fold]
        return LabelCounts(
            sum(t.n_rows for t in others), sum(t.positives for t in others)
        )

    def training_sets(self, folds: Iterable[int]) -> DataFrame:
        """The patterns once for each model that trains on them; ``fold`` now names that model."""
        models = array_remove(lit(list(folds)).cast("array<int>"), col("fold"))
        return self.table.withColumn("fold", explode(models))


def split_training_counts(
    training: DataFrame, features: Sequence[str], n_parts: int
) -> DataFrame:
    """Each fold's counted rows, dealt at random: a row per combination of features and ``part``.

    ``n_rows`` and ``positives`` count the part, ``other_rows`` and ``other_positives`` the rest.
    The first few rows of each label draw their part by a hash, and any more are shared out evenly.
    """

    def draws(count: Column, label: int) -> Column:
        """Lambdas are interpreted and slow, so each row draws once and not once per part."""

        def part(row: Column) -> Column:
            return when(row > 0, pmod(xxhash64("seed", lit(label), row), n_parts))

        return transform(
            sequence(lit(0), least(count, lit(_MAX_RANDOM_SPLIT_ROWS))), part
        )

    def share(count: Column, drawn: str) -> Column:
        few = size(drawn) - 1
        evenly = call_function("div", count - few + col("part"), lit(n_parts))
        return (
            size(drawn) - size(array_remove(drawn, col("part").cast("long"))) + evenly
        )

    ones = col("positives")
    zeros = col("n_rows") - col("positives")
    return (
        training.groupBy("fold", *features)
        .agg(*label_count_aggregates())
        .withColumn("seed", xxhash64(*features))
        .withColumns({"drawn_ones": draws(ones, 1), "drawn_zeros": draws(zeros, 0)})
        .withColumn("part", explode(lit(list(range(n_parts)))))
        .withColumns(
            {"ones": share(ones, "drawn_ones"), "zeros": share(zeros, "drawn_zeros")}
        )
        .selectExpr(
            "fold",
            "part",
            *features,
            "n_rows - ones - zeros AS other_rows",
            "positives - ones AS other_positives",
            "ones + zeros AS n_rows",
            "ones AS positives",
        )
    )
