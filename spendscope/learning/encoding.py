"""Index and one-hot encoding of categorical features.

A feature's distinct values are its *levels*. They are stored in a table and joined to the data,
since vendor cardinality is unbounded; MLlib's ``StringIndexer`` would hold them all in one process.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from spendscope.functions.constants import lookup_value
from spendscope.operators.joins import LookupTable
from spendscope.operators.ordering import with_position
from spendscope.workspace import materialize

_VECTOR_SCHEMA = StructType().add("vector", VectorUDT())


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``level`` rows, keeping ``id_cols``."""
    return df.unpivot(list(id_cols), list(features), "feature", "level")


@dataclass(frozen=True)
class LevelLookup:
    """A lookup table keyed by ``feature`` and ``level``, and by ``fold`` if it has that column.

    Size is measured per feature, so a large vendor lookup can use a shuffle join while the small
    agency lookup is still broadcast.
    """

    table: DataFrame
    lookups: dict[str, LookupTable]

    @classmethod
    def of_stored(cls, table: DataFrame, features: Sequence[str]) -> LevelLookup:
        """Build a lookup and measure its size per feature. ``table`` should be cheap to re-read."""
        return cls(table, LookupTable.per_value(table, "feature", features))

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.lookups)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> LevelLookup:
        """Apply a filter or projection, which must not increase the table's size."""
        lookups = {
            feature: lookup.narrowed(transform)
            for feature, lookup in self.lookups.items()
        }
        return LevelLookup(transform(self.table), lookups)

    def converted(self, column: str, new_name: str, expr: Column) -> LevelLookup:
        """Replace ``column`` with the derived column ``expr``, named ``new_name``."""
        return self.narrowed(
            lambda table: table.withColumn(new_name, expr).drop(column)
        )

    def attach(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``<feature>_<column>`` for every feature; null where the row's level is unknown."""
        input_cols = df.columns
        fold_cols = [name for name in self.table.columns if name == "fold"]
        parts = self.lookups.values()
        combined = LookupTable(
            self.table, sum(p.n_rows for p in parts), sum(p.n_bytes for p in parts)
        )
        exprs = [
            *fold_cols,
            "concat(feature, '=', level) AS _key",
            f"`{column}` AS _value",
        ]
        for feature, part in self.lookups.items():
            # Spark reuses a broadcast, so join the combined table for every feature if it is small.
            lookup = (combined if combined.is_small else part).narrowed(
                lambda t: t.selectExpr(*exprs)
            )
            df = df.withColumn("_key", concat(lit(f"{feature}="), feature))
            if not lookup.is_small:
                # A salted join reads its input twice, so materialize to avoid recomputing the lineage.
                df = materialize(df)
            joined_df = lookup.join(df, [*fold_cols, "_key"], spread_by=input_cols)
            df = joined_df.drop("_key").withColumnRenamed(
                "_value", f"{feature}_{column}"
            )
        return df


@dataclass(frozen=True)
class LevelIndexer:
    """Assigns each level a zero-based ``index`` within its feature."""

    levels: LevelLookup

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> LevelIndexer:
        """Index each feature's distinct values in code point order."""
        return cls.of_levels(unpivot_features(df, features).distinct(), features)

    @classmethod
    def of_levels(cls, levels: DataFrame, features: Sequence[str]) -> LevelIndexer:
        """Build an indexer from distinct ``feature`` and ``level`` rows."""
        ordered_df = with_position(
            levels.select("feature", "level"), ["feature", "level"]
        )
        level_lookup = LevelLookup.of_stored(ordered_df, features)
        sorted_features = sorted(features)
        offsets = accumulate(
            (level_lookup.lookups[name].n_rows for name in sorted_features), initial=1
        )
        index = col("position") - lookup_value(
            "feature", dict(zip(sorted_features, offsets))
        )
        return cls(level_lookup.converted("position", "index", index.cast("int")))

    @classmethod
    def load(cls, table: DataFrame, features: Sequence[str]) -> LevelIndexer:
        """Restore an indexer from a saved copy of ``levels.table``."""
        return cls(LevelLookup.of_stored(table, features))

    @property
    def sizes(self) -> dict[str, int]:
        """The number of levels of each feature."""
        return {
            feature: lookup.n_rows for feature, lookup in self.levels.lookups.items()
        }

    @property
    def n_indicators(self) -> int:
        return sum(self.sizes.values())

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_index``. Unseen values all map to the index after a feature's last level."""
        unseen_indices = {
            f"{feature}_index": size for feature, size in self.sizes.items()
        }
        return self.levels.attach(df, "index").fillna(unseen_indices)

    def indicators(self) -> Column:
        """Return a sparse one-hot vector column for the output of `encode`.

        No reference level is dropped, and an unseen value is encoded as all zeros.
        """
        indices, values = [], []
        offsets = accumulate(self.sizes.values(), initial=0)
        for (feature, size), offset in zip(self.sizes.items(), offsets):
            index = col(f"{feature}_index")
            indices.append(when(index < size, offset + index))
            values.append(when(index < size, 1.0))
        # Spark SQL has no vector constructor, but it can parse a serialized vector from JSON.
        vector_struct = struct(
            lit(0).alias("type"),
            lit(self.n_indicators).alias("size"),
            array_compact(array(*indices)).alias("indices"),
            array_compact(array(*values)).alias("values"),
        )
        return from_json(
            to_json(struct(vector_struct.alias("vector"))), _VECTOR_SCHEMA
        )["vector"]
