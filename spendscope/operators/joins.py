"""Skew-resistant joins for data where one key accounts for a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    ifnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from spendscope.functions.constants import lookup_value
from spendscope.workspace import get_conf_bytes, materialize, get_shuffle_partitions

# Spark's default broadcast threshold is low because it applies to size estimates. Measured tables
# use this higher limit, unless the session sets the threshold explicitly.
MAX_BROADCAST_BYTES = 64 * 2**20
# Maximum number of keys to salt. At this limit, any other key holds under 0.1% of the rows.
MAX_SALTED_KEYS = 1000
# Salted keys are hash-partitioned, so many salts per partition are needed to balance the load.
SALTS_PER_PARTITION = 64

_BYTES_PER_FIELD = 16
# Each Bloom filter block is one 64-bit word, and a key sets one bit in each third of it.
_KEYS_PER_BLOCK = 4
_BLOCK_HASH_SHIFTS = (0, 21, 42)
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per join key, plus the size statistics that decide its join strategy.

    A small table is broadcast, which avoids shuffling the other side. A large table uses a
    sort-merge join, with the most frequent keys salted across all partitions.
    """

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Materialize ``table`` and compute its size statistics."""
        return cls.of_stored(materialize(table))

    @classmethod
    def of_stored(cls, table: DataFrame) -> LookupTable:
        """Compute size statistics for a table that is already cheap to rescan."""
        return cls(table, *table.agg(*_size_aggregates(table)).first())

    @classmethod
    def of_counted(cls, table: DataFrame, n_rows: int) -> LookupTable:
        """Wrap a materialized numeric table, deriving its size from ``n_rows`` without a scan."""
        return cls(table, n_rows, n_rows * _BYTES_PER_FIELD * len(table.columns))

    @classmethod
    def per_value(
        cls, table: DataFrame, column: str, values: Iterable
    ) -> dict[object, LookupTable]:
        """Split a materialized table by a few ``values`` of ``column``, sizing all in one pass."""
        size_rows = table.groupBy(column).agg(*_size_aggregates(table)).collect()
        sizes = {value: size for value, *size in size_rows}
        return {
            value: cls(table.filter(col(column) == value), *sizes.get(value, (0, 0)))
            for value in values
        }

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= self._limit

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast or sort-merge join hint. Use for joins without key skew."""
        return broadcast(self.table) if self.is_small else self.table.hint("merge")

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Apply a filter or projection, keeping the original size statistics as upper bounds."""
        return replace(self, table=transform(self.table))

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        spread_by: Sequence[str] | None = None,
        keys_as_in: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``df.join(table, on, how)`` as an inner, left, left semi or left anti join.

        ``spread_by`` lists columns that distinguish rows with the same key (default: all columns).
        The salt is a hash of them, so partitioning is deterministic across task retries. Hot keys
        are detected in ``df``, or in ``keys_as_in``, a cheaper table with the same key distribution.
        """
        if self.is_small:
            return df.join(self.hinted, list(on), how)

        n_salts = _allocate_salts(keys_as_in or df, self._key_hash(on))
        salted = df.withColumn(
            "_salt", pmod(xxhash64(*(spread_by or df.columns)), n_salts)
        )
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")

    def join_few(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        spread_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run a `join` optimized for the case where most rows of ``df`` have no match.

        If the table is too large to broadcast, only rows that pass the Bloom filter in `sift` are
        shuffled.
        """
        if self.is_small or self._limit < 2 * _BYTES_PER_FIELD:
            return self.join(df, on, how, spread_by)
        candidates, unmatched = self.sift(df, on)
        joined = self.join(candidates, on, how, spread_by)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def sift(self, df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it.

        Broadcasts a Bloom filter of the join keys, capped at the broadcast size limit. The false
        positive rate is under 1%, but rises once the filter reaches that cap.
        """
        n_blocks = min(
            1 + self.n_rows // _KEYS_PER_BLOCK, self._limit // (2 * _BYTES_PER_FIELD)
        )
        key_hash = self._key_hash(on)
        block = pmod(key_hash, lit(n_blocks)).alias("_block")
        bit_positions = (
            shift + pmod(xxhash64(key_hash, lit(shift)), 21)
            for shift in _BLOCK_HASH_SHIFTS
        )
        one = lit(1).cast("long")
        bitmask = sum(
            call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        )
        bloom_filter = self.of(
            self.table.groupBy(block).agg(bit_or(bitmask).alias("_bits"))
        )
        probed = bloom_filter.join(df.select("*", block), ["_block"])
        may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return tuple(
            probed.filter(cond).select(*df.columns) for cond in (may_match, ~may_match)
        )

    @property
    def _limit(self) -> int:
        spark = self.table.sparkSession
        if spark.conf.get(_BROADCAST_THRESHOLD_KEY, None) is None:
            return MAX_BROADCAST_BYTES
        return get_conf_bytes(spark, _BROADCAST_THRESHOLD_KEY)

    def _key_hash(self, on: Sequence[str]) -> Column:
        return xxhash64(
            *(col(name).cast(self.table.schema[name].dataType) for name in on)
        )


def join_column_tables(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join narrow tables on their shared unique ``key`` into one wide table.

    The first table defines the row set, and a duplicate column comes from the first table that
    has it. Every table has as many rows as the result, so none is broadcast; each is shuffled at
    most once.
    """
    joined, *remaining = tables
    for table in remaining:
        new_columns = [name for name in table.columns if name not in joined.columns]
        if new_columns:
            joined = joined.join(
                table.select(key, *new_columns).hint("merge"), key, "left"
            )
    return joined


def share_out(
    divided: DataFrame,
    copied: DataFrame,
    on: Sequence[str],
    spread_by: str,
    rows_per_share: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join with a ``share`` column to add to the join keys.

    Each key's rows in ``divided`` are hashed on ``spread_by`` into buckets of about
    ``rows_per_share`` rows, and its rows in ``copied`` are replicated to every bucket. Each
    matching pair still joins exactly once, and only hot keys are replicated. ``divided`` must be
    cheap to rescan.
    """
    n_buckets = ceil(count("*") / rows_per_share).alias("_shares")
    hot_keys = LookupTable.of(
        divided.groupBy(*on).agg(n_buckets).filter(col("_shares") > 1)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return hot_keys.join(df, on).select(*df.columns, salt.alias("share"))

    if not hot_keys.n_rows:
        return divided.withColumn("share", lit(0)), copied.withColumn("share", lit(0))
    n_salts = ifnull("_shares", lit(1))
    return (
        with_salt(divided, pmod(xxhash64(spread_by), n_salts)),
        with_salt(copied, explode(sequence(lit(0), n_salts - 1))),
    )


def _allocate_salts(df: DataFrame, key: Column) -> Column:
    """Return the salt count per key: proportional to row count for hot keys, otherwise 1."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(key).count().orderBy(desc("count"))
    top_counts = dict(
        key_counts.take(min(SALTS_PER_PARTITION * n_partitions, MAX_SALTED_KEYS))
    )
    rows_per_salt = max(
        sum(top_counts.values()) / (SALTS_PER_PARTITION * n_partitions), 1
    )
    salt_counts = {
        k: math.ceil(n / rows_per_salt)
        for k, n in top_counts.items()
        if n > rows_per_salt
    }
    return (
        when(key.isin(list(salt_counts)), lookup_value(key, salt_counts))
        .otherwise(1)
        .cast("long")
    )


def _size_aggregates(table: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and the in-memory size in bytes."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(table.columns)}L"]
    for field in table.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
    return [count("*"), expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")]
