"""Helpers for materializing intermediate results and joining them back to the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from spendscope.operators.joins import LookupTable
from spendscope.workspace import new_workspace_path, get_shuffle_partitions

BROADCAST_THRESHOLD_KEY = "spark.spendscope.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_TASK = 4 * 2**20
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_UNCOMPRESSED_OPTIONS = {"parquet.enable.dictionary": False, "compression": "none"}


class SideTable(LookupTable):
    """A lookup table that is broadcast up to `BROADCAST_THRESHOLD_KEY` bytes and salted otherwise.

    The threshold is separate from Spark's own because broadcasting here avoids shuffling the texts.
    """

    @classmethod
    def of(cls, table: DataFrame) -> SideTable:
        """Materialize ``table``, measure its size, and coalesce its partitions accordingly."""
        materialized = super().of(table)
        return replace(
            materialized,
            table=materialized.table.coalesce(
                1 + materialized.n_bytes // _BYTES_PER_TASK
            ),
        )

    @property
    def _limit(self) -> int:
        conf = self.table.sparkSession.conf
        return int(conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)))


def write_aside(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared workspace. Suited to large or wide tables."""
    return _write_and_reload(rows, new_workspace_path(rows.sparkSession, purpose))


def materialize_hashes(rows: DataFrame, purpose: str) -> DataFrame:
    """Like `write_aside`, but skip dictionary encoding and compression, which don't help hashes."""
    return _write_and_reload(
        rows, new_workspace_path(rows.sparkSession, purpose), **_UNCOMPRESSED_OPTIONS
    )


def materialize_large_rows(
    rows: DataFrame, purpose: str, path: str | None = None
) -> DataFrame:
    """Write multi-megabyte rows in small row groups, to a new ``path`` or the shared workspace.

    By default, Parquet buffers 100 rows before checking their size, and readers load just as many.
    """
    return _write_and_reload(
        rows,
        path or new_workspace_path(rows.sparkSession, purpose),
        **_SMALL_ROW_GROUP_OPTIONS,
    )


def run_checkpointed_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply the named steps in order, checkpointing after each, and return the final result.

    Each checkpoint is written to a new directory and deleted once the next one is complete, so at
    most two intermediate copies exist regardless of the number of steps. The input is not deleted.
    """
    spark, previous_path = rows.sparkSession, None
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for name, step in steps:
        checkpoint_dir = new_workspace_path(spark, name)
        rows = _write_and_reload(step(rows), checkpoint_dir)
        if previous_path is not None:
            previous_path.getFileSystem(hadoop_conf).delete(previous_path, True)
        previous_path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    return rows


def _write_and_reload(rows: DataFrame, path: str, **options: object) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def top_n_per_group(
    rows: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with a ``rank``, salted so no task sorts a whole group."""

    def keep_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= n)

    salt = pmod(xxhash64(*rows.columns), get_shuffle_partitions(rows.sparkSession))
    ranked = keep_top_n(keep_top_n(rows, group_col, salt), group_col)
    return ranked.withColumn("rank", col("rank").cast("long"))


def deduplicate_by_group(
    docs: DataFrame, members: DataFrame, largest_id: bool
) -> DataFrame:
    """Keep one row of ``docs`` per duplicate group, plus all rows that belong to no group.

    ``members`` holds the ``doc_id``, ``text_hash`` (`xxhash64` of the text) and ``group`` of every
    grouped row. The row with the largest or smallest id is kept, depending on ``largest_id``; a
    null id is kept only if all ids in the group are null. Ties keep a single row. Partial
    aggregation means each task shuffles only one row per group.
    """
    join_keys = [xxhash64("doc_id").alias("id_hash"), "text_hash"]
    groups = SideTable.of(members.select(*join_keys, "group").distinct())
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    joined = groups.join_few(
        keyed_docs.select(
            *join_keys, "doc_id", "row", spark_partition_id().alias("task")
        ),
        ["id_hash", "text_hash"],
        spread_by=["task"],
    )
    sort_key = col("doc_id") if largest_id else bitwise_not("doc_id")
    deduplicated = (
        joined.filter(col("group").isNotNull())
        .groupBy("group")
        .agg(max_by("row", struct(sort_key, "text_hash")).alias("row"))
    )
    ungrouped = joined.filter(col("group").isNull())
    return ungrouped.select("row").union(deduplicated.select("row")).select("row.*")
