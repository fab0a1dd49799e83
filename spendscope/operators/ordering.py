"""Global row numbers and running totals that avoid a single-partition window.

The table is range-partitioned, sorted and materialized. Each partition is then processed
independently, offset by the total of the preceding partitions. Only one total per partition is
collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from spendscope.workspace import materialize

# The lower 33 bits of monotonically_increasing_id() hold the row's index within its partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a 1-based global row number. ``order_by`` should have no ties."""
    sorted_df = _sort_into_range_partitions(df, order_by)
    position = _partition_offset(sorted_df, lit(1)) + col("_offset") + 1
    return sorted_df.select(*df.columns, position.alias("position"))


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of the integer column ``count_col``."""
    sorted_df = _sort_into_range_partitions(df, order_by)
    partition_cumsum = F.sum(count_col).over(
        Window.partitionBy("_range").orderBy("_offset")
    )
    running_total = _partition_offset(sorted_df, col(count_col)) + partition_cumsum
    return sorted_df.select(*df.columns, running_total.alias("running_total"))


def _sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    index_columns = {
        "_range": spark_partition_id(),
        "_offset": monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK),
    }
    return materialize(df.orderBy(*order_by).withColumns(index_columns))


def _partition_offset(sorted_df: DataFrame, weight: Column) -> Column:
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    preceding_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets = lit(list(accumulate(preceding_totals, initial=0))).cast("array<long>")
    return offsets[col("_range")]
