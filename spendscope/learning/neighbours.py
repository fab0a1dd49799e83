"""Exact nearest-neighbour search over weighted integer points, without a cross join.

Points are aggregated into a multi-resolution grid. Each query starts at the root cell and descends
one level at a time, joining its candidate cells to their children. Its search radius (``reach``) is
a squared distance known to enclose k rows, and cells outside it are pruned. Each query therefore
keeps only a few nearby cells, regardless of density, until the cells are single points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, when, zeroifnull

from spendscope.functions.constants import lookup_value
from spendscope.learning.folds import label_count_aggregates
from spendscope.operators.joins import LookupTable
from spendscope.workspace import materialize

# Coordinates lie in [0, 2**COORDINATE_BITS). A cell of size s has side length 2**s.
COORDINATE_BITS = 20
CELL_SIZES = range(COORDINATE_BITS, -1, -2)
# Once no cell has more points than this, the search skips directly to individual points.
BRUTE_FORCE_MAX_POINTS = 128


def count_nearest_neighbours(
    points_df: DataFrame, queries_df: DataFrame, axes: Sequence[str], ks: Sequence[int]
) -> DataFrame:
    """Count the ``neighbours`` and ``positive_neighbours`` for each query and ``k``.

    Both inputs must be unique on ``fold`` and ``axes``, and queries only match points in the same
    fold. Each point represents ``n_rows`` rows, of which ``positives`` are labelled 1. Neighbours
    are all rows within the Euclidean distance of the kth nearest, including ties, or all rows if
    there are fewer than k. Queries whose fold has no points are dropped.
    """
    query_keys, max_k = ["fold", *axes], max(ks)
    cells_df = materialize(_build_grid_cells(points_df, axes))
    size_stats = cells_df.groupBy("size").agg(F.count("*"), F.max("n_points")).collect()
    n_dense_sizes = sum(
        max_points > BRUTE_FORCE_MAX_POINTS for *_, max_points in size_stats
    )
    sizes = sorted({*CELL_SIZES[: n_dense_sizes + 1], 0}, reverse=True)
    n_cells = sum(count for size, count, _ in size_stats if size in sizes[1:])
    grids = LookupTable.of_counted(_with_parent_cells(cells_df, sizes, axes), n_cells)

    # Queries are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    partitioned_df = queries_df.repartition(
        queries_df.sparkSession.sparkContext.defaultParallelism, *query_keys
    )
    root_cell = {f"{axis}_low": lit(0).cast("long") for axis in axes} | {
        "size": lit(sizes[0])
    }
    candidates_df = _with_initial_radius(
        partitioned_df, grids, sizes[1:], axes, max_k
    ).withColumns(root_cell)
    for _ in sizes[1:]:
        candidates_df = _expand_child_cells(candidates_df, grids, axes, max_k)

    distance_window = Window.partitionBy(*query_keys).orderBy("gap")
    n_closer = F.sum("n_rows").over(
        distance_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates_df.withColumn("closer", zeroifnull(n_closer))
        .withColumn("k", explode(lit(list(ks))))
        .filter(col("closer") < col("k"))
        .groupBy(*query_keys, "k")
        .agg(
            F.sum("n_rows").alias("neighbours"),
            F.sum("positives").alias("positive_neighbours"),
        )
    )


def _build_grid_cells(points_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return the non-empty cells of every size, each with the bounding box of its points."""
    return (
        points_df.withColumn("size", explode(lit(list(CELL_SIZES))))
        .groupBy("fold", "size", *_cell_columns(axes))
        .agg(
            *label_count_aggregates(),
            F.count("*").alias("n_points"),
            *(F.min(axis).alias(f"{axis}_low") for axis in axes),
            *(F.max(axis).alias(f"{axis}_high") for axis in axes),
        )
    )


def _with_parent_cells(
    cells_df: DataFrame, sizes: Sequence[int], axes: Sequence[str]
) -> DataFrame:
    """Return the cells of ``sizes[1:]``, each with the key of its parent at the preceding size.

    Keeping all sizes in one table lets every search step reuse one broadcast, if it is small.
    """
    parent_size = lookup_value("size", dict(zip(sizes[1:], sizes)))
    children_df = cells_df.filter(col("size").isin(sizes[1:])).withColumn(
        "outer_size", parent_size
    )
    return children_df.select("*", *_parent_cell_columns(axes, "outer_size"))


def _with_initial_radius(
    queries_df: DataFrame,
    grids: LookupTable,
    sizes: Sequence[int],
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Initialize ``reach`` from the cells containing each query, or null if none has k rows."""
    exploded_df = queries_df.select(
        "fold", *axes, explode(lit(list(sizes))).alias("size")
    )
    cell_keys = ["fold", "size", *(f"{axis}_cell" for axis in axes)]
    joined_df = _join_cells(
        exploded_df.select("*", *_cell_columns(axes)), grids, cell_keys, "left", axes
    )
    return joined_df.groupBy("fold", *axes).agg(
        F.min(_max_squared_distance(axes, k)).alias("reach")
    )


def _join_cells(
    df: DataFrame, grids: LookupTable, on: Sequence[str], how: str, axes: Sequence[str]
) -> DataFrame:
    """Join queries to cells. Large grids use a salted join for skew, which reads ``df`` twice."""
    return grids.join(
        df if grids.is_small else materialize(df), on, how, spread_by=axes
    )


def _expand_child_cells(
    candidates_df: DataFrame, grids: LookupTable, axes: Sequence[str], k: int
) -> DataFrame:
    """Replace each candidate cell with its child cells that lie within the search radius."""
    parents_df = candidates_df.select(
        "fold",
        *axes,
        "reach",
        col("size").alias("outer_size"),
        *_parent_cell_columns(axes, "size"),
    )
    parent_keys = ["fold", "outer_size", *(f"{axis}_outer" for axis in axes)]
    children_df = _join_cells(parents_df, grids, parent_keys, "inner", axes)
    within_radius = col("reach").isNull() | (col("gap") <= col("reach"))
    min_radius = F.min(_max_squared_distance(axes, k)).over(
        Window.partitionBy("fold", *axes)
    )
    return (
        children_df.withColumn("gap", _min_squared_distance(axes))
        .filter(within_radius)
        .withColumn("reach", least("reach", min_radius))
        .filter(within_radius)
    )


def _cell_columns(axes: Sequence[str]) -> list[Column]:
    return [expr(f"shiftright({axis}, size) AS {axis}_cell") for axis in axes]


def _parent_cell_columns(axes: Sequence[str], size_col: str) -> list[Column]:
    return [
        expr(f"shiftright({axis}_low, {size_col}) AS {axis}_outer") for axis in axes
    ]


def _min_squared_distance(axes: Sequence[str]) -> Column:
    """Return the minimum squared distance from the query to a cell's bounding box."""
    return _squared_norm([f"greatest({a}_low - {a}, {a} - {a}_high, 0)" for a in axes])


def _max_squared_distance(axes: Sequence[str], k: int) -> Column:
    """Return the squared distance to a cell's farthest bounding-box corner; null below k rows."""
    max_distance = _squared_norm(
        [f"greatest({a} - {a}_low, {a}_high - {a})" for a in axes]
    )
    return when(col("n_rows") >= k, max_distance)


def _squared_norm(components: Sequence[str]) -> Column:
    return expr(" + ".join(f"{component} * {component}" for component in components))
