"""Join-based graph algorithms. Each iteration is materialized, so a lost executor redoes one."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spendscope.operators.joins import LookupTable
from spendscope.workspace import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``.

    ``edges`` has the columns ``a`` and ``b``. Uses randomized contraction: each iteration merges
    every node into the lowest-hashing of itself and its neighbours. This shrinks any graph by a
    constant factor on average, so the iteration count is logarithmic in graph size (Bögeholz,
    Brand and Todor, 2020).
    """
    components = nodes.withColumn("component", col("node"))
    for seed in count():
        edges = materialize(_symmetrize_edges(edges))
        if edges.isEmpty():
            return components
        min_hash_key = least(_node_hash_key("a", seed), _node_hash_key("b", seed))
        merges = LookupTable.of(
            edges.groupBy("a").agg(F.min(min_hash_key)["node"].alias("merged"))
        )
        components = _apply_merges(components, "component", merges)
        edges = _apply_merges(_apply_merges(edges, "a", merges), "b", merges)


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Return the nearest ``root`` and its distance, ``depth``, for each ``node`` that reaches one.

    Each edge points from a non-root ``node`` to an ``ancestor``, and ``is_root`` indicates whether
    that ancestor is a root. Ties are broken by root name. Duplicate edges, dangling edges and
    cycles are allowed.

    Each iteration propagates the nearest known root from ancestors to their descendants, and uses
    pointer jumping to skip ancestors with only one onward path. A chain therefore resolves in a
    logarithmic number of iterations, and the table never holds more than two rows per edge.
    """
    initial_columns = {"hops": lit(1).cast("long"), "is_new": lit(True)}
    paths = materialize(_keep_shortest_paths(edges.withColumns(initial_columns)))
    max_hops = paths.count()
    while True:
        search_state = materialize(_summarize_search_state(paths))
        progress = search_state.agg(bool_or("improved"), F.sum("ways_up")).first()
        if not all(progress):
            return search_state.filter(col("root").isNotNull()).select(
                "node", "depth", "root"
            )
        extended_paths = _climb(paths, LookupTable.of_stored(search_state)).filter(
            col("hops") <= max_hops
        )
        paths = materialize(_keep_shortest_paths(extended_paths))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        inline(array(struct("a", "b"), reversed_edge))
    ).distinct()


def _node_hash_key(node: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("node"))


def _apply_merges(df: DataFrame, column: str, merges: LookupTable) -> DataFrame:
    joined = merges.narrowed(lambda table: table.toDF(column, "merged")).join(
        df, [column]
    )
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path per node and ancestor, preferring the existing path on ties."""
    rank = F.min(2 * col("hops") + col("is_new").cast("long"))
    return (
        paths.filter(col("node") != col("ancestor"))
        .groupBy("node", "ancestor", "is_root")
        .agg(shiftright(rank, 1).alias("hops"), (rank % 2 == 1).alias("is_new"))
    )


def _summarize_search_state(paths: DataFrame) -> DataFrame:
    """Return each node's nearest known root, and its open paths if they could tie or beat it."""
    is_root = col("is_root")
    summary = paths.groupBy("node").agg(
        F.min(when(is_root, struct("hops", "ancestor", "is_new"))).alias("best"),
        F.min(when(~is_root, struct("hops", "ancestor"))).alias("onward"),
        count_if(~is_root).alias("ways_up"),
    )
    is_settled = col("best.hops") <= col("onward.hops")
    return summary.select(
        "node",
        col("best.hops").alias("depth"),
        col("best.ancestor").alias("root"),
        col("best.is_new").alias("improved"),
        when(is_settled, 0).otherwise(col("ways_up")).alias("ways_up"),
        col("onward.hops").alias("onward_hops"),
        col("onward.ancestor").alias("onward"),
    )


def _climb(paths: DataFrame, outlooks: LookupTable) -> DataFrame:
    """Extend open paths using their ancestor's search state, keeping each node's best root."""
    hops = col("hops")
    n_open_paths = col("ways_up")
    extensions = array(
        _path_struct("root", hops + col("depth"), is_root=True),
        when(
            n_open_paths == 1,
            _path_struct("onward", hops + col("onward_hops"), is_root=False),
        ),
        when(n_open_paths > 1, _path_struct("ancestor", hops, is_root=False)),
    )
    extended_paths = (
        outlooks.narrowed(lambda table: table.withColumnRenamed("node", "ancestor"))
        .join(paths.filter(~col("is_root")), ["ancestor"], "inner", spread_by=["node"])
        .select("node", inline(extensions), lit(True).alias("is_new"))
    )
    best_path = array(_path_struct("root", col("depth"), is_root=True))
    existing_paths = outlooks.table.select(
        "node", inline(best_path), lit(False).alias("is_new")
    )
    return extended_paths.unionByName(existing_paths).filter(
        col("ancestor").isNotNull()
    )


def _path_struct(ancestor: str, hops: Column, is_root: bool) -> Column:
    return struct(
        col(ancestor).alias("ancestor"),
        lit(is_root).alias("is_root"),
        hops.alias("hops"),
    )
