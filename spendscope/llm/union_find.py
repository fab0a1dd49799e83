"""Join-based union-find over an edge table. Every step is materialized in the shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from spendscope.llm.tables import SideTable


def union_find(edges: DataFrame, known: SideTable | None = None) -> SideTable:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has the columns ``a`` and ``b``. Each iteration hooks every tree's root under the
    smallest neighbouring root and then compresses paths. A tree that is not merged in one
    iteration is merged in the next, so the iteration count is logarithmic in component size. Pass
    the result of an earlier call as ``known`` to extend it incrementally.
    """
    if known is None:
        roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    else:
        roots = known.table
        edges = replace_with_roots(
            replace_with_roots(SideTable.of(edges).table, "a", known), "b", known
        )
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        cross_edges = SideTable.of(
            oriented_edges.filter(col("a") != col("b")).distinct()
        )
        if not cross_edges.n_rows:
            return SideTable.of(roots)
        merges = _compress_paths(
            cross_edges.table.groupBy("a").agg(F.min("b")).toDF("node", "root")
        )
        roots = replace_with_roots(roots, "root", merges).unionByName(merges.table)
        edges = replace_with_roots(
            replace_with_roots(cross_edges.table, "a", merges), "b", merges
        )


def replace_with_roots(df: DataFrame, column: str, roots: SideTable) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = roots.narrowed(lambda table: table.toDF(column, "_root")).join(
        df, [column]
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _compress_paths(parents: DataFrame) -> SideTable:
    """Point every node at its root by pointer jumping, which halves each path per iteration."""
    while True:
        forest = SideTable.of(parents)
        parents = replace_with_roots(
            forest.table.withColumn("parent", col("root")), "root", forest
        )
        if parents.filter(col("root") != col("parent")).isEmpty():
            return forest
        parents = parents.drop("parent")
