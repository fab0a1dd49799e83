"""Select and analyze awards by identifier pattern rather than by contract name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from spendscope.functions.money import spend
from spendscope.functions.patterns import matches_regex
from spendscope.functions.signatures import SIGNATURE_COLUMNS
from spendscope.operators.graphs import find_nearest_roots
from spendscope.operators.joins import LookupTable
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period, signed_in
from spendscope.workspace import materialize

# Regex for the identifier prefix of a schedule award.
SCHEDULE_PATTERN = "^GS..[FKQT]"

AWARD_ID_COLUMN = "reference_piid"
PARENT_ID_COLUMN = "idv_ref_idv_piid"
CAPTURED_COLUMNS = (
    "date_signed",
    AWARD_ID_COLUMN,
    PARENT_ID_COLUMN,
    "managing_agency",
    "contracting_agency_name",
    *SIGNATURE_COLUMNS,
    "dollars_obligated",
)


def filter_by_award_pattern(
    transactions: DataFrame,
    pattern: str,
    period: Period,
    id_column: str = AWARD_ID_COLUMN,
) -> DataFrame:
    """Return transactions in ``period`` whose award or parent ``id_column`` matches ``pattern``."""
    return period.of(transactions).filter(matches_regex(col(id_column), pattern))


def filter_by_award_ids(transactions: DataFrame, awards: DataFrame) -> DataFrame:
    """Semi-join the transactions to ``awards`` on the award identifier.

    Few non-matching transactions are shuffled, even when ``awards`` is too large to broadcast.
    """
    award_ids = LookupTable.of(awards.select(AWARD_ID_COLUMN).distinct())
    matched = award_ids.join_few(
        transactions, [AWARD_ID_COLUMN], "left_semi", spread_by=["txn_id"]
    )
    return matched.select(*transactions.columns)


def market_by_award_pattern(
    transactions: DataFrame,
    pattern: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Report on the cleaned transactions that match ``pattern``, treating them as one contract.

    Returns one row per match ``basis``: own identifier, parent identifier, or either.
    """
    matches_own = col("own")
    matches_parent = col("parent")
    match_conditions = {
        "own": matches_own,
        "parent": matches_parent,
        "either": matches_own | matches_parent,
    }
    aggregations = [spend(where=test.contains()).alias("test_spend")]
    basis_stats = []
    for basis, is_match in match_conditions.items():
        training_match_column = f"{basis}_serves"
        obligations_column = f"{basis}_won"
        aggregations.append(
            bool_or(training.contains() & is_match).alias(training_match_column)
        )
        aggregations.append(
            spend(where=test.contains() & is_match).alias(obligations_column)
        )
        basis_stats.append(
            struct(
                lit(basis).alias("basis"),
                count_if(col(training_match_column) & col("keyed")).alias("n_keys"),
                spend(obligations_column).alias("actual_obligations"),
                spend("test_spend", col(training_match_column) & col("keyed")).alias(
                    "addressable_market"
                ),
            )
        )
    return (
        signed_in(transactions, training, test)
        .withColumns(
            {
                "own": col(AWARD_ID_COLUMN).rlike(pattern),
                "parent": col(PARENT_ID_COLUMN).rlike(pattern),
            }
        )
        .groupBy("addkey")
        .agg(*aggregations)
        .withColumn("keyed", col("addkey").isNotNull())
        .agg(array(*basis_stats).alias("rows"))
        .select(inline("rows"))
    )


def award_closure(transactions: DataFrame, pattern: str) -> DataFrame:
    """Return every identifier that matches ``pattern``, along with all of its descendants.

    ``depth`` is the minimum number of parent edges to a matching identifier, ``root_piid`` is the
    lexicographically first match at that depth, and ``obligations`` is the identifier's own spend.

    Transactions are scanned once and aggregated by award and parent. Most awards are leaves, so
    the iterative search runs only over parents, and the remaining awards are resolved with a
    single join to them.
    """
    piid = col("piid")
    edges = materialize(
        transactions.groupBy(AWARD_ID_COLUMN, PARENT_ID_COLUMN).agg(
            spend().alias("dollars_obligated")
        )
    )
    parents = _resolve_parent_roots(edges, pattern)
    via_parent = parents.narrowed(
        lambda table: table.withColumnRenamed("node", PARENT_ID_COLUMN)
    ).join(
        edges.filter(col(AWARD_ID_COLUMN).isNotNull()),
        [PARENT_ID_COLUMN],
        spread_by=[AWARD_ID_COLUMN],
    )
    candidates = via_parent.select(
        col(AWARD_ID_COLUMN).alias("piid"),
        (col("depth") + 1).alias("depth"),
        "root",
        "dollars_obligated",
    ).unionByName(
        parents.table.withColumnRenamed("node", "piid"), allowMissingColumns=True
    )

    nearest_root = F.min(when(col("root").isNotNull(), struct("depth", "root")))
    self_as_root = struct(lit(0).cast("long").alias("depth"), piid.alias("root"))
    return (
        candidates.groupBy(piid)
        .agg(nearest_root.alias("nearest"), spend().alias("obligations"))
        .withColumn(
            "nearest", when(piid.rlike(pattern), self_as_root).otherwise(col("nearest"))
        )
        .filter(col("nearest").isNotNull())
        .select(
            piid,
            col("nearest.depth").cast("int").alias("depth"),
            col("nearest.root").alias("root_piid"),
            "obligations",
        )
    )


def _resolve_parent_roots(edges: DataFrame, pattern: str) -> LookupTable:
    """Return ``node``, ``depth`` and ``root`` for each parent that is a root or can reach one."""
    node = col("node")
    parent = col(PARENT_ID_COLUMN)
    parents = LookupTable.of(edges.select(parent.alias("node")).distinct())
    parent_edges = (
        edges.filter(parent.isNotNull())
        .select(AWARD_ID_COLUMN, PARENT_ID_COLUMN)
        .toDF("node", "ancestor")
    )
    internal_edges = (
        parents.narrowed(lambda table: table.filter(~node.rlike(pattern)))
        .join(parent_edges, ["node"], "left_semi", spread_by=["ancestor"])
        .withColumn("is_root", col("ancestor").rlike(pattern))
    )
    roots = parents.table.filter(node.rlike(pattern)).withColumns(
        {"depth": lit(0), "root": node}
    )
    return LookupTable.of(find_nearest_roots(internal_edges).unionByName(roots))
