"""Contract overlap analysis: pairwise similarity, clustering and greedy maximum coverage.

Transactions must be cleaned (see `spendscope.operators.prepare.clean`).
"""

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    pmod,
    sort_array,
    xxhash64,
)

from spendscope.functions.money import spend
from spendscope.operators.graphs import connected_components
from spendscope.operators.ledger import build_ledger, is_served, with_market
from spendscope.operators.similar_sets import find_linking_pairs
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.workspace import materialize, create_local_df

# Contracts that serve the same signature are hashed into groups of about this size.
CONTRACT_GROUP_SIZE = 64
# Minimum Jaccard index of two contracts' signature sets for them to count as duplicates.
MIN_JACCARD = Fraction(1, 5)


def pairwise_overlap(
    transactions: DataFrame,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Return the shared signature count, Jaccard index and shared market per overlapping pair."""
    pairs = _find_overlapping_pairs(
        materialize(_served_signatures(transactions, training, test))
    )
    jaccard = col("shared_keys") / col("all_keys")
    return pairs.select(
        "contract_a",
        "contract_b",
        "shared_keys",
        jaccard.alias("jaccard"),
        "shared_market",
    )


def overlap_clusters(
    transactions: DataFrame,
    min_jaccard: Fraction = MIN_JACCARD,
    training: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Cluster contracts into connected components, linking pairs with Jaccard >= ``min_jaccard``.

    Each cluster is named after the contract that sorts first. An unlinked contract forms a
    singleton cluster.
    """
    contract_txns = training.of(transactions).filter(col("contract_name").isNotNull())
    signatures = materialize(
        contract_txns.selectExpr("contract_name AS name", "addkey AS item").distinct()
    )
    members = connected_components(
        signatures.select(col("name").alias("node")).distinct(),
        find_linking_pairs(signatures.dropna(), min_jaccard),
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return members.join(clusters, "component").select(
        col("node").alias("contract_name"), "cluster_name", "cluster_size"
    )


def greedy_cover(
    transactions: DataFrame,
    max_picks: int = 10,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Greedily select contracts, at each step taking the one that adds the most uncovered market.

    Stops early when no contract has a positive marginal gain. The transactions are scanned once;
    each iteration aggregates the materialized signatures and collects a single row.
    """
    served = materialize(
        _served_signatures(transactions, training, test).filter(col("market") != 0)
    )
    selected, gains = [], []
    while len(selected) < max_picks:
        covered = served.filter(col("contract_name").isin(selected)).select("addkey")
        best = (
            served.join(covered, "addkey", "left_anti")
            .groupBy("contract_name")
            .agg(spend("market").alias("gain"))
            .filter(col("gain") > 0)
            .orderBy(desc("gain"), "contract_name")
            .first()
        )
        if best is None:
            break
        selected.append(best.contract_name)
        gains.append(best.gain)
    return create_local_df(
        transactions.sparkSession,
        "pick int, contract_name string, added_market decimal(38,2), covered_market decimal(38,2)",
        pick=range(1, len(selected) + 1),
        contract_name=selected,
        added_market=gains,
        covered_market=list(accumulate(gains)),
    )


def _served_signatures(
    transactions: DataFrame, training: Period, test: Period
) -> DataFrame:
    ledger = with_market(build_ledger(transactions, training, test))
    return ledger.filter(is_served()).select("contract_name", "addkey", "market")


def _find_overlapping_pairs(served: DataFrame) -> DataFrame:
    """Return ``shared_keys``, ``all_keys`` and ``shared_market`` per overlapping contract pair.

    To avoid generating contract pairs for every signature, signatures are first aggregated by pair
    of contract groups. That shuffle also distributes the groups of a hot signature across all
    tasks. The groups are exploded only afterwards, and only into pairs that belong in the result.
    """
    n_contracts = count("*").over(Window.partitionBy("addkey"))
    n_groups = ceil(col("n_contracts") / CONTRACT_GROUP_SIZE)
    groups = (
        served.withColumn("n_contracts", n_contracts)
        .filter(col("n_contracts") > 1)
        .groupBy(
            "addkey", "market", pmod(xxhash64("contract_name"), n_groups).alias("team")
        )
        .agg(sort_array(collect_list("contract_name")).alias("names"))
    )
    group_pairs = (
        groups.join(groups.select("addkey", col("names").alias("others")), "addkey")
        .groupBy("names", "others")
        .agg(count("*").alias("n_keys"), spend("market").alias("market"))
    )
    contract_pairs = (
        group_pairs.withColumn("contract_a", explode("names"))
        .withColumn("contract_b", explode("others"))
        .filter(col("contract_a") < col("contract_b"))
        .groupBy("contract_a", "contract_b")
        .agg(
            F.sum("n_keys").alias("shared_keys"), spend("market").alias("shared_market")
        )
    )
    key_counts = served.groupBy("contract_name").count()
    return (
        contract_pairs.join(key_counts.toDF("contract_a", "keys_a"), "contract_a")
        .join(key_counts.toDF("contract_b", "keys_b"), "contract_b")
        .withColumn("all_keys", col("keys_a") + col("keys_b") - col("shared_keys"))
    )
