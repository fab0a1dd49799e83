"""Tests for scalability properties (skew, broadcasts, pushdown), run on small tables."""

import uuid
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from spendscope.learning.encoding import LevelIndexer
from spendscope.operators.changes import get_latest_changes
from spendscope.operators.joins import LookupTable, join_column_tables
from spendscope.operators.ledger import build_ledger
from spendscope.operators.ordering import with_position, with_running_total
from spendscope.operators.portfolio import Portfolio, is_managed_by
from spendscope.operators.prepare import clean
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD
from spendscope.plans import preparation, vaccines
from spendscope.plans.inputs import read_change_feed, read_cleaned_archive
from spendscope.workspace import get_shared_folder
from tests.support import (
    columns,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    make_transaction,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the join keys are 0 and a third are null."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    return spark.range(9000).withColumn("key", key)


@pytest.fixture
def keyed(spark):
    return spark.range(0, 400, 2).selectExpr(
        "CAST(id AS INT) AS key", "id * 7 AS value"
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, keyed, how):
    salted_df = LookupTable.of(keyed).join(skewed, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(keyed, "key", how)
    )


@pytest.mark.usefixtures("without_broadcasts", "many_partitions")
def test_hot_and_null_keys_are_spread_across_partitions(skewed, keyed):
    joined_df = LookupTable.of(keyed).join(skewed, ["key"])
    partition_fractions = [
        n / 9000 for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_fractions) == 8 and max(partition_fractions) < 0.16


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark, skewed, keyed):
    assert "BroadcastHashJoin" in get_physical_plan(
        LookupTable.of(keyed).join(skewed, ["key"])
    )
    large_df = spark.range(100).selectExpr(
        "id AS key", "repeat(string(id), 1000000) AS text"
    )
    assert "Broadcast" not in get_physical_plan(
        LookupTable.of_stored(large_df).join(skewed, ["key"])
    )


def test_lookup_respects_session_broadcast_threshold(spark, keyed):
    lookup = LookupTable.of_stored(keyed)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not lookup.is_small
    assert lookup.is_small


@pytest.mark.usefixtures("many_partitions")
def test_positions_and_running_totals_continue_across_partitions(spark):
    df = spark.range(1000).withColumn("value", col("id") * 337 % 1000)
    numbered_df = with_position(df, ["value"])
    assert numbered_df.rdd.getNumPartitions() == 8
    assert collect_sorted_rows(numbered_df, "value", "position") == [
        (v, v + 1) for v in range(1000)
    ]
    totals_df = with_running_total(df, ["value"], "value")
    assert collect_sorted_rows(totals_df, "value", "running_total") == list(
        enumerate(accumulate(range(1000)))
    )
    assert with_position(df.filter("id < 0"), ["value"]).isEmpty()


def test_join_column_tables_left_joins_to_first_table_and_ignores_duplicate_tables(
    spark,
):
    names_df = columns(spark, row=[2, 1], name=["", "a"])
    amounts_df = columns(spark, row=[1, 3], amount=[10, 30])
    assert collect_sorted_rows(
        join_column_tables([names_df, amounts_df, amounts_df], "row")
    ) == [(1, "a", 10), (2, "", None)]


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        ledger_plan = get_physical_plan(
            build_ledger(
                read_cleaned_archive(spark, sample_dir), TRAINING_PERIOD, TEST_PERIOD
            )
        )
        cohort_plan = get_physical_plan(vaccines.scoring_set(spark, sample_dir))
        legacy_plan = get_physical_plan(
            preparation.filter_date_range(spark, sample_dir)
        )
    assert (
        "GreaterThanOrEqual(date_signed,2013-10-01)" in ledger_plan
        and "partial_sum" in ledger_plan
    )
    assert "vendor_name" not in ledger_plan and ledger_plan.count("Exchange") == 1
    assert (
        "(product_or_service_code,6505)" in cohort_plan
        and "description_of_req" not in cohort_plan
    )
    assert "GreaterThanOrEqual(signeddate,2015-10-01)" in legacy_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_encode_evaluates_input_once_across_non_broadcast_level_joins(spark):
    features = ["a", "b", "c"]
    df = columns(spark, **dict.fromkeys(features, ["x", "y"]))
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    encoded_df = LevelIndexer.fit(df, features).encode(
        df.mapInArrow(count_rows, df.schema)
    )
    assert len(encoded_df.collect()) == row_counter.value == 2


def test_change_feed_is_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(get_latest_changes(read_change_feed(spark, sample_dir)))
    assert "Partial" in plan.partition("Exchange")[2]


def test_job_count_is_independent_of_contract_count(spark):
    def count_jobs(n_contracts):
        rows = [
            make_transaction(n, contract=f"C{n}", managing_agency="GSA")
            for n in range(n_contracts)
        ]
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "portfolio")
        portfolio = Portfolio.select(
            clean(create_df(spark, rows)), is_managed_by("GSA")
        )
        assert len(portfolio.report().collect()) == n_contracts
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(300) == count_jobs(3)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_get_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
