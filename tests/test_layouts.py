"""Test that partition pruning, prefix pushdown, Bloom filters and bucketing reduce work without changing results."""

import random

import pytest
from pyspark.sql.functions import bool_and, col

from spendscope.functions.patterns import literal_prefixes, matches_regex
from spendscope.operators.awards import AWARD_ID_COLUMN, filter_by_award_ids
from spendscope.operators.joins import LookupTable
from spendscope.plans import (
    files,
    portfolios,
    portfolios_sql,
    preparation,
    schedules,
    schedules_sql,
)
from spendscope.sources.buckets import write_column_tables
from tests.support import (
    assert_matches_sql,
    columns,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

PREFIXES = {
    "^GS..[FKQT]": ["GS"],
    r"\AGS\.0\d": ["GS.0"],
    "^GS|^47[|(]": ["GS", "47"],
    "^G(S|(A|B))F": ["G"],
    "^GS?F": ["G"],
    "^GS{0,2}": ["G"],
    "^GS+F": ["GS"],
    r"^G\|\\*": ["G|"],
    "^é😀*": ["é"],
    "GS": [],
    "^G*": [],
    "^GS|F": [],
    "^GS|": [],
    r"^GS\\|F": [],
    "^G[(]|F[)]": [],
    "^G[](]|F[])]": [],
    "(?i)^GS": [],
    "(?m)^GS": [],
    "^GS(?x)#(\n|F#)": [],
    r"^GS\Q\E?": [],
    "": [],
}


def test_prefixes_are_extracted_only_when_required_by_every_match():
    assert {pattern: literal_prefixes(pattern) for pattern in PREFIXES} == PREFIXES


def test_matches_regex_is_equivalent_to_rlike(spark):
    rng = random.Random(0)
    atoms = [*"GGSSF.", r"\.", r"\|", "[G|]", "(G|S)", "(?:F|^S)"]

    def generate_alternative():
        quantifiers = rng.choices(["", "?", "*", "+", "{0,1}"], [6, 1, 1, 1, 1], k=3)
        anchor = rng.choice(["^", "^", r"\A", ""])
        return anchor + "".join(
            rng.choice(atoms) + quantifier for quantifier in quantifiers
        )

    random_patterns = [
        "|".join(generate_alternative() for _ in range(1 + n % 2)) for n in range(150)
    ]
    values = ["".join(rng.choices("GGSSFg.|\n", k=n % 6)) for n in range(3000)]
    text = col("text")
    equality_checks = (
        bool_and(matches_regex(text, p).eqNullSafe(text.rlike(p)))
        for p in [*PREFIXES, *random_patterns]
    )
    assert all(columns(spark, text=[None, *values]).agg(*equality_checks).first())
    assert sum(map(bool, map(literal_prefixes, random_patterns))) > 20


def test_prefix_filter_is_pushed_down_to_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(schedules.capture_dependent_awards(spark, sample_dir))
    assert "StringStartsWith(idv_ref_idv_piid,GS)" in plan.partition("PushedFilters")[2]


def test_period_filter_prunes_partitions(spark, sample_dir, tmp_path):
    preparation.partition_archive(spark, sample_dir, str(tmp_path))
    # These deliberately corrupt files fail any scan that does not prune their partitions.
    for year in (2013, 2018):
        partition_dir = tmp_path / "contract_actions.parquet" / f"fiscal_year={year}"
        (partition_dir / "part-spoilt.parquet").write_text("not Parquet")
    for query, reference_sql in {
        portfolios.managed_portfolio: portfolios_sql.MANAGED_PORTFOLIO,
        portfolios.contract_totals: portfolios_sql.CONTRACT_TOTALS,
        schedules.transactions_for_awards: schedules_sql.TRANSACTIONS_FOR_AWARDS,
    }.items():
        assert_matches_sql(query(spark, str(tmp_path)), reference_sql, sample_dir)


def test_bloom_filter_reduces_shuffle_when_awards_exceed_broadcast_threshold(spark):
    transactions_df = spark.range(100_000).selectExpr(
        "id AS txn_id", f"string(id div 2) AS {AWARD_ID_COLUMN}"
    )
    awards_df = transactions_df.filter("txn_id % 20 = 0")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        award_lookup = LookupTable.of(awards_df.select(AWARD_ID_COLUMN))
        candidates_df, excluded_df = award_lookup.sift(
            transactions_df, [AWARD_ID_COLUMN]
        )
        matched_df = filter_by_award_ids(transactions_df, awards_df)
        assert (
            not award_lookup.is_small
            and "hashpartitioning" not in get_physical_plan(candidates_df)
        )
        assert (
            "_bits"
            in get_physical_plan(matched_df).partition("Exchange hashpartitioning")[2]
        )
    assert 10_000 <= candidates_df.count() == 100_000 - excluded_df.count() < 11_000
    assert collect_sorted_rows(matched_df, "txn_id") == [
        (n,) for n in range(100_000) if n % 20 < 2
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_filtered_join_matches_regular_join(spark, how):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    lookup_df = spark.range(0, 1000, 7).selectExpr("int(id) AS key", "id * 3 AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        joined_df = LookupTable.of(lookup_df).join_few(df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_bucketed_join_avoids_shuffle_without_existing_catalog_entries(spark, tmp_path):
    wide_df = spark.range(500).selectExpr(
        "id AS row", "nullif(id % 7, 0) AS a", "string(id) AS b"
    )
    paths = write_column_tables(wide_df, f"{tmp_path}/it's here", "row", n_buckets=3)
    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assembled_df = files.assemble_columns(spark, paths, key="row")
    assert collect_sorted_rows(assembled_df) == collect_sorted_rows(
        wide_df
    ) and "Exchange" not in get_physical_plan(assembled_df)
    with pytest.raises(FileExistsError):
        write_column_tables(wide_df, f"{tmp_path}/it's here", "row")
