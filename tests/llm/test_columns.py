import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from spendscope.llm.columns import lower_ascii, null_to_empty, prefix_scan
from spendscope.llm.tables import BROADCAST_THRESHOLD_KEY, SideTable
from spendscope.llm.union_find import union_find
from tests.llm import corpora
from tests.support import columns, collect_sorted_rows, settings


def test_lower_ascii_lowercases_only_ascii_letters(spark):
    docs = corpora.documents(spark, corpora.EDGE_CASE_TEXTS)
    lowered = collect_sorted_rows(
        docs.select("doc_id", lower_ascii(null_to_empty("text")))
    )
    assert lowered == list(enumerate(map(corpora.lower_ascii, corpora.EDGE_CASE_TEXTS)))


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [list(range(n)) for n in (0, 1, 255, 256, 257, 1000)]
    totals_df = columns(spark, numbers=arrays).select(
        prefix_scan(col("numbers"), lambda acc, x: acc + x)
    )
    assert [row[0] for row in totals_df.collect()] == [
        list(accumulate(a, initial=0)) for a in arrays
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_to_large_table_shuffles_few_unmatched_rows(spark, monkeypatch, how):
    left_df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 50).selectExpr("int(id) id", "1 one")
    shuffled_counts = []
    original_join = SideTable.join

    def spy_join(side_table, df, *args):
        shuffled_counts.append(0 if side_table.is_small else df.count())
        return original_join(side_table, df, *args)

    monkeypatch.setattr(SideTable, "join", spy_join)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "10000"}):
        joined_df = SideTable.of(lookup_df).join_few(left_df, ["id"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(lookup_df, "id", how)
    )
    assert 1000 <= sum(shuffled_counts) < 2000


def test_union_find_merges_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((9, leaf) for leaf in range(9)),
        (50, 51),
        (51, 50),
        (7, 7),
    ]
    a, b = zip(*edges)
    roots = union_find(columns(spark, a=a, b=b))
    expected = {
        **dict.fromkeys(range(1, 10), 0),
        51: 50,
        **dict.fromkeys(range(101, 140), 100),
    }
    assert dict(collect_sorted_rows(roots.table)) == expected

    updated_roots = union_find(columns(spark, a=[51], b=[139]), known=roots)
    assert dict(collect_sorted_rows(updated_roots.table)) == expected | dict.fromkeys(
        range(100, 140), 50
    )
