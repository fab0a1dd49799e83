import hashlib
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, sqrt, when

from spendscope.llm import queries, queries_sql
from spendscope.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_candidate_duplicates,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    lower_ascii,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(report_df, queries_sql.EXACT_DUPLICATES_SQL, sample_dir)


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aAbéÉ ", k=rng.randrange(6))) or None for _ in range(1500)
    ]
    normalized = list(map(lower_ascii, texts))
    expected = []
    for doc_id, text in enumerate(normalized):
        group_ids = [n for n, other in enumerate(normalized) if other == text]
        expected.append(
            (
                doc_id,
                group_ids[-1],
                len(group_ids),
                doc_id == group_ids[-1],
                sha256(text),
            )
        )
    assert (
        collect_sorted_rows(find_exact_duplicates(documents(spark, texts))) == expected
    )


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark, either_join):
    long_text = generate_text(1, 200_000)
    texts = [
        "Café",
        "cAFé",
        "CAFÉ",
        None,
        "",
        " ",
        long_text + "a",
        long_text + "b",
        long_text.upper() + "A",
    ]
    report_df = find_exact_duplicates(with_conflicting_columns(documents(spark, texts)))
    assert collect_sorted_rows(
        report_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 8, 2, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
    ]
    assert (
        report_df.filter("doc_id = 0").first()[-1]
        == hashlib.sha256("café".encode()).hexdigest()
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark, either_join):
    ids, texts = zip(
        (1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (2, None)
    )
    docs = with_conflicting_columns(documents(spark, texts, ids))
    report_df = find_exact_duplicates(docs)
    assert collect_sorted_rows(report_df.filter("kept"), "doc_id", "group_size") == [
        (None, 2),
        (1, 1),
        (1, 3),
        (2, 1),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
        (2, None),
    ]
    assert_columns_preserved(deduped_df, docs)


def test_candidate_filter_has_no_false_negatives_and_few_false_positives(spark):
    """Cover every group size near counter overflow, plus a hot key with a third of the rows."""
    row_id = col("id")
    value = when(row_id < 10_000, -1).when(
        row_id < 12_000, floor(sqrt(row_id - 10_000))
    )
    hashes_df = spark.range(30_000).select(value.otherwise(row_id).alias("value"))
    flagged_df = flag_candidate_duplicates(hashes_df, "value", n_blocks=15_000)
    groups_df = flagged_df.groupBy("value").agg(
        count("*").alias("n"), F.min("may_repeat").alias("hit")
    )
    hit_rates = dict(
        groups_df.groupBy(col("n") > 1).agg(avg(col("hit").cast("int"))).collect()
    )
    assert hit_rates[True] == 1
    assert hit_rates[False] < 0.05


def test_saturated_filter_does_not_change_results(spark):
    docs = documents(spark, [str(n % 40) for n in range(50)])
    assert collect_sorted_rows(
        find_exact_duplicates(docs, 1000)
    ) == collect_sorted_rows(find_exact_duplicates(docs))


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
