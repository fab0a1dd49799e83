import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from spendscope.llm import line_components, line_dedup, queries
from spendscope.llm.line_dedup import NEARLY_EQUAL, drop_duplicate_lines
from spendscope.llm.tables import SideTable
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import columns, collect_sorted_rows, settings


@cache
def shingles(line):
    return {line[n : n + 8] for n in range(max(len(line) - 7, 1))}


def jaccard(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def are_alike(a, b):
    return jaccard(a, b) >= 0.8


def test_keeps_one_line_per_connected_component(spark):
    words = generate_text(1, 90).split()
    chain = [" ".join(words[n : n + 60]) for n in range(0, 30, 2)]
    lines = [*chain, *chain[:3], *(generate_text(n, 12) for n in range(2, 30))]
    lines += ["ok", "ok", "OK", "", " ", ""]
    random.Random(0).shuffle(lines)
    lines_per_doc = [lines[n : n + 4] for n in range(0, len(lines), 4)]
    components = corpora.find_connected_components(lines, are_alike)
    seen = set()
    expected = []
    for doc_id, doc_lines in enumerate(lines_per_doc):
        kept_lines = []
        for line in doc_lines:
            kept_lines += [line] * (line not in seen or not line.strip())
            seen |= components[line]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
            )
        )
    assert not are_alike(chain[0], chain[-1]) and chain[-1] in components[chain[0]]
    assert (
        collect_sorted_rows(
            drop_duplicate_lines(documents(spark, list(map("\n".join, lines_per_doc))))
        )
        == expected
    )


def test_handles_edge_case_rows(spark, shuffled_joins):
    long_line = generate_text(1, 30_000)
    emoji = "".join(map(chr, range(0x1F600, 0x1F640)))
    rows = [
        (None, "a\nb"),
        (1, None),
        (2, ""),
        (3, "a\na"),
        (3, "a\na"),
        (4, f"{long_line}\n{emoji}"),
    ]
    ids, texts = zip(*rows, (5, f"{emoji}!\n{long_line} end"))
    assert collect_sorted_rows(
        drop_duplicate_lines(with_conflicting_columns(documents(spark, texts, ids)))
    ) == [
        (None, "b", 2, 1),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "a", 2, 1),
        (3, "a", 2, 1),
        (4, f"{long_line}\n{emoji}", 2, 0),
        (5, "", 2, 2),
    ]


def test_lsh_banding_finds_pairs_at_similarity_threshold(spark):
    pairs = [
        (line[:187], line[20:207])
        for line in (generate_text(seed, 60) for seed in range(500))
    ]
    assert all(0.8 <= jaccard(*pair) < 0.81 for pair in pairs)
    lines_df = columns(
        spark, n=range(1000), line=[line for pair in pairs for line in pair]
    )
    buckets = dict(NEARLY_EQUAL.with_buckets(lines_df).collect())
    n_collisions = sum(
        not set(buckets[n]).isdisjoint(buckets[n + 1]) for n in range(0, 1000, 2)
    )
    assert n_collisions / 500 > NEARLY_EQUAL.recall(0.8) - 0.025 > 0.96


def test_recall_holds_across_lengths_and_dissimilar_lines_do_not_collide(spark):
    lengths = [16, 25, 43, 187, 907]
    base_lines = [
        (n, generate_text(1000 * n + seed, n)) for n in lengths for seed in range(600)
    ]
    pairs = [(line[:n], line[(n - 7) // 9 :][:n]) for n, line in base_lines]
    lines_df = columns(
        spark, n=range(6000), line=[line for pair in pairs for line in pair]
    )
    buckets = [
        set(line_buckets)
        for _, line_buckets in collect_sorted_rows(NEARLY_EQUAL.with_buckets(lines_df))
    ]
    collisions = np.reshape(
        [bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])], (5, 600)
    )
    assert np.mean([jaccard(*pair) for pair in pairs]) == pytest.approx(0.8, abs=1e-3)
    assert (collisions.mean(axis=1) > [0.95, 0.95, 0.97, 0.97, 0.97]).all()
    assert len(set().union(*buckets[::2])) == sum(map(len, buckets[::2]))


def find_roots_in_single_bucket(spark, lines):
    line_table = SideTable.of(columns(spark, line_id=range(len(lines)), line=lines))
    members_df = line_table.table.selectExpr(
        "0 AS bucket", f"{len(lines)} AS count", "line_id"
    )
    roots = dict(
        collect_sorted_rows(
            line_components.find_line_components(
                members_df, line_table, NEARLY_EQUAL
            ).table
        )
    )
    components = corpora.find_connected_components(
        range(len(lines)), lambda a, b: are_alike(lines[a], lines[b])
    )
    assert roots == {
        n: min(component) for n, component in components.items() if n > min(component)
    }
    return roots


@pytest.mark.parametrize("few_outsiders, share", [(0, 3), (0, 100), (1000, 100)])
def test_transitive_near_duplicates_match_all_pairs_comparison(
    spark, monkeypatch, few_outsiders, share
):
    monkeypatch.setattr(line_components, "FEW_OUTSIDERS", few_outsiders)
    monkeypatch.setattr(line_components, "_LINES_PER_SHARE", share)
    rng = random.Random(3)
    variants = [generate_text(0, 40).split()]
    for seed in range(1, 300):
        words = list(rng.choice(variants))
        pos = rng.randrange(30)
        words[pos : pos + rng.randrange(9)] = generate_text(
            seed, rng.randrange(7)
        ).split()
        variants.append(words)
    roots = find_roots_in_single_bucket(
        spark, list(dict.fromkeys(map(" ".join, reversed(variants))))
    )
    assert len(set(roots.values())) > 20


def test_large_bucket_is_resolved_without_verifying_all_pairs(spark, monkeypatch):
    """Lines sharing a template are dissimilar, but some have a near-duplicate that is not the pivot."""
    lines = [
        f"{generate_text(0, 30)} {generate_text(seed, 12)}" for seed in range(1, 300)
    ]
    lines += [line + " x" for line in lines[100:120]]
    pair_counts = []
    original_verify = line_components._verified

    def spy_verify(pairs, similarity):
        pair_counts.append(pairs.count())
        return original_verify(pairs, similarity)

    monkeypatch.setattr(line_components, "_verified", spy_verify)
    assert len(find_roots_in_single_bucket(spark, lines)) == 20
    assert sum(pair_counts) < 40


def test_lines_missing_same_pivot_words_do_not_become_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    base_words = generate_text(0, 60).split()
    lines = []
    for seed in range(1, 401):
        words = list(base_words)
        for pos, word in zip(rng.sample(range(60), 5), generate_text(seed, 5).split()):
            words[pos] = word
        lines.append(" ".join(words))
    candidate_counts = []
    original_share_out = line_components.share_out

    def spy_share_out(index_df, probe_df, on, *args):
        components_df = index_df.selectExpr(*on, "root AS other").distinct()
        candidate_counts.append(
            probe_df.join(components_df, on).filter("root != other").count()
        )
        return original_share_out(index_df, probe_df, on, *args)

    monkeypatch.setattr(line_components, "share_out", spy_share_out)
    find_roots_in_single_bucket(spark, [*lines, " ".join(base_words)])
    assert 0 < sum(candidate_counts) < len(lines)


def test_commonly_missing_shingles_are_not_exploded_per_line(spark, monkeypatch):
    rng = random.Random(7)
    base_words = generate_text(0, 60).split()
    lines = []
    for seed in range(1, 201):
        replacements = dict(
            zip(rng.sample(range(60), 6), generate_text(seed, 6).split())
        )
        lines.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(base_words))
        )
    row_counts = Counter()
    original_join = SideTable.join
    original_write = line_components.write_aside

    def spy_join(side_table, df, on, *args, **kwargs):
        joined_df = original_join(side_table, df, on, *args, **kwargs)
        row_counts["looked up"] += joined_df.count() if "shingle" in on else 0
        return joined_df

    def spy_write(df, purpose):
        materialized_df = original_write(df, purpose)
        row_counts["stored"] += (
            materialized_df.count() if "shingle" in materialized_df.columns else 0
        )
        return materialized_df

    monkeypatch.setattr(SideTable, "join", spy_join)
    monkeypatch.setattr(line_components, "write_aside", spy_write)
    find_roots_in_single_bucket(spark, [*lines, lines[0] + " x", " ".join(base_words)])
    n_missing = sum(
        len(shingles(" ".join(base_words)) - shingles(line)) for line in lines
    )
    assert 0 < row_counts["looked up"] < n_missing / 3
    assert 0 < row_counts["stored"] < n_missing * 3 / 4


def test_comparison_returns_shingle_counts_and_symmetric_difference(spark):
    texts = [
        "a",
        "b",
        "a" * 8,
        "a" * 99,
        "ab" * 40,
        generate_text(1, 30),
        generate_text(1, 35),
        generate_text(1, 30) * 3,
    ]
    texts += [generate_text(2, 30)[:n] for n in (22, 23, 24)]
    pairs = [(a, b) for a in texts for b in texts]
    lines_df = columns(
        spark, n=range(2 * len(pairs)), line=[line for pair in pairs for line in pair]
    )
    compared_df = NEARLY_EQUAL.compared(
        lines_df.selectExpr("n div 2 pair", "n % 2 = 0 is_first", "line")
    )
    assert collect_sorted_rows(
        compared_df.selectExpr(*compared_df.columns[:-1], "size(difference)")
    ) == [
        (n, len(shingles(a)), len(shingles(b)), len(shingles(a) ^ shingles(b)))
        for n, (a, b) in enumerate(pairs)
    ]


@pytest.mark.parametrize("lines_per_probe", [1, 7, 1000])
def test_counts_all_bucket_collisions_regardless_of_probe_rate(
    spark, monkeypatch, either_join, lines_per_probe
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PROBE", lines_per_probe)
    monkeypatch.setattr(line_dedup, "_ENTRIES_PER_SHARD", 50)
    ids, rng = range(-100, 100), random.Random(1)
    bands = {"a": [-(n % 3) for n in ids], "b": [rng.randrange(1, 300) for _ in ids]}
    counts = Counter(bands["a"] + bands["b"])
    members_df = line_dedup._find_bucket_collisions(
        columns(spark, line_id=ids, **bands), list(bands)
    )
    assert Counter(
        collect_sorted_rows(members_df.select("bucket", "count", "line_id"))
    ) == Counter(
        (bucket, counts[bucket], n)
        for band in bands.values()
        for n, bucket in zip(ids, band)
        if counts[bucket] > 1
    )


def test_bucket_codegen_stays_within_jit_method_size_limit(spark):
    lines_df = spark.range(3).selectExpr(
        "id AS line_id", "id + 1 AS n", "string(id) AS line"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = NEARLY_EQUAL.with_buckets(lines_df)._jdf.queryExecution().executedPlan()
        generated_code = (
            spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
        )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= 8000
    )


def test_deduplicated_sample_has_no_duplicate_lines(spark, sample_dir, sample_docs):
    def get_non_blank_lines(texts):
        return [
            line for text in texts for line in (text or "").split("\n") if line.strip()
        ]

    result = queries.line_dedup(spark, sample_dir).collect()
    before = set(get_non_blank_lines(d["text"] for d in sample_docs))
    after = get_non_blank_lines(r.text for r in result)
    assert len(result) == len(sample_docs)
    assert len(after) == len(set(after)) < len(before)
    for dropped_line in before.difference(after):
        candidates = (
            line
            for line in before
            if line != dropped_line and shingles(line) & shingles(dropped_line)
        )
        assert any(are_alike(dropped_line, line) for line in candidates)


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()
