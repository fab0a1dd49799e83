"""Test graph searches, overlaps and sketches against brute-force Python implementations."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spendscope.operators import graphs, overlap, similar_sets, sketches
from spendscope.operators.awards import award_closure
from spendscope.operators.joins import share_out
from spendscope.operators.prepare import clean
from spendscope.plans.schedules import dependent_award_closure
from tests.support import (
    columns,
    create_df,
    sort_rows,
    inspecting_stored_plans,
    get_physical_plan,
    collect_sorted_rows,
    make_transaction,
)


def breadth_first_search(edges, roots):
    visited = {root: (0, root) for root in roots}
    frontier = dict(visited)
    while frontier:
        next_frontier = {}
        for node, parent in edges:
            if parent in frontier and node not in visited:
                candidate = (frontier[parent][0] + 1, frontier[parent][1])
                next_frontier[node] = min(candidate, next_frontier.get(node, candidate))
        visited |= next_frontier
        frontier = next_frontier
    return visited


def assert_closure(spark, edges):
    rows = [
        make_transaction(txn_id, reference_piid=node, idv_ref_idv_piid=parent)
        for txn_id, (node, parent) in enumerate(edges)
    ]
    expected = breadth_first_search(
        edges, {name for edge in edges for name in edge if name[0] == "R"}
    )
    closure_df = award_closure(create_df(spark, rows), "^R")
    assert collect_sorted_rows(closure_df, "piid", "depth", "root_piid") == sort_rows(
        (node, *depth_and_root) for node, depth_and_root in expected.items()
    )


@pytest.mark.parametrize("n_links", [330, 520])
def test_closure_finds_nearest_root_in_random_graphs(spark, n_links):
    rng = random.Random(n_links)
    nodes = [f"R{n}" for n in range(6)] + [f"n{n}" for n in range(300)]
    assert_closure(spark, [tuple(rng.choices(nodes, k=2)) for _ in range(n_links)])


def test_closure_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    calls, original_climb = [], graphs._climb
    monkeypatch.setattr(
        graphs, "_climb", lambda *dfs: calls.append(1) or original_climb(*dfs)
    )
    chain = [("n0", "R"), *((f"n{n + 1}", f"n{n}") for n in range(250))]
    rootless_cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("self", "self")]
    assert_closure(spark, chain + rootless_cycle)
    assert len(calls) <= 9


def test_closure_scans_archive_once(spark, awkward_dir):
    plans = []
    with inspecting_stored_plans(plans.append):
        plans.append(get_physical_plan(dependent_award_closure(spark, awkward_dir)))
    assert "".join(plans).count("FileScan") == 1


def create_set_members_df(spark, sets):
    set_ids, items = zip(
        *((set_id, item) for set_id, members in enumerate(sets) for item in members)
    )
    return columns(spark, name=set_ids, item=items)


@pytest.mark.parametrize("rows_per_share", [3, similar_sets.ROWS_PER_SHARE])
@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(2, 3)])
def test_similar_pairs_match_brute_force_jaccard(
    spark, monkeypatch, threshold, rows_per_share
):
    monkeypatch.setattr(similar_sets, "ROWS_PER_SHARE", rows_per_share)
    rng = random.Random(7)
    sizes = rng.choices([1, 2, 5, 12, 40], k=250)
    sets = [{int(rng.paretovariate(0.6)) for _ in range(size)} for size in sizes]
    expected = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    actual = similar_sets.find_similar_pairs(
        create_set_members_df(spark, sets), threshold
    ).collect()
    assert sort_rows(map(sorted, actual)) == expected


@pytest.mark.parametrize("n_sets", [1000, 4000])
def test_item_common_to_all_sets_adds_no_candidate_pairs(spark, n_sets):
    paired_sets = [{-1, *range(n // 2 * 3, n // 2 * 3 + 3)} for n in range(n_sets)]
    ranked_df = similar_sets.rank_items(create_set_members_df(spark, paired_sets))
    assert (
        similar_sets.generate_candidate_pairs(ranked_df, Fraction(1, 5)).count()
        == n_sets // 2
    )


def test_duplicate_sets_link_only_to_their_representative(spark):
    sets = [{1, 2, 3}] * 3000 + [{1, 2, 4}] * 2000 + [{9}]
    edges_df = similar_sets.find_linking_pairs(
        create_set_members_df(spark, sets), Fraction(1, 2)
    )
    duplicate_edges = [(n, 0) for n in range(1, 3000)] + [
        (n, 3000) for n in range(3001, 5000)
    ]
    assert collect_sorted_rows(edges_df) == [(0, 3000), *duplicate_edges]


def test_hash_collision_does_not_merge_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "_digest", lambda: F.sum("item"))
    representatives = similar_sets.find_set_representatives(
        create_set_members_df(spark, [{1, 4}, {2, 3}, {7, 8}, {7, 8}])
    )
    assert collect_sorted_rows(representatives.table) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_salting_splits_skewed_key_and_preserves_join_result(spark, without_broadcasts):
    left_df = columns(spark, key=["hot"] * 900 + ["cold"] * 5, left=range(905))
    right_df = columns(spark, key=["hot", "hot", "cold", "absent"], right=range(4))
    salted_df, replicated_df = share_out(
        left_df, right_df, ["key"], "left", rows_per_share=100
    )
    assert max(n for *_, n in salted_df.groupBy("key", "share").count().collect()) < 150
    assert replicated_df.count() == 2 * 9 + 2
    joined_df = salted_df.join(replicated_df, ["key", "share"]).drop("share")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


def test_connected_components_handles_chains_and_stars(spark):
    edges = (
        [(n, n + 1) for n in range(59)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 200)]
    )
    nodes = [*range(60), *range(100, 160), 200, 300]
    components_df = graphs.connected_components(
        columns(spark, node=nodes),
        columns(spark, a=[a for a, _ in edges], b=[b for _, b in edges]),
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    assert collect_sorted_rows(summary_df, "first", "n") == [
        (0, 60),
        (100, 60),
        (200, 1),
        (300, 1),
    ]


def test_overlap_is_exact_when_contracts_per_signature_exceed_group_size(spark):
    rng = random.Random(3)
    codes_by_contract = {
        f"C{n:03}": {0, *rng.sample(range(1, 9), n % 4)} for n in range(150)
    }
    contract_codes = [
        (name, code) for name, codes in codes_by_contract.items() for code in codes
    ]
    rows = [
        make_transaction(0, contract=name, naics_code=str(code))
        for name, code in contract_codes
    ]
    rows += [
        make_transaction(0, "2017-01-01", str(2**code), naics_code=str(code))
        for code in range(9)
    ]
    expected = [
        (
            a,
            b,
            len(shared),
            len(shared) / len(codes_by_contract[a] | codes_by_contract[b]),
            sum(2**code for code in shared),
        )
        for a, b in combinations(codes_by_contract, 2)
        for shared in [codes_by_contract[a] & codes_by_contract[b]]
    ]
    assert len(codes_by_contract) > 2 * overlap.CONTRACT_GROUP_SIZE
    assert (
        collect_sorted_rows(overlap.pairwise_overlap(clean(create_df(spark, rows))))
        == expected
    )


def test_greedy_cover_selects_contract_once_its_negative_spend_is_covered(spark):
    contract_codes = [
        ("A", "big"),
        ("A", "refund"),
        ("B", "refund"),
        ("B", "small"),
        ("C", "refund"),
    ]
    amounts = {"big": "100", "refund": "-30", "small": "20"}
    rows = [
        make_transaction(0, contract=name, naics_code=code)
        for name, code in contract_codes
    ]
    rows += [
        make_transaction(0, "2017-01-01", amounts[code], naics_code=code)
        for code in amounts
    ]
    selected_df = overlap.greedy_cover(clean(create_df(spark, rows)))
    assert collect_sorted_rows(selected_df) == [(1, "A", 70, 70), (2, "B", 20, 90)]


@pytest.fixture(scope="module")
def large_markets(spark):
    """Return cleaned transactions and the test-period rows of each contract's market (ALL has 40,000)."""
    rng = random.Random(5)
    test_rows = [
        make_transaction(
            txn_id,
            "2017-01-01",
            rng.choice([None, "0", "-3", *[f"{rng.lognormvariate(8, 3):.2f}"] * 7]),
            naics_code=str(min(txn_id % 30, 20)),
            vendor_name=rng.choice([None, "", f"V{rng.randrange(20000)}"]),
        )
        for txn_id in range(40000)
    ]
    test_rows.append(
        make_transaction(-1, "2017-01-01", "9999999999999999.99", naics_code="huge")
    )
    test_rows[-1]["vendor_name"] = ""
    codes = {
        "ALL": set(map(str, range(21))),
        "FEW": {"1", "2"},
        "ONE": {"huge"},
        "NONE": {None},
    }
    training_rows = [
        make_transaction(0, contract=c, naics_code=code)
        for c in codes
        for code in codes[c]
    ]
    markets = {
        c: [row for row in test_rows if row["naics_code"] in codes[c]] for c in codes
    }
    return clean(create_df(spark, training_rows + test_rows)), markets


def test_approx_distinct_counts_are_within_three_percent(large_markets):
    transactions_df, markets = large_markets
    estimates = collect_sorted_rows(
        sketches.market_breadth(transactions_df, {"n_vendors": "vendor_name"})
    )
    assert [name for name, *_ in estimates] == sorted(markets)
    for name, n_rows, n_vendors in estimates:
        assert n_rows == len(markets[name])
        vendors = {row["vendor_name"] for row in markets[name]} - {None}
        assert n_vendors == pytest.approx(len(vendors), rel=0.03)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(large_markets):
    transactions_df, markets = large_markets
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = collect_sorted_rows(sketches.market_quantiles(transactions_df, ranks))
    assert [name for name, *_ in estimates] == ["ALL", "FEW", "ONE"]
    assert estimates[-1][-1] == Decimal("9999999999999999.99")
    for name, n_amounts, *quantiles in estimates:
        amounts = sorted(
            a for row in markets[name] if (a := row["dollars_obligated"]) is not None
        )
        assert n_amounts == len(amounts)
        for rank, quantile in zip(ranks.values(), quantiles):
            assert quantile in amounts
            assert bisect_left(amounts, quantile) <= (rank + 0.003) * n_amounts
            assert bisect_right(amounts, quantile) >= (rank - 0.003) * n_amounts
