"""Test time spent per product, co-occurrence and the product graph."""

import itertools
import random
from collections import Counter

import pytest

from clickweave.operators import baskets, graphs, product_graph, products
from clickweave.operators.breaks import change_sessions
from tests.support import (
    assert_same_rows,
    click,
    make_clicks_df,
    day,
    frame,
    collect_rows,
    work_done,
)


def make_product_clicks(names, user="u", start=0):
    """Return one click per product, in order and one second apart."""
    return [click(start + i, name, user) for i, name in enumerate(names)]


def test_full_session_duration_is_attributed_to_each_product(spark):
    events = make_clicks_df(
        spark,
        [click(0, "A"), click(10, "B"), click(10, "C"), click(20, "C"), click(20, "C")],
    )
    totals = products.aggregate_time_by_product(change_sessions(events))
    assert_same_rows(
        collect_rows(totals), [("c", "A", 0, 1), ("c", "B", 10, 1), ("c", "C", 10, 1)]
    )


def test_top_products_breaks_ties_by_product_nulls_first(spark):
    totals = [("c", name, 5) for name in ["b", "a", None, "B"]] + [("c", "z", 6)]
    top_products = products.top_products(
        frame(spark, totals, "category string, product string, seconds bigint"), count=3
    )
    assert sorted(collect_rows(top_products, "rank", "product")) == [
        (1, "z"),
        (2, None),
        (3, "B"),
    ]


def test_weekly_ranking_compares_with_previous_calendar_week(spark):
    week = 7 * 86_400
    events = make_clicks_df(
        spark,
        make_product_clicks("AAB")
        + make_product_clicks("BBC", start=week)
        + make_product_clicks("B", start=3 * week),
    )
    changes = products.compute_weekly_ranking_changes(change_sessions(events)).filter(
        "week > '2023-10-09'"
    )
    expected = [
        ("c", day(8), "A", 1, None, "deleted"),
        ("c", day(8), "B", 2, 1, "updated"),
        ("c", day(8), "C", None, 2, "inserted"),
        ("c", day(22), "B", None, 1, "inserted"),
    ]
    assert_same_rows(collect_rows(changes), expected)


def test_null_product_events_extend_session(spark):
    events = make_clicks_df(
        spark,
        [
            click(0, None),
            click(1, "A"),
            click(250, None),
            click(500, "B"),
            click(2000, "B"),
        ],
    )
    assert_same_rows(
        collect_rows(products.count_entries_and_exits(events)),
        [("c", "A", 1, 1, 0, 0), ("c", "B", 2, 1, 2, 1)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_coviewed_pairs_match_brute_force_counts(spark):
    rng = random.Random(3)
    catalogue = [f"p{i:02}" for i in range(40)]
    sessions = [
        rng.sample(catalogue, size)
        for size in [40, 25, 25, *rng.choices(range(1, 6), k=40)]
    ]
    product_counts = Counter(name for session in sessions for name in session)
    pair_counts = Counter(
        pair
        for session in sessions
        for pair in itertools.combinations(sorted(session), 2)
    )
    expected = [
        ("c", a, b, n, n * len(sessions) / (product_counts[a] * product_counts[b]))
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    events = make_clicks_df(
        spark,
        [
            event
            for user, session in enumerate(sessions)
            for event in make_product_clicks(session, f"u{user}")
        ],
    )
    assert_same_rows(
        collect_rows(baskets.find_coviewed_products(events, tile_products=7)), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_small_session_products_are_shuffled_as_one_row(spark, tmp_path):
    events = [
        event
        for user in range(500)
        for event in make_product_clicks("ABCDEF", f"u{user}", start=40_000)
    ]
    with work_done(spark, tmp_path / "log") as metrics:
        pairs = collect_rows(
            baskets.find_coviewed_products(make_clicks_df(spark, events))
        )
    assert_same_rows(
        pairs, [("c", *pair, 500, 1.0) for pair in itertools.combinations("ABCDEF", 2)]
    )
    assert metrics["shuffled_rows"] < len(events)


@pytest.mark.parametrize("gap", [300, 7001])
def test_pair_counts_aggregate_across_small_large_and_overnight_sessions(spark, gap):
    rng = random.Random(gap)
    second = 86_000
    events = []
    catalogue = [f"p{i:02}" for i in range(40)]
    sessions = [
        rng.choices(catalogue, k=size)
        for size in [6, 30, 20, *rng.choices(range(1, 10), k=150)]
    ]
    for session in sessions:
        for name in session:
            second += rng.choice([1, gap // 2, gap - 1])
            events.append(click(second, name))
        second += rng.choice([gap - 1, 20_000])
    product_counts = Counter(name for session in sessions for name in set(session))
    pair_counts = Counter(
        pair
        for session in sessions
        for pair in itertools.combinations(sorted(set(session)), 2)
    )
    expected = [
        ("c", a, b, n, n * len(sessions) / (product_counts[a] * product_counts[b]))
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_same_rows(
        collect_rows(
            baskets.find_coviewed_products(
                make_clicks_df(spark, events), gap, tile_products=7
            )
        ),
        expected,
    )


def test_full_catalogue_crawl_avoids_pair_explosion(spark):
    crawler_events = [click(i % 200, f"p{i}", "crawler") for i in range(50_000)]
    pairs = baskets.find_coviewed_products(
        make_clicks_df(spark, crawler_events + make_product_clicks(["p1", "p2"]))
    )
    assert collect_rows(pairs, "product_a", "product_b", "together") == [
        ("p1", "p2", 2)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_pagerank_redistributes_dangling_node_rank(spark):
    rank_a = rank_b = 0.5
    for _ in range(7):
        rank_a, rank_b = 0.075 + 0.85 * rank_b / 2, 0.075 + 0.85 * (rank_a + rank_b / 2)
    ranks = product_graph.compute_product_pagerank(
        products.extract_product_switches(
            make_clicks_df(spark, make_product_clicks("AB"))
        ),
        steps=7,
    )
    assert_same_rows(collect_rows(ranks), [("c", "A", rank_a), ("c", "B", rank_b)])


@pytest.mark.parametrize(("steps", "from_a"), [(1, 0.0), (2, 0.25), (3, 0.375)])
def test_duplicate_event_counts_as_self_transition(spark, steps, from_a):
    events = make_clicks_df(
        spark,
        [click(0, "A"), click(0, "A"), click(5, "B", kind="cart_add"), click(9, "B")],
    )
    assert_same_rows(
        collect_rows(product_graph.compute_cart_reach_probability(events, steps)),
        [("c", "A", 2, from_a), ("c", "B", 2, 0.5)],
    )


def test_edge_requires_two_users_in_either_direction(spark):
    events = make_clicks_df(
        spark, make_product_clicks("ABCDCD", "one") + make_product_clicks("CBA", "two")
    )
    expected = [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    assert_same_rows(
        collect_rows(product_graph.find_product_components(events).drop("category")),
        expected,
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(4).sample(range(1000), 300)
    chains = [nodes[:250], sorted(nodes[250:])]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5000, 5000)
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        collect_rows(graphs.connected_components(frame(spark, edges, "a int, b int"))),
        expected,
    )
