"""Tests for funnels, paths and frequent sequences."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby, product

import pytest

from clickweave.operators import journeys
from clickweave.plans.product_reports import frequent_event_sequences
from clickweave.plans.shared_sql import GAP_SESSIONS
from tests.support import (
    assert_same_rows,
    click,
    make_clicks_df,
    collect_rows,
    spark_settings,
    fetch_sql_rows,
    work_done,
)


def make_user_events(actions, user="u"):
    return [click(second, user=user, kind=event_type) for second, event_type in actions]


def test_funnel_requires_ordered_steps_but_allows_equal_timestamps(spark):
    reversed_events = make_user_events(
        [(0, "cart_add"), (1, "stock_check"), (2, "view")], "backwards"
    )
    simultaneous_events = make_user_events(
        [(0, "view"), (0, "stock_check"), (0, "cart_add")], "at once"
    )
    slow_events = make_user_events(
        [(0, "view"), (200, "cart_add"), (450, "stock_check"), (700, "cart_add")],
        "slow",
    )
    assert collect_rows(
        journeys.funnel(
            make_clicks_df(spark, reversed_events + simultaneous_events + slow_events)
        )
    ) == [("c", 3, 3, 2, 2, 350.0)]


def test_paths_collapse_consecutive_duplicates_and_label_nulls_unknown(spark):
    events = make_user_events(
        [
            (0, "view"),
            (1, "view"),
            (2, "zoom"),
            (2, "view"),
            (250, None),
            (500, "unknown"),
            (501, "view"),
        ]
    )
    assert collect_rows(journeys.common_paths(make_clicks_df(spark, events))) == [
        ("c", 1, "view>zoom>unknown>view", 1)
    ]


@pytest.mark.parametrize(("opening_steps", "count"), [(1, 12), (2, 60), (200, 60)])
def test_ranking_uses_full_path_regardless_of_prefix_length(
    spark, opening_steps, count
):
    rng = random.Random(3)
    events = []
    path_counts = Counter()
    for user in [None, *map(str, range(400))]:
        event_types = rng.choices(["a", "a 2", "b", "a>b", ""], k=rng.randint(1, 7))
        events += make_user_events(
            zip(accumulate(rng.randint(1, 299) for _ in event_types), event_types), user
        )
        path_counts[">".join(event_type for event_type, _ in groupby(event_types))] += 1
    top_paths = sorted(path_counts.items(), key=lambda item: (-item[1], item[0]))[
        :count
    ]
    actual = journeys.common_paths(
        make_clicks_df(spark, events), count, opening_steps=opening_steps
    )
    assert_same_rows(
        collect_rows(actual),
        [("c", rank, *item) for rank, item in enumerate(top_paths, 1)],
    )


def test_long_path_is_materialized_only_if_it_can_reach_top_n(spark, capsys):
    bot_events = make_user_events(
        [(100 * step, "ab"[step % 2]) for step in range(1000)], "robot"
    )
    events = make_clicks_df(
        spark,
        bot_events
        + make_user_events([(0, "view")], "one")
        + make_user_events([(0, "view")], "two"),
    )
    journeys.common_paths(events, 1).explain()
    assert "collect_list" not in capsys.readouterr().out
    assert sorted(collect_rows(journeys.common_paths(events, 2))) == [
        ("c", 1, "view", 2),
        ("c", 2, ">".join("ab" * 500), 1),
    ]


def test_events_in_same_second_do_not_form_sequence(spark):
    events = make_clicks_df(
        spark, make_user_events([(0, "a"), (0, "b"), (1, "a"), (1, "a"), (2, None)])
    )
    expected = [(["a"], 1), (["b"], 1), (["a", "a"], 1), (["b", "a"], 1)]
    assert_same_rows(
        collect_rows(journeys.frequent_sequences(events, min_sessions=1)), expected
    )


def test_frequent_sequences_include_long_patterns(spark):
    events = make_clicks_df(
        spark, make_user_events([(second, "view") for second in range(25)])
    )
    actual = collect_rows(
        journeys.frequent_sequences(events, min_sessions=1), "pattern"
    )
    assert sorted(len(pattern) for (pattern,) in actual) == list(range(1, 26))


def _contains_pattern(actions, pattern):
    last_match_time = -math.inf
    for step in pattern:
        last_match_time = min(
            (
                second
                for second, event_type in actions
                if event_type == step and second > last_match_time
            ),
            default=math.inf,
        )
    return last_match_time < math.inf


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_frequent_sequences_match_exhaustive_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = "SELECT list((epoch(event_time), event_type)) FROM enriched GROUP BY category, user_id, session_seq"
    sessions = [
        actions
        for (actions,) in fetch_sql_rows(data_dir, f"WITH {GAP_SESSIONS} {query}")
    ]
    event_types = {event_type for actions in sessions for _, event_type in actions} - {
        None
    }
    expected, stack = [], [([], sessions)]
    while stack:
        prefix, candidates = stack.pop()
        for event_type in event_types:
            matching_sessions = [
                actions
                for actions in candidates
                if _contains_pattern(actions, [*prefix, event_type])
            ]
            if len(matching_sessions) >= 20 and 20 * len(matching_sessions) >= len(
                sessions
            ):
                expected.append(([*prefix, event_type], len(matching_sessions)))
                stack.append(([*prefix, event_type], matching_sessions))
    assert len(expected) > 20
    assert_same_rows(collect_rows(frequent_event_sequences(spark, data_dir)), expected)


def test_sessions_are_not_written_or_shuffled_per_pattern(spark, tmp_path):
    events = [
        event
        for user in range(200)
        for event in make_user_events(enumerate("abcdef"), f"u{user}")
    ]
    with work_done(spark, tmp_path / "log") as task_metrics:
        actual = collect_rows(
            journeys.frequent_sequences(make_clicks_df(spark, events)), "sessions"
        )
    assert actual == [(200,)] * 63
    assert task_metrics["shuffled_rows"] + task_metrics["written_rows"] < 2 * len(
        events
    )


def test_pattern_can_span_rows_and_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(journeys, "ROW_ACTIONS", 2)
    rng = random.Random(7)
    times = [0, 0, 290, 580, 580, 870]
    sessions = [
        [(time, rng.choice(["a", "b", "c", None])) for time in times[: 1 + i % 6]]
        for i in range(60)
    ]
    events = [
        event
        for user, actions in enumerate(sessions)
        for event in make_user_events(actions, f"u{user}" if user else None)
    ]
    patterns = [
        list(pattern)
        for length in range(1, 5)
        for pattern in product("abc", repeat=length)
    ]
    support_counts = [
        (pattern, sum(_contains_pattern(actions, pattern) for actions in sessions))
        for pattern in patterns
    ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_rows(
            journeys.frequent_sequences(make_clicks_df(spark, events), min_sessions=1)
        )
    assert_same_rows(actual, [row for row in support_counts if row[1] >= 3])
