"""Test inactivity-based sessionization and session IDs."""

import random
from datetime import datetime

import pytest

from clickweave.operators.events import (
    event_sequence,
    timestamped_events,
    with_utc_time,
)
from clickweave.operators.revisions import compute_late_event_delta
from clickweave.operators.sessions import (
    build_gap_sessions,
    merge_spans,
    query_sessions,
    add_session_bounds,
    preview_sessions,
    rollup_sessions,
    sessionize,
    with_unique_ids,
)
from tests.support import (
    assert_same_rows,
    time_at,
    collect_session_bounds,
    click,
    make_clicks_df,
    frame,
    collect_rows,
)


def test_inactivity_equal_to_gap_ends_session(spark):
    events = make_clicks_df(spark, map(click, [900, 0, 599, 299]))
    assert collect_session_bounds(build_gap_sessions(events)) == [
        (0, 299),
        (599, 599),
        (900, 900),
    ]


def test_fractional_seconds_affect_gaps_unless_truncated(spark):
    events = make_clicks_df(spark, map(click, [0.9, 300.1]))
    assert collect_session_bounds(build_gap_sessions(events)) == [(0.9, 300.1)]
    assert collect_session_bounds(build_gap_sessions(timestamped_events(events))) == [
        (0, 0),
        (300, 300),
    ]


def test_null_and_empty_keys_are_different_users(spark):
    events = make_clicks_df(
        spark, [click(0, user=None), click(10, user=None), click(20, user="")]
    )
    assert_same_rows(
        collect_rows(build_gap_sessions(events), "user_id", "events"),
        [(None, 2), ("", 1)],
    )


def test_null_timestamp_events_have_no_session(spark):
    enriched = sessionize(make_clicks_df(spark, map(click, [None, 0, 10, 10])))
    in_session = [(time_at(second), time_at(0), 1) for second in (0, 10, 10)]
    assert_same_rows(
        collect_rows(enriched, "event_time", "session_start", "session_id"),
        [(None, None, None), *in_session],
    )


def test_sessions_with_same_end_time_share_rank_but_have_unique_ids(spark):
    events = make_clicks_df(
        spark,
        [
            click(0, user="b"),
            click(10, user="b"),
            click(10, user="a"),
            click(200_000, user="a"),
        ],
    )
    assert set(collect_rows(sessionize(events), "user_id", "session_id")) == {
        ("a", 1),
        ("b", 1),
        ("a", 2),
    }
    numbered = with_unique_ids(build_gap_sessions(events))
    assert_same_rows(
        collect_rows(numbered, "user_id", "session_seq", "session_id"),
        [("a", 1, 1), ("b", 1, 2), ("a", 2, 3)],
    )


@pytest.mark.parametrize("gap", [1, 7, 300, 100_000])
def test_session_bounds_match_sequential_reference(spark, gap):
    rng = random.Random(gap)
    seconds = sorted(rng.randrange(60 * gap) for _ in range(90))
    sessions = []
    for second in seconds:
        if sessions and second - sessions[-1][-1] < gap:
            sessions[-1].append(second)
        else:
            sessions.append([second])
    enriched = add_session_bounds(
        make_clicks_df(spark, map(click, seconds)).repartition(3), gap=gap
    )
    expected = [
        (time_at(second), time_at(session[0]), time_at(session[-1]))
        for session in sessions
        for second in session
    ]
    assert_same_rows(
        collect_rows(enriched, "event_time", "session_start", "session_end"), expected
    )


def test_supports_custom_key_and_time_columns(spark):
    pings = frame(
        spark,
        [(1, time_at(0)), (1, time_at(5)), (1, time_at(15)), (2, time_at(6))],
        "device int, seen timestamp_ntz",
    )
    assert collect_session_bounds(
        sessionize(pings, ["device"], gap=10, time="seen")
    ) == [(0, 5), (6, 6), (15, 15)]


def test_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least one second"):
        build_gap_sessions(make_clicks_df(spark, []), gap=0)


def test_nested_span_does_not_shorten_enclosing_span(spark):
    spans = [
        ("k", time_at(start), time_at(end), 1)
        for start, end in [(0, 1000), (10, 20), (1299, 1300), (1600, 1600)]
    ]
    schema = "key string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"
    assert collect_session_bounds(
        merge_spans(frame(spark, spans, schema), ["key"])
    ) == [(0, 1300), (1600, 1600)]


def test_rollup_collects_all_timestamps_in_order(spark):
    rollup = rollup_sessions(
        make_clicks_df(spark, map(click, [10, 0.5, 10, None, 400]))
    )
    assert_same_rows(
        collect_rows(rollup, "times"),
        [([time_at(0.5), time_at(10), time_at(10)],), ([time_at(400)],)],
    )


def test_preview_is_ordered_by_session_end(spark):
    events = make_clicks_df(
        spark, [click(0, user="a"), click(200, user="a"), click(100, user="b")]
    )
    preview = collect_rows(
        preview_sessions(events, count=2),
        "row_pos",
        "user_id",
        "session_end",
        "session_id",
    )
    assert preview == [(1, "b", time_at(100), 1), (2, "a", time_at(200), 2)]


def test_sql_reads_enriched_events_from_named_view(spark):
    events = make_clicks_df(spark, map(click, [0, 10, 1000]))
    assert collect_rows(
        query_sessions(
            events, "SELECT count(*), max(session_id) FROM browsing", view="browsing"
        )
    ) == [(3, 2)]


def test_event_sequence_sorts_nulls_first_and_measures_gaps_in_whole_seconds(spark):
    numbered = event_sequence(make_clicks_df(spark, map(click, [2.1, None, 0.9])))
    expected = [(1, None, None), (2, time_at(0.9), None), (3, time_at(2.1), 2)]
    assert_same_rows(
        collect_rows(numbered, "rnm", "event_time", "gap_seconds"), expected
    )


@pytest.mark.parametrize("operator", [sessionize, event_sequence])
def test_preserves_extra_input_columns(spark, operator):
    extra_columns = [
        "position",
        "previous",
        "window",
        "slot",
        "block",
        "count",
        "events",
    ]
    events = make_clicks_df(spark, map(click, [0, 10])).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in extra_columns)
    )
    assert (
        collect_rows(operator(events), *extra_columns)
        == [("mine",) * len(extra_columns)] * 2
    )


def test_utc_conversion_handles_daylight_saving(spark):
    local_to_utc = {
        datetime(2020, 1, 1): datetime(2020, 1, 1, 8),
        datetime(2020, 7, 1, 0, 0, 0, 999_999): datetime(2020, 7, 1, 7),
        datetime(2023, 3, 12, 2, 30): datetime(2023, 3, 12, 10, 30),
        datetime(2023, 11, 5, 1, 30): datetime(2023, 11, 5, 8, 30),
        datetime(2040, 6, 1): datetime(2040, 6, 1, 7),
        datetime(1969, 12, 31, 15, 59, 59, 500_000): datetime(1969, 12, 31, 23, 59, 59),
    }
    converted = with_utc_time(
        frame(
            spark,
            [(time,) for time in [*local_to_utc, None]],
            "event_time timestamp_ntz",
        )
    )
    expected = [
        (local, utc, int((utc - datetime(1970, 1, 1)).total_seconds()))
        for local, utc in local_to_utc.items()
    ]
    assert_same_rows(collect_rows(converted), [*expected, (None, None, None)])


def test_late_event_merges_two_published_sessions(spark):
    deliveries = [
        click(0),
        click(400),
        click(200, received=9000),
        click(5000, received=8600),
    ]
    delta = compute_late_event_delta(make_clicks_df(spark, deliveries))
    expected = [(time_at(0), "updated", 1, 3), (time_at(400), "deleted", 1, None)]
    assert_same_rows(
        collect_rows(delta, "session_start", "status", "old_events", "new_events"),
        expected,
    )
