"""Tests for session duration metrics and user reports."""

from clickweave.operators import metrics, users
from tests.support import (
    assert_same_rows,
    time_at,
    click,
    make_clicks_df,
    day,
    frame,
    collect_rows,
)

SESSIONS_SCHEMA = "category string, user_id string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"


def session(length, start=0, events=2, user="u", category="c"):
    return category, user, time_at(start), time_at(start + length), events


def make_sessions_df(spark, records):
    return frame(spark, records, SESSIONS_SCHEMA)


def test_event_level_mean_weights_sessions_by_event_count(spark):
    sessions = make_sessions_df(spark, [session(100, events=3), session(0, events=1)])
    assert collect_rows(metrics.average_duration(sessions)) == [("c", 75.0, 50.0)]


def test_mean_rounds_half_up(spark):
    sessions = make_sessions_df(spark, [session(1, events=199), session(2, events=1)])
    assert collect_rows(metrics.average_duration(sessions), "average_time") == [(1.01,)]


def test_weighted_mean_does_not_overflow(spark):
    sessions = make_sessions_df(spark, [session(10**8, events=10**12)])
    assert collect_rows(metrics.average_duration(sessions), "average_time") == [(1e8,)]


def test_computes_medians_over_distinct_durations_and_all_sessions(spark):
    assert collect_rows(
        metrics.median_duration(make_sessions_df(spark, map(session, [1, 1, 5, 9])))
    ) == [("c", 5.0, 3.0)]


def test_middle_duration_band_has_inclusive_bounds(spark):
    sessions = make_sessions_df(
        spark, [*map(session, [59, 60, 300]), session(301, user=None)]
    )
    expected = [
        ("c", "< 1 min", 1, 1),
        ("c", "1 - 5 min", 2, 1),
        ("c", "> 5 mins", 0, 0),
    ]
    assert_same_rows(collect_rows(metrics.duration_bands(sessions)), expected)


def test_daily_report_distinguishes_null_category_from_total(spark):
    sessions = make_sessions_df(
        spark,
        [
            *(session(duration, category=None) for duration in range(10)),
            session(50, user="v"),
        ],
    )
    expected = [
        ("day", None, 10, 1, 8),
        ("category", None, 10, 1, 8),
        ("day", "c", 1, 1, 50),
        ("category", "c", 1, 1, 50),
        ("total", None, 11, 2, 9),
    ]
    assert_same_rows(
        collect_rows(
            metrics.daily_report(sessions),
            "level",
            "category",
            "sessions",
            "users",
            "p90",
        ),
        expected,
    )


def test_longer_timeout_yields_fewer_and_longer_sessions(spark):
    report = metrics.gap_sensitivity(
        make_clicks_df(spark, map(click, [0, 9, 19, 60])), gaps=[10, 11, 100]
    )
    assert_same_rows(
        collect_rows(report),
        [("c", 10, 3, 2, 9, 9), ("c", 11, 2, 1, 19, 19), ("c", 100, 1, 0, 60, 60)],
    )


def test_peak_concurrency_counts_session_on_every_day_it_spans(spark):
    sessions = make_sessions_df(
        spark,
        [
            session(86_401, start=86_399),
            session(10, start=90_000),
            session(5, start=90_011),
        ],
    )
    expected = [
        (day(1), 1, 1, time_at(86_399)),
        (day(2), 3, 2, time_at(90_000)),
        (day(3), 1, 1, time_at(172_800)),
    ]
    assert_same_rows(
        collect_rows(metrics.peak_concurrency(sessions).drop("category")), expected
    )


def test_bot_detection_applies_across_categories_and_excludes_null_user(spark):
    records = [
        session(499, events=50),
        session(7, category="d"),
        session(10, events=50, user=None, category="d"),
    ]
    report = metrics.robot_impact(make_sessions_df(spark, records))
    assert_same_rows(
        collect_rows(report, "category", "robot_sessions", "human_average_time"),
        [("c", 1, None), ("d", 1, 10.0)],
    )


def test_visits_merge_sessions_across_categories(spark):
    records = [
        session(0),
        session(400, 200, category=None),
        session(0, 899),
        session(0, 1199),
        session(0, user=None),
    ]
    expected = [
        ("u", time_at(0), time_at(899), 6, 2, 3),
        ("u", time_at(1199), time_at(1199), 2, 1, 1),
    ]
    assert_same_rows(
        collect_rows(users.build_visits(make_sessions_df(spark, records))), expected
    )


def test_category_transitions_follow_event_order_within_visit(spark):
    category_clicks = [
        (0, "A"),
        (10, "B"),
        (10, "B"),
        (20, "A"),
        (30, "C"),
        (329, None),
        (629, "A"),
    ]
    events = make_clicks_df(
        spark,
        [click(second, category=category) for second, category in category_clicks],
    )
    expected = [("A", "B", 1, 1), ("B", "A", 1, 1), ("A", "C", 1, 1), ("C", None, 1, 1)]
    assert_same_rows(collect_rows(users.count_category_transitions(events)), expected)


def test_latest_session_is_selected_by_end_time_then_start_time(spark):
    records = [
        session(100, category="a"),
        session(50, 50, category="c"),
        session(50, 50, category="b"),
    ]
    assert collect_rows(
        users.build_user_profiles(make_sessions_df(spark, records))
    ) == [("u", 3, 200, 1, "b", time_at(50), time_at(100))]


def test_retention_counts_weeks_from_cohort_week(spark):
    week_seconds = 7 * 86_400
    records = [
        session(0, week_seconds - 1),
        session(0, 2 * week_seconds),
        session(0, user="v"),
        session(0, week_seconds, user="w"),
    ]
    expected = [(day(1), 0, 2, 1.0), (day(1), 2, 1, 0.5), (day(8), 0, 1, 1.0)]
    assert_same_rows(
        collect_rows(
            users.compute_weekly_retention(make_sessions_df(spark, records)).drop(
                "category"
            )
        ),
        expected,
    )
