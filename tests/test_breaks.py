"""Tests for sessionization by product change, custom rule and maximum duration."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from clickweave.operators import ordering
from clickweave.operators.breaks import (
    bounded_sessions,
    change_sessions,
    events_and_change_sessions,
    sessionize_on_change,
    sessionize_on_global_change,
    sessionize_on_rule,
)
from clickweave.plans.sessionizing import (
    SESSIONIZE_PRODUCT_CHANGE_GLOBAL_SQL,
    sessionize_product_change_global,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    collect_session_bounds,
    click,
    make_clicks_df,
    collect_rows,
    work_done,
)


@pytest.mark.parametrize(
    ("touches", "expected"),
    [
        ([(0, "A"), (10, "B"), (10, "C"), (20, "C")], [(0, 0), (10, 20)]),
        ([(0, "A"), (10, None), (20, "B")], [(0, 20)]),
        ([(0, "A"), (10, "A"), (10, "B"), (20, "A")], [(0, 0), (10, 10), (20, 20)]),
        ([(0, "A"), (299, "A"), (599, "A")], [(0, 299), (599, 599)]),
    ],
    ids=["one second stays whole", "null bridges", "return to a product", "pause"],
)
def test_product_change_ends_session(spark, touches, expected):
    assert (
        collect_session_bounds(
            change_sessions(make_clicks_df(spark, [click(*event) for event in touches]))
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_session_can_span_multiple_blocks(spark):
    events = make_clicks_df(
        spark,
        [
            click(second, "A" if second < 15_000 else "B")
            for second in range(0, 30_000, 250)
        ],
    )
    assert collect_session_bounds(sessionize_on_change(events)) == [
        (0, 14_750),
        (15_000, 29_750),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("gap", [2, 300])
def test_enriched_events_and_sessions_match_change_sessions(spark, gap):
    rng, second, records = random.Random(gap), 0, [click(None)] * 2
    for _ in range(1500):
        second += rng.choices([0, 1, gap - 1, gap], [3, 3, 30, 1])[0]
        records += [
            click(second, rng.choices(["A", "B", None], [40, 1, 2])[0], user=None)
        ] * rng.choice([1, 1, 3])
    events = make_clicks_df(spark, records).withColumns(
        {"block": lit("mine"), "opens": lit(7)}
    )
    enriched, sessions = events_and_change_sessions(events, gap=gap)
    expected = collect_rows(change_sessions(events, gap=gap))
    assert_same_rows(collect_rows(sessions), expected)

    spans = [
        (*span, rank)
        for rank, span in enumerate(sorted({row[2:4] for row in expected}), 1)
    ]

    def find_session(event_time):
        return (
            next(span for span in spans if span[0] <= event_time <= span[1])
            if event_time
            else (None, None, None)
        )

    assert_same_rows(
        collect_rows(enriched),
        [(*record, "mine", 7, *find_session(record[3])) for record in records],
    )


def test_other_users_click_ends_global_session(spark):
    events = make_clicks_df(
        spark, [click(0, "A", "one"), click(20, "A", "one"), click(10, "B", "two")]
    )
    assert collect_session_bounds(sessionize_on_change(events)) == [(0, 20), (10, 10)]
    assert collect_session_bounds(sessionize_on_global_change(events)) == [
        (0, 0),
        (10, 10),
        (20, 20),
    ]


def test_global_sessionization_splits_large_input_across_tasks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(ordering, "TASK_ROWS", 1000)
    events = make_clicks_df(
        spark,
        [
            click(second, "AB"[second % 2], f"u{second % 2000}")
            for second in range(16_000)
        ],
    )
    with work_done(spark, tmp_path / "log") as task_metrics:
        enriched = sessionize_on_global_change(events)
    assert task_metrics["most_rows_in_a_task"] < 2000
    assert collect_session_bounds(enriched) == [
        (second, second) for second in range(16_000)
    ]


def test_global_sessionization_bounds_task_rows_without_aggregating_events(
    spark, monkeypatch, tmp_path, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(ordering, "TASK_ROWS", 1000)
    events = make_clicks_df(
        spark,
        [
            click(second, "AB"[second % 2], f"u{second % 2000}")
            for second in range(16_000)
        ],
    )
    with work_done(spark, tmp_path / "log") as task_metrics:
        sessionize_on_global_change(events)
    assert task_metrics["most_rows_in_a_task"] < 2000
    plans = capsys.readouterr().out
    assert "lag(event_time" in plans and not re.search(
        r"partial_max\((struct\(|event_time)", plans
    )


@pytest.mark.usefixtures("many_partitions")
def test_global_sessionization_handles_nulls_and_duplicates_across_blocks(
    spark, monkeypatch, odd_dir
):
    monkeypatch.setattr(
        ordering,
        "TASK_ROWS",
        spark.read.parquet(f"{odd_dir}/click_events.parquet").count() // 20,
    )
    assert_matches_sql(
        sessionize_product_change_global(spark, odd_dir),
        odd_dir,
        SESSIONIZE_PRODUCT_CHANGE_GLOBAL_SQL,
    )


def test_all_null_timestamps_produce_no_global_sessions(spark):
    enriched = sessionize_on_global_change(make_clicks_df(spark, [click(None)] * 2))
    assert (
        collect_rows(enriched, "session_start", "session_end", "session_id")
        == [(None, None, None)] * 2
    )


def test_rule_sessions_split_only_when_rule_matches(spark):
    events = make_clicks_df(
        spark,
        [
            click(0),
            click(500_000, kind=None),
            click(500_010),
            click(500_010.5, kind="login"),
        ],
    )
    assert collect_session_bounds(
        sessionize_on_rule(events, col("event_type") == "login")
    ) == [(0, 500_000), (500_010, 500_010)]


def test_sql_rule_can_reference_gap_and_event_columns(spark):
    events = make_clicks_df(
        spark, [click(0), click(100, "B"), click(200, "A"), click(210, "B")]
    )
    assert collect_session_bounds(
        sessionize_on_rule(events, "gap_seconds > 60 AND product = 'B'")
    ) == [(0, 0), (100, 210)]


@pytest.mark.parametrize(("max_seconds", "gap"), [(900, 300), (45, 300), (101, 70)])
def test_max_duration_is_measured_from_session_start(spark, max_seconds, gap):
    rng, seconds = random.Random(max_seconds), [0]
    while len(seconds) < 800:
        seconds.append(
            seconds[-1]
            + rng.choices([0, 1, 14, 59, gap - 1, gap], [9, 40, 20, 20, 4, 1])[0]
        )
    expected_sessions = []
    for second in seconds:
        if (
            expected_sessions
            and second - expected_sessions[-1][-1] < gap
            and second - expected_sessions[-1][0] < max_seconds
        ):
            expected_sessions[-1].append(second)
        else:
            expected_sessions.append([second])
    sessions = bounded_sessions(
        make_clicks_df(spark, map(click, seconds)), max_seconds, gap=gap
    )
    expected = [
        (time_at(offsets[0]), time_at(offsets[-1]), len(offsets))
        for offsets in expected_sessions
    ]
    assert_same_rows(
        collect_rows(sessions, "session_start", "session_end", "events"), expected
    )
