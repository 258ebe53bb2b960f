"""Test feed quality reports and table reconciliation."""

from clickweave.operators.quality import (
    build_change_feed_report,
    build_quality_report,
    reconcile,
    build_tolerance_report,
)
from clickweave.sources.warehouse import TABLES
from tests.support import (
    assert_same_rows,
    time_at,
    click,
    make_clicks_df,
    day,
    frame,
    collect_rows,
    scores,
)


def test_duplicate_is_counted_on_arrival_date(spark):
    deliveries = [
        click(0),
        click(0, received=90_000),
        click(5, user="", received=4),
        click(None),
    ]
    expected = [(day(1), 3, 1, 1, 0, 1, 0), (day(2), 1, 0, 0, 1, 0, 1)]
    assert_same_rows(
        collect_rows(build_quality_report(make_clicks_df(spark, deliveries))), expected
    )


def test_tolerance_is_inclusive_and_symmetric(spark):
    deliveries = make_clicks_df(
        spark,
        [
            click(0, received=60),
            click(1000.5, received=940),
            click(1001, received=1601),
        ],
    )
    assert sorted(collect_rows(build_tolerance_report(deliveries, [60, 600]))) == [
        ("c", 60, 3, 2, 2, 1),
        ("c", 600, 3, 0, 2, 0),
    ]


def test_change_is_stale_if_newer_change_arrived_first(spark):
    arrivals = [
        (5, "updated", 0),
        (4, "updated", 10),
        (9, "pending", 20),
        (3, "deleted", 90_000),
    ]
    arrivals += [(3, "deleted", 90_001), (5, "updated", 90_002), (7, "updated", 90_003)]
    feed = [
        (sequence_number, 1, day(1), 0, status, time_at(second))
        for sequence_number, status, second in arrivals
    ]
    report = build_change_feed_report(frame(spark, feed, TABLES["score_changes"]))
    assert sorted(collect_rows(report)) == [(day(1), 3, 1, 0, 1), (day(2), 4, 0, 2, 1)]


def test_reconcile_ignores_row_order_but_not_duplicates_or_swapped_values(spark):
    old = scores(
        spark,
        [(1, None, 5), (2, None, None), (1, 1, 5), (2, 1, 6), (1, 2, 5), (1, 2, 5)],
    )
    new = scores(
        spark,
        [
            (2, None, None),
            (1, None, 5),
            (1, 1, 6),
            (2, 1, 5),
            (3, 2, 5),
            (3, 2, 5),
            (1, 3, 5),
        ],
    )
    expected = [
        (None, 2, 2, True),
        (day(1), 2, 2, False),
        (day(2), 2, 2, False),
        (day(3), 0, 1, False),
    ]
    assert_same_rows(
        collect_rows(reconcile(old, new, "score_date", ["user_id", "score"])), expected
    )
