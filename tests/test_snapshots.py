"""Test latest-record marking, snapshot deltas and version history."""

import itertools

from clickweave.operators import history, snapshots
from clickweave.schema import SCORE_KEY
from clickweave.sources.warehouse import TABLES
from tests.support import assert_same_rows, day, frame, collect_rows, scores


def get_marked_row_numbers(df):
    return sorted(
        row_no
        for row_no, status in collect_rows(df, "row_no", "status")
        if status != ""
    )


def test_mark_latest_marks_all_ties_unless_tiebreak_is_given(spark):
    scores_df = scores(
        spark,
        [(1, 1, 5), (1, 2, 9), (1, 2, None), (1, None, 7), (None, 1, 5), (2, None, 5)],
    )
    assert get_marked_row_numbers(snapshots.mark_latest(scores_df)) == [1, 2, 4]
    assert get_marked_row_numbers(
        snapshots.mark_latest(scores_df, tiebreak=["row_no"])
    ) == [2, 4]


def _compute_pairwise_changes(old_values, new_values):
    if old_values or new_values:
        for old, new in itertools.product(old_values or [None], new_values or [None]):
            if old is None or old != new:
                status = (
                    "inserted"
                    if old is None
                    else "deleted" if new is None else "updated"
                )
                yield old if new is None else new, status


def test_delta_matches_pairwise_reference_for_all_value_combinations(spark):
    subsets = [
        subset
        for size in range(5)
        for subset in itertools.combinations([None, 1, 2, 3], size)
    ]
    old, new, expected = [], [], set()
    for user, (old_values, new_values) in enumerate(
        itertools.product(subsets, subsets)
    ):
        for date in (1, None):
            old += [(user, date, value) for value in old_values * 2]
            new += [(user, date, value) for value in new_values]
        unmatched = [
            *_compute_pairwise_changes(old_values, ()),
            *_compute_pairwise_changes((), new_values),
        ]
        expected |= {(user, None, *change) for change in unmatched}
        expected |= {
            (user, day(1), *change)
            for change in _compute_pairwise_changes(old_values, new_values)
        }
    assert_same_rows(
        collect_rows(
            snapshots.compute_snapshot_delta(
                scores(spark, old), scores(spark, new), SCORE_KEY
            )
        ),
        expected,
    )


def test_delta_avoids_join_explosion_on_hot_key(spark):
    snapshot = spark.range(200_000).selectExpr(
        "id div 200000 AS account", "id AS amount"
    )
    delta = snapshots.compute_snapshot_delta(snapshot, snapshot, ["account"], "amount")
    assert collect_rows(delta.groupBy("status").count()) == [("updated", 200_000)]


def test_keyed_delta_distinguishes_null_score_from_missing_record(spark):
    old = scores(
        spark,
        [(1, 1, None), (2, 1, 5), (3, 1, None), (4, 1, None), (6, 1, 1), (6, 1, 2)],
    )
    new = scores(
        spark,
        [(1, 1, 5), (2, 1, None), (3, 1, None), (5, 1, None), (6, 1, 2), (None, 1, 9)],
    )
    delta = snapshots.compute_keyed_delta(
        snapshots.unique_records(old),
        snapshots.unique_records(new),
        SCORE_KEY,
        ["score"],
    )
    expected = [(1, None, 5, "updated"), (2, 5, None, "updated")]
    expected += [(4, None, None, "deleted"), (5, None, None, "inserted")]
    assert_same_rows(collect_rows(delta.drop("score_date")), expected)


def test_classifies_primary_key_violations(spark):
    scores_df = scores(
        spark, [(1, 1, 5), (1, 1, 5), (2, 1, 5), (2, 1, None), (3, None, 5), (4, 1, 5)]
    )
    expected = [(1, 2, 1, "repeat"), (2, 2, 2, "conflict"), (3, 1, 1, "null_key")]
    assert_same_rows(
        collect_rows(
            snapshots.find_primary_key_violations(scores_df).drop("score_date")
        ),
        expected,
    )


def test_reinserted_record_creates_new_version(spark):
    series = [(1, 7, 5), (2, 7, 5), (4, 7, None), (5, None, 1), (9, 7, None)]
    records = [
        (row_no, day(export_day), user, day(1), score)
        for row_no, (export_day, user, score) in enumerate(series)
    ]
    exports = frame(spark, records, TABLES["score_exports"])
    expected_changelog = [
        (day(1), "inserted"),
        (day(4), "updated"),
        (day(5), "deleted"),
        (day(9), "inserted"),
    ]
    assert (
        sorted(collect_rows(history.build_changelog(exports), "export_date", "status"))
        == expected_changelog
    )
    expected_versions = [
        (1, 5, day(1), day(4)),
        (2, None, day(4), day(5)),
        (3, None, day(9), None),
    ]
    assert_same_rows(
        collect_rows(history.build_version_history(exports).drop(*SCORE_KEY)),
        expected_versions,
    )


def test_daily_score_totals_carry_forward_without_overflow(spark):
    int_max = 2**31 - 1
    scores_df = scores(
        spark,
        [(1, 1, 0), (1, 1, int_max), (1, 1, None), (2, 3, int_max), (1, 400, -int_max)],
    )
    expected = [
        (day(1), 1, 1, int_max, float(int_max)),
        (day(3), 2, 1, 2 * int_max, float(int_max)),
        (day(400), 2, 1, 0, 0.0),
    ]
    assert_same_rows(collect_rows(history.daily_score_totals(scores_df)), expected)
