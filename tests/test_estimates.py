"""Tests that compare sketch estimates and user sampling with exact results."""

import math
import random
from collections import Counter

import pytest

from clickweave.operators import sketches
from clickweave.operators.users import sample_users
from clickweave.plans import estimates
from clickweave.plans.product_reports import PRODUCT_TIME_SPENT_SQL
from clickweave.plans.session_reports import SESSION_DURATION_BUCKETS_SQL
from clickweave.plans.shared_sql import GAP_SESSIONS
from tests.support import assert_same_rows, time_at, frame, collect_rows, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count, rel_tolerance=0.05):
    return pytest.approx(count, rel=rel_tolerance, abs=2)


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    query = (
        f"WITH {GAP_SESSIONS} SELECT category, list(duration) FROM sessions GROUP BY 1"
    )
    durations = dict(fetch_sql_rows(data_dir, query))
    for category, session_count, *quantiles in collect_rows(
        estimates.approx_duration_quantiles(spark, data_dir)
    ):
        values = durations.pop(category)
        assert session_count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / session_count
                <= probability + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / session_count
                >= probability - 0.005
            )
    assert not durations


def test_approx_users_by_duration_is_within_tolerance(spark, data_dir):
    expected = {
        row[:3]: approx_count(row[3])
        for row in fetch_sql_rows(data_dir, SESSION_DURATION_BUCKETS_SQL)
        if row[2]
    }
    assert {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_users_by_duration(spark, data_dir))
    } == expected


def test_approx_rolling_users_is_within_tolerance(spark, data_dir):
    query = """
        WITH seen AS (
            SELECT DISTINCT category, user_id, event_time::DATE AS day FROM click_events WHERE user_id NOTNULL)
        SELECT d.category, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT category, day FROM seen) d
        JOIN seen s ON s.category IS NOT DISTINCT FROM d.category AND s.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
    expected = {
        row[:2]: approx_count(row[2:]) for row in fetch_sql_rows(data_dir, query)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_rolling_users(spark, data_dir))
    } == expected


def assert_heavy_hitters(actual, exact):
    totals = Counter()
    for (category, _), seconds in exact.items():
        totals[category] += seconds
    estimated = {(category, product): seconds for category, product, seconds in actual}
    assert len(estimated) == len(actual)
    assert set(estimated) >= {
        key
        for key, seconds in exact.items()
        if seconds and seconds >= 0.02 * totals[key[0]]
    }
    for key, seconds in estimated.items():
        assert exact[key] >= 0.01 * totals[key[0]] > 0
        assert 0 <= exact[key] - seconds <= 0.005 * totals[key[0]]


def test_approx_top_products_finds_heavy_hitters(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, PRODUCT_TIME_SPENT_SQL)
    }
    assert_heavy_hitters(
        collect_rows(estimates.approx_top_products(spark, data_dir)), exact
    )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    rng = random.Random(5)
    names = rng.choices(
        [None, "big", "borderline", "small", "tail"], [30, 3, 2.1, 0.8, 64], k=100_000
    )
    product_durations = [
        (f"p{rng.randrange(9000)}" if name == "tail" else name, rng.randrange(100))
        for name in names
    ]
    exact = Counter()
    for product, seconds in product_durations:
        exact[None, product] += seconds
    schema = "category string, product string, session_start timestamp_ntz, session_end timestamp_ntz"
    sessions = frame(
        spark,
        [
            (None, product, time_at(0), time_at(seconds))
            for product, seconds in product_durations
        ],
        schema,
    )
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitter_products(sessions)), exact
    )


def test_approx_snapshot_drift_is_within_tolerance(spark, data_dir):
    old, new = (
        set(fetch_sql_rows(data_dir, f"SELECT * EXCLUDE (row_no) FROM scores_{side}"))
        for side in ("old", "new")
    )
    [(*cardinalities, drift)] = collect_rows(
        estimates.approx_snapshot_drift(spark, data_dir)
    )
    assert cardinalities == approx_count([len(old), len(new), len(old | new)], 0.02)
    assert drift == pytest.approx(len(old ^ new) / len(old | new), abs=0.05)


def test_estimates_drift_when_cardinality_exceeds_sketch_size(spark):
    def build_sketch(start_id, num_partitions):
        return sketches.build_snapshot_sketch(
            spark.range(start_id, start_id + 900_000, numPartitions=num_partitions),
            ["id"],
        )

    [(*cardinalities, drift)] = collect_rows(
        sketches.estimate_snapshot_drift(build_sketch(0, 2), build_sketch(100_000, 5))
    )
    assert cardinalities == approx_count([900_000, 900_000, 1_000_000], 0.02)
    assert drift == pytest.approx(0.2, abs=0.01)
    assert collect_rows(
        sketches.estimate_snapshot_drift(build_sketch(0, 2), build_sketch(0, 5)),
        "drift",
    ) == [(0.0,)]


def test_sample_keeps_all_sessions_for_ten_percent_of_users(spark, medium_dir):
    query = f"WITH {GAP_SESSIONS} SELECT category, user_id, session_start, session_end, events FROM sessions"
    sessions = fetch_sql_rows(medium_dir, query)
    sample = collect_rows(estimates.sample_user_sessions(spark, medium_dir))
    all_users = {row[1] for row in sessions} - {None}
    sampled_users = {row[1] for row in sample}
    assert sampled_users < all_users
    assert abs(len(sampled_users) - len(all_users) / 10) <= 1.5 * math.sqrt(
        len(all_users)
    )
    assert_same_rows(sample, [row for row in sessions if row[1] in sampled_users])


def test_sample_membership_is_independent_of_other_users(spark):
    def sample_user_ids(user_count):
        return {
            int(user)
            for (user,) in collect_rows(
                sample_users(
                    spark.range(user_count).selectExpr("string(id) AS user_id")
                )
            )
        }

    assert sample_user_ids(500) == {
        user for user in sample_user_ids(5000) if user < 500
    }


def test_heavy_hitters_distinguish_names_that_differ_after_nul_byte(spark):
    schema = "category string, product string, session_start timestamp_ntz, session_end timestamp_ntz"
    sessions = frame(
        spark,
        [("c", name, time_at(0), time_at(10)) for name in ("a\0b", "a\0c")],
        schema,
    )
    assert sorted(collect_rows(sketches.find_heavy_hitter_products(sessions))) == [
        ("c", "a\0b", 10),
        ("c", "a\0c", 10),
    ]
