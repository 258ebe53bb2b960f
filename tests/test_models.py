"""Test the models on held-out data, against simple baselines, and on edge cases."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from clickweave.functions.times import timestamp_ntz_literal
from clickweave.models import (
    first_minute,
    outliers,
    recommendations,
    segments,
    timeouts,
)
from clickweave.models.score_forecast import forecast_scores
from clickweave.operators.events import timestamped_events
from clickweave.operators.sessions import add_session_bounds
from clickweave.plans import inputs, learning
from clickweave.plans.learning import CUTOFF
from clickweave.plans.shared_sql import (
    GAP_SESSIONS,
    COMPLETE_EVENTS,
    UNIQUE_RECORDS_TEMPLATE,
)
from tests.support import (
    assert_same_rows,
    click,
    make_clicks_df,
    frame,
    collect_rows,
    scores,
    fetch_sql_rows,
    work_done,
)

SESSION_ID_COLUMNS = ["category", "user_id", "session_start"]

LATER_SESSIONS = f"""
    WITH {GAP_SESSIONS}
    SELECT category, user_id, session_start, epoch(session_end - session_start)::BIGINT AS duration,
           count(*) FILTER (event_type = 'cart_add' AND event_time >= session_start + INTERVAL 1 MINUTE) > 0 AS carted
    FROM enriched WHERE session_start >= '{CUTOFF}' GROUP BY category, user_id, session_start, session_end"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cart_prediction_meets_auc_and_calibration_thresholds(spark, data_dir):
    result = collect_rows(learning.cart_prediction(spark, data_dir))
    expected = fetch_sql_rows(
        data_dir, f"SELECT * EXCLUDE (duration) FROM ({LATER_SESSIONS})"
    )
    assert_same_rows([row[:4] for row in result], expected)
    carted, probability = (np.array([row[i] for row in result]) for i in (3, 4))
    assert ((0 < probability) & (probability < 1)).all()
    if len(result) >= 1000:
        area_under_roc = (
            np.sign(probability[carted][:, None] - probability[~carted]).mean() + 1
        ) / 2
        assert area_under_roc >= 0.62
        assert abs(probability.mean() - carted.mean()) <= 0.04


def test_duration_forecast_beats_training_mean_baseline(spark, data_dir):
    result = collect_rows(learning.session_duration_forecast(spark, data_dir))
    expected = fetch_sql_rows(
        data_dir, f"SELECT * EXCLUDE (carted) FROM ({LATER_SESSIONS})"
    )
    assert_same_rows([row[:4] for row in result], expected)
    actual, predicted = (np.log1p([row[i] for row in result]) for i in (3, 4))
    assert (np.isfinite(predicted) & (predicted >= 0)).all()
    if len(result) >= 1000:
        training_mean_sql = f"WITH {GAP_SESSIONS} SELECT avg(ln(1 + duration)) FROM sessions WHERE session_end < '{CUTOFF}'"
        [(mean,)] = fetch_sql_rows(data_dir, training_mean_sql)
        assert np.mean((predicted - actual) ** 2) <= 0.85 * np.mean(
            (mean - actual) ** 2
        )


@pytest.mark.parametrize("fit", [first_minute.fit_carts, first_minute.fit_durations])
def test_prediction_ignores_events_after_first_minute(spark, small_dir, fit):
    events = timestamped_events(inputs.events(spark, small_dir))
    is_observed = expr("event_time < session_start + INTERVAL 60 SECONDS") | (
        col("session_start") < timestamp_ntz_literal(CUTOFF)
    )
    truncated = add_session_bounds(events).filter(is_observed).select(*events.columns)
    (train_df, test_df), (truncated_train_df, truncated_test_df) = (
        first_minute.split_train_test(df, CUTOFF) for df in (events, truncated)
    )
    assert_same_rows(
        collect_rows(train_df.drop("features")),
        collect_rows(truncated_train_df.drop("features")),
    )
    predict = fit(train_df)
    full_predictions, truncated_predictions = (
        {row[:3]: row[4] for row in collect_rows(predict(df))}
        for df in (test_df, truncated_test_df)
    )
    assert full_predictions == pytest.approx(truncated_predictions, rel=1e-9)


@pytest.mark.parametrize(
    "model", [first_minute.predict_carts, first_minute.forecast_durations]
)
@pytest.mark.parametrize(
    "history",
    [[], [click(0)], [click(0), click(70, kind="cart_add"), click(0, user="v")]],
)
def test_prediction_handles_empty_or_minimal_training_data(spark, model, history):
    [(*_, prediction)] = collect_rows(
        model(
            make_clicks_df(spark, [*history, click(90_000), click(90_001)]),
            "2023-10-10",
        )
    )
    assert 0 < prediction < math.inf


def _within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_segments_have_lower_inertia_than_duration_buckets(spark, data_dir):
    result = collect_rows(learning.session_segments(spark, data_dir))
    features_sql = "SELECT category, user_id, session_start, duration, events, list_unique(products) FROM sessions"
    assert_same_rows(
        [row[:6] for row in result],
        fetch_sql_rows(data_dir, f"WITH {GAP_SESSIONS} {features_sql}"),
    )
    values = np.array([row[3:] for row in result])
    points = np.log1p(values[:, :3])
    labels = values[:, 3]
    assert set(labels) == {0, 1, 2, 3}
    assert len({row[3:] for row in result}) == len({row[3:6] for row in result})
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert _within_cluster_sum_of_squares(
        points, labels
    ) < _within_cluster_sum_of_squares(points, np.digitize(values[:, 0], [60, 301]))


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    events = make_clicks_df(spark, [click(0), click(1000), click(2000), click(2010)])
    assert len(set(collect_rows(segments.segment_sessions(events), "segment"))) == 2


def _fit_reference_mixture(gaps):
    log_gaps = [math.log(gap) for gap in gaps]
    components = [(0.5, math.log(30), 1.0), (0.5, math.log(86400), 1.0)]
    for _ in range(20):
        log_probs = [
            [
                math.log(w or 1e-300) - math.log(v) / 2 - (x - m) ** 2 / v / 2
                for w, m, v in components
            ]
            for x in log_gaps
        ]
        scaled_probs = [
            [math.exp(value - max(pair)) for value in pair] for pair in log_probs
        ]
        for i, (_, mean, variance) in enumerate(components):
            responsibilities = [pair[i] / sum(pair) for pair in scaled_probs]
            if sum(responsibilities) >= 1e-6:
                mean = statistics.fmean(log_gaps, responsibilities)
                variance = max(
                    statistics.fmean(
                        [(x - mean) ** 2 for x in log_gaps], responsibilities
                    ),
                    0.01,
                )
            components[i] = (statistics.fmean(responsibilities), mean, variance)
    short, long = components
    return (
        len(log_gaps),
        short[0],
        short[1],
        math.sqrt(short[2]),
        long[1],
        math.sqrt(long[2]),
    )


def test_gap_mixture_matches_reference_fit_on_raw_gaps(spark, data_dir):
    query = f"WITH {GAP_SESSIONS} SELECT category, list(gap) FROM paused WHERE gap > 0 AND user_id NOTNULL GROUP BY 1"
    expected = [
        (category, *_fit_reference_mixture(gaps))
        for category, gaps in fetch_sql_rows(data_dir, query)
        if len(gaps) >= 100
    ]
    assert expected
    assert_same_rows(
        collect_rows(learning.session_timeout_fit(spark, data_dir)), expected
    )


def test_empty_mixture_component_keeps_initial_parameters(spark):
    histogram = frame(
        spark, [(None, 10, 100)], "category string, gap_seconds bigint, count bigint"
    )
    assert_same_rows(
        collect_rows(timeouts.fit_gap_mixture(histogram)),
        [(None, 100, 1.0, math.log(10), 0.1, math.log(86400), 1.0)],
    )


def test_detects_injected_bots_and_faulty_clients(spark, medium_dir):
    # Synthetic anomalies: a crawler, a client stuck in a retry loop, and a clock that is a century off.
    anomalies = [click(2 * i, f"p{i}", "crawler") for i in range(400)] + [
        click(0, user="retrier")
    ] * 300
    anomalies += [
        click(-(10**9) * 3 + second, user="wrong clock", received=second)
        for second in (0, 40)
    ]
    scored = outliers.score_sessions(
        inputs.read_deliveries(spark, medium_dir).union(
            make_clicks_df(spark, anomalies)
        )
    )
    result = collect_rows(scored, "user_id", "strangeness", "reason")
    by_user = {user: (anomaly_score, reason) for user, anomaly_score, reason in result}
    p99, p90 = np.quantile([row[1] for row in result], [0.99, 0.9])
    assert by_user["crawler"][0] > p99 and by_user["crawler"][1] == "products"
    assert by_user["retrier"][0] > p99 and by_user["retrier"][1] == "pace"
    assert (
        by_user["wrong clock"][0] > p90 and by_user["wrong clock"][1] == "clock_error"
    )


def test_every_edge_case_session_has_finite_anomaly_score(spark, odd_dir):
    result = collect_rows(
        learning.unusual_sessions(spark, odd_dir), *SESSION_ID_COLUMNS, "strangeness"
    )
    expected = fetch_sql_rows(
        odd_dir,
        f"WITH {GAP_SESSIONS} SELECT category, user_id, session_start FROM sessions",
    )
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row[3] < math.inf for row in result)


def test_next_product_prediction_beats_popularity_baseline(spark, data_dir):
    query = f"""
        SELECT category, lag(product) OVER w AS source, product, event_time < '{CUTOFF}' FROM ({COMPLETE_EVENTS})
        WINDOW w AS (PARTITION BY category, user_id ORDER BY event_time, product)
        QUALIFY source <> product AND epoch(event_time - lag(event_time) OVER w) < 300"""
    switches = fetch_sql_rows(data_dir, query)
    train_switches, test_switches = (
        [row[:3] for row in switches if row[3] == is_train]
        for is_train in (True, False)
    )
    predictions = defaultdict(list)
    for category, product, rank, target in sorted(
        collect_rows(learning.next_product_prediction(spark, data_dir))
    ):
        assert target not in [product, *predictions[category, product]]
        predictions[category, product].append(target)
        assert rank == len(predictions[category, product]) <= 3
    assert set(predictions) == {switch[:2] for switch in train_switches}

    eval_switches = [switch for switch in test_switches if switch[:2] in predictions]
    if len(eval_switches) >= 1000:
        popular_targets = defaultdict(list)
        for (category, target), _ in Counter(
            sorted((category, target) for category, _, target in train_switches)
        ).most_common():
            popular_targets[category].append(target)
        hits = sum(
            target in predictions[category, source]
            for category, source, target in eval_switches
        )
        assert hits >= 1.3 * sum(
            target in popular_targets[category][:3]
            for category, _, target in eval_switches
        )


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, data_dir
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(set)
    query = f"SELECT user_id, category, product, event_time < '{CUTOFF}' FROM ({COMPLETE_EVENTS})"
    for user, category, product, is_train in fetch_sql_rows(data_dir, query):
        (train_items if is_train else test_items)[user].add((category, product))
    popular = [
        item
        for item, _ in Counter(
            sorted(item for items in train_items.values() for item in items)
        ).most_common()
    ]
    known_items = set(popular)
    for user, rank, category, product in sorted(
        collect_rows(learning.product_recommendations(spark, data_dir))
    ):
        recommended[user].add((category, product))
        assert rank == len(recommended[user])
    assert set(recommended) <= set(train_items)
    for user, seen in train_items.items():
        assert recommended[user] <= known_items - seen
        assert len(recommended[user]) == min(10, len(known_items - seen))

    relevant_items = {
        user: new_items
        for user in train_items
        if (new_items := (test_items[user] - train_items[user]) & known_items)
    }
    if len(relevant_items) >= 200:
        baseline = {
            user: [item for item in popular if item not in train_items[user]][:10]
            for user in relevant_items
        }
        hits, baseline_hits = (
            sum(
                not new_items.isdisjoint(top_items[user])
                for user, new_items in relevant_items.items()
            )
            for top_items in (recommended, baseline)
        )
        assert hits >= 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, small_dir):
    events = inputs.events(spark, small_dir)
    seen = defaultdict(set)
    for user, *item in fetch_sql_rows(
        small_dir, f"SELECT user_id, category, product FROM ({COMPLETE_EVENTS})"
    ):
        seen[user].add(tuple(item))
    user_counts = Counter(item for items in seen.values() for item in items)
    category_totals = Counter(category for category, _ in user_counts.elements())
    affinities = collect_rows(
        recommendations.compute_product_affinities(events),
        "category",
        "product",
        "next_product",
        "strength",
    )
    expected = []
    for user, items in seen.items():
        seen_per_category = Counter(category for category, _ in items)
        score = {
            item: seen_per_category[item[0]]
            * user_counts[item]
            / category_totals[item[0]]
            for item in user_counts
        }
        for category, product, target, strength in affinities:
            if (category, product) in items:
                score[category, target] += 3 * strength
        ranking = sorted(
            (-round(score[item], 9), -user_counts[item], item)
            for item in user_counts.keys() - items
        )
        expected += [
            (user, rank, *item) for rank, (*_, item) in enumerate(ranking[:10], 1)
        ]
    assert_same_rows(collect_rows(recommendations.recommend(events)), expected)


def test_popular_product_affinities_are_not_shuffled_per_user(spark, tmp_path):
    users = [f"u{i:04}" for i in range(1000)]
    events = make_clicks_df(
        spark,
        [
            event
            for user in users
            for event in (click(0, "hit", user), click(1, user, user))
        ],
    )
    with work_done(spark, tmp_path / "log") as metrics:
        recommended = collect_rows(recommendations.recommend(events))
    expected_products = {
        user: [other for other in users[:11] if other != user][:10] for user in users
    }
    assert sorted(recommended) == [
        (user, rank, "c", name)
        for user in users
        for rank, name in enumerate(expected_products[user], 1)
    ]
    assert metrics["shuffled_rows"] < 100 * len(users)


def test_recommendations_are_exact_across_tiles_and_long_affinity_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "TILE_TOUCHES", 1500)
    monkeypatch.setattr(recommendations, "TILE_TIES", 3000)
    rng = random.Random(5)
    catalogue = [f"p{i}" for i in range(400)]
    weights = [1 / popularity_rank for popularity_rank in range(1, 401)]
    user_views = {
        f"u{user}": rng.choices(catalogue, weights, k=rng.choice([1, 2, 5, 30]))
        for user in range(600)
    }
    user_views["crawler"] = catalogue[:-3]
    events = make_clicks_df(
        spark,
        [
            click(*view, user)
            for user, views in user_views.items()
            for view in enumerate(views)
        ],
    )
    user_counts = Counter(name for views in user_views.values() for name in set(views))
    affinities = defaultdict(dict)
    for source, target, strength in collect_rows(
        recommendations.compute_product_affinities(events),
        "product",
        "next_product",
        "strength",
    ):
        affinities[source][target] = 3 * strength
    expected = []
    total_interactions = user_counts.total()
    for user, seen in zip(user_views, map(set, user_views.values())):
        score = Counter(
            {
                name: len(seen) * user_counts[name] / total_interactions
                for name in user_counts
            }
        )
        for source in seen:
            score.update(affinities[source])
        ranking = sorted(
            (-round(score[name], 9), -user_counts[name], name)
            for name in user_counts.keys() - seen
        )
        expected += [
            (user, rank, "c", name) for rank, (*_, name) in enumerate(ranking[:10], 1)
        ]
    assert_same_rows(collect_rows(recommendations.recommend(events)), expected)


def test_recommendations_fall_back_when_category_is_exhausted(spark):
    interactions = [
        ("narrow", "c", "A"),
        ("all", "c", "A"),
        ("all", "d", "B"),
        ("all", "d", "C"),
        ("other", "d", "C"),
    ]
    events = make_clicks_df(
        spark,
        [click(0, product, user, category) for user, category, product in interactions],
    )
    expected = [
        ("narrow", 1, "d", "C"),
        ("narrow", 2, "d", "B"),
        ("other", 1, "d", "B"),
        ("other", 2, "c", "A"),
    ]
    assert sorted(collect_rows(recommendations.recommend(events))) == expected


def test_score_forecast_beats_latest_score_baseline(spark, data_dir):
    records = sorted(
        fetch_sql_rows(
            data_dir,
            UNIQUE_RECORDS_TEMPLATE.format(
                snapshot="(FROM scores_new WHERE score NOTNULL)"
            ),
        )
    )
    latest = {user: score for user, date, score in records if str(date) < CUTOFF}
    result = collect_rows(learning.score_forecast(spark, data_dir))
    assert sorted(row[:3] for row in result) == [
        row for row in records if str(row[1]) >= CUTOFF and row[0] in latest
    ]
    assert all(math.isfinite(row[3]) for row in result)
    if len(result) >= 1000:
        error = statistics.median(
            abs(predicted - score) for _, _, score, predicted in result
        )
        assert error < statistics.median(
            abs(latest[user] - score) for user, _, score, _ in result
        )


def test_score_forecast_is_robust_to_outliers_and_ignores_future_scores(spark):
    scores_df = scores(
        spark, [(1, 1, 100), (1, 2, 100), (1, 3, 2**31 - 1), (1, 30, 10**6), (2, 30, 5)]
    )
    [(user, predicted)] = collect_rows(
        forecast_scores(scores_df, "2023-11-01"), "user_id", "predicted"
    )
    assert user == 1 and 100 <= predicted <= 150
