"""Tests for streaming jobs, covering when results are emitted and idempotency across restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from clickweave.jobs.click_ingest import ClickStore
from clickweave.plans import stream_runs
from clickweave.plans.job_runs import CLICK_INGEST_JOB_SQL
from clickweave.plans.score_reports import EXPORT_CHANGELOG_SQL
from clickweave.sources.table import Table
from clickweave.sources.warehouse import TABLES, read_table
from clickweave.streaming import conversions, exports, scores, sessions
from clickweave.streaming.click_files import watch_click_files
from clickweave.streaming.clicks import active_users, deduplicate
from clickweave.streaming.inbox import close_inbox, read_inbox, replay
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    collect_session_bounds,
    click,
    make_clicks_df,
    collect_rows,
    with_file_numbers,
    work_done,
    write_csv_files,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends clicks to the inbox (or closes it if none are given), then runs a job once."""
    inbox = str(tmp_path / "inbox")

    def run_job(job, *clicks):
        if clicks:
            make_clicks_df(spark, clicks).coalesce(1).write.mode("append").parquet(
                inbox
            )
        else:
            close_inbox(spark, inbox)
        return job(
            read_inbox(spark, inbox, TABLES["click_events"]), str(tmp_path / "out")
        )

    return run_job


@pytest.mark.parametrize("job", [sessions.emit_sessions, sessions.enrich_events])
def test_session_stays_open_while_late_events_can_extend_it(feed, job):
    max_clock_skew_click = click(7499, user="ahead", received=3899)
    assert (
        collect_session_bounds(feed(job, click(0), click(598), max_clock_skew_click))
        == []
    )
    assert collect_session_bounds(feed(job, click(299, received=3899))) == []
    assert collect_session_bounds(feed(job, click(9000, user="later"))) == [(0, 598)]
    assert collect_session_bounds(feed(job)) == [(0, 598), (7499, 7499), (9000, 9000)]


@pytest.mark.parametrize("job", [sessions.emit_sessions, deduplicate])
def test_initial_watermark_keeps_pre_epoch_events(feed, job):
    feed(job, click(-2 * 10**9))
    assert feed(job).count() == 1


def test_dedup_emits_immediately_and_evicts_expired_state(spark, feed, tmp_path):
    assert (
        feed(deduplicate, click(0.5), click(0.5), click(7200, received=3600)).count()
        == 2
    )
    late_clicks = (
        click(0.5, received=3600.5),
        click(0.5, received=3601),
        click(None, received=3601),
    )
    assert feed(deduplicate, *late_clicks, click(0.6, received=3600.5)).count() == 3
    assert feed(deduplicate, click(50_000)).count() == 4
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/rejected")), late_clicks[1:]
    )
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/checkpoints/events")
        .count()
        == 1
    )


def test_active_users_emits_immediately_and_updates_on_late_events(feed):
    assert sorted(collect_rows(feed(active_users, click(59)))) == [
        ("c", time_at(60 * minute), 1, 1) for minute in range(1, 6)
    ]
    updated_df = feed(
        active_users, click(0, received=3000), click(60, user="v", received=3000)
    )
    expected = [
        ("c", time_at(60), 2, 1),
        *(("c", time_at(60 * minute), 3, 2) for minute in range(2, 6)),
        ("c", time_at(360), 1, 1),
    ]
    assert sorted(collect_rows(updated_df)) == expected


def test_late_event_splits_open_product_session(feed):
    assert (
        collect_rows(feed(sessions.rank_products, click(0), click(100), click(200)))
        == []
    )
    ranking_df = feed(
        sessions.rank_products, click(150, "B", received=3700), click(9000, "C")
    )
    assert sorted(collect_rows(ranking_df)) == [("c", 1, "A", 100), ("c", 2, "B", 0)]


def test_continuous_product_session_buffers_only_last_hour(spark, feed, tmp_path):
    pending_table = Table(spark, f"{tmp_path}/out/pending")
    pending_counts = []
    products = {0: "first", 100: None}
    for start in (0, 10_000, 20_000):
        times = range(start, start + 10_000, 100)
        assert (
            collect_rows(
                feed(
                    sessions.rank_products,
                    *(click(time, products.get(time, "A")) for time in times),
                )
            )
            == []
        )
        pending_counts.append(pending_table.read().count())
    assert pending_counts == [39 + 3] * 3
    ranking_df = feed(
        sessions.rank_products, click(26_350, "B", received=29_900), click(90_000, "C")
    )
    expected = [("A", 26_300 + 3500), (None, 26_300), ("first", 26_300), ("B", 0)]
    assert sorted(collect_rows(ranking_df)) == [
        ("c", rank, *total) for rank, total in enumerate(expected, 1)
    ]


@pytest.mark.parametrize(
    ("job", "source", "last_table", "sql"),
    [
        (deduplicate, "click_events", "events", stream_runs.STREAM_CLICK_DEDUP_SQL),
        (active_users, "click_events", "presence", stream_runs.STREAM_ACTIVE_USERS_SQL),
        (
            sessions.enrich_events,
            "click_events",
            "events",
            stream_runs.STREAM_SESSION_ENRICH_SQL,
        ),
        (
            sessions.count_bands,
            "click_events",
            "bands",
            stream_runs.STREAM_DURATION_BUCKETS_SQL,
        ),
        (
            sessions.rank_products,
            "click_events",
            "pending",
            stream_runs.STREAM_TOP_PRODUCTS_SQL,
        ),
        (
            scores.track_latest_scores,
            "score_changes",
            "latest",
            stream_runs.STREAM_LATEST_SCORE_SQL,
        ),
        (
            scores.compact_changes,
            "score_changes",
            "scores",
            stream_runs.STREAM_SCORE_UPSERT_SQL,
        ),
        (
            conversions.follow_views,
            "click_events",
            "pending",
            stream_runs.STREAM_VIEW_CONVERSION_SQL,
        ),
    ],
    ids=["dedup", "gauge", "enrich", "bands", "ranking", "latest", "upsert", "views"],
)
def test_job_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, fail_commit, job, source, last_table, sql
):
    stream = replay(
        read_table(spark, odd_dir, source),
        f"{tmp_path}/inbox",
        batches=5,
        close=source == "click_events",
    )
    for commit, fail_after_commit in [("0000000001", False), ("0000000002", True)]:
        fail_commit(f"out/{last_table}/commits/{commit}", fail_after_commit)
        with pytest.raises(StreamingQueryException, match="stopped at"):
            job(stream, f"{tmp_path}/out")
        assert spark.streams.active == []
    assert_matches_sql(job(stream, f"{tmp_path}/out"), odd_dir, sql)


def test_file_watcher_loads_each_file_exactly_once(
    spark, odd_dir, tmp_path, fail_commit
):
    output_dir = f"{tmp_path}/out"
    source = write_csv_files(odd_dir, "click_lines", tmp_path / "in", "file_id = 11")
    assert watch_click_files(spark, source, output_dir).count() == 1
    write_csv_files(odd_dir, "click_lines", tmp_path / "in", "file_id <> 11")
    fail_commit("accounts/commits")
    with pytest.raises(StreamingQueryException, match="stopped at"):
        watch_click_files(spark, source, output_dir)
    file_stats = sorted(
        collect_rows(with_file_numbers(watch_click_files(spark, source, output_dir)))
    )
    outcomes_df = with_file_numbers(ClickStore(spark, output_dir).outcomes())
    assert_matches_sql(outcomes_df, odd_dir, CLICK_INGEST_JOB_SQL)
    assert (
        sum(rejected + loaded for _, _, rejected, loaded, *_ in file_stats)
        == outcomes_df.count()
    )
    assert file_stats[3:] == [(13, 1, 0, 0, None, None)]


@pytest.mark.parametrize("exports_per_batch", [1, 4])
def test_each_delta_is_published_exactly_once(
    spark, odd_dir, tmp_path, fail_commit, exports_per_batch
):
    inbox = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/out"
    exports_df = read_table(spark, odd_dir, "score_exports")
    exports.deliver_exports(exports_df.filter("export_date <= '2023-11-02'"), inbox)
    assert (
        exports.publish_deltas(spark, inbox, output_dir, exports_per_batch).count() == 2
    )
    exports.deliver_exports(exports_df.filter("export_date > '2023-11-02'"), inbox)
    fail_commit("latest/commits")
    with pytest.raises(StreamingQueryException, match="stopped at"):
        exports.publish_deltas(spark, inbox, output_dir, exports_per_batch)
    counts_df = exports.publish_deltas(spark, inbox, output_dir, exports_per_batch)
    assert_matches_sql(counts_df, odd_dir, stream_runs.STREAM_SNAPSHOT_DELTA_SQL)
    assert_matches_sql(
        Table(spark, f"{output_dir}/deltas").read(), odd_dir, EXPORT_CHANGELOG_SQL
    )


@pytest.mark.parametrize(
    "job", [deduplicate, active_users, sessions.emit_sessions, sessions.enrich_events]
)
def test_job_starts_with_empty_inbox(spark, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    assert (
        collect_rows(
            job(
                read_inbox(spark, f"{tmp_path}/inbox", TABLES["click_events"]),
                f"{tmp_path}/out",
            )
        )
        == []
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = read_inbox(spark, f"{tmp_path}/inbox", TABLES["click_events"])
    events_table = Table(spark, f"{tmp_path}/events")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(deduplicate, stream, str(tmp_path), every="1 second")
        make_clicks_df(spark, [click(0), click(0)]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
        deadline = time.monotonic() + 120
        while not (
            events_table.exists() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        still_running = not future.done()
        for query in spark.streams.active:
            query.stop()
    assert future.result().count() == 1
    assert still_running


def test_job_preserves_caller_spark_conf(spark, feed):
    original_conf = spark.conf.getAll
    feed(sessions.emit_sessions, click(0))
    assert spark.conf.getAll == original_conf


def test_out_of_order_snapshot_fails_job(spark, odd_dir, tmp_path):
    inbox = f"{tmp_path}/inbox"
    exports_df = read_table(spark, odd_dir, "score_exports")
    exports.deliver_exports(exports_df.filter("export_date = '2023-11-02'"), inbox)
    exports.publish_deltas(spark, inbox, f"{tmp_path}/out")
    exports.deliver_exports(exports_df.filter("export_date < '2023-11-02'"), inbox)
    with pytest.raises(StreamingQueryException, match="announced after"):
        exports.publish_deltas(spark, inbox, f"{tmp_path}/out")


def test_pending_events_are_written_once_and_removed_on_session_close(
    spark, feed, tmp_path
):
    pending_table = Table(spark, f"{tmp_path}/out/pending")
    feed(sessions.enrich_events, click(0))
    [first_folder] = pending_table.folders()
    feed(sessions.enrich_events, click(200))
    assert (
        pending_table.folders()[0] == first_folder and pending_table.read().count() == 2
    )
    assert (
        collect_session_bounds(feed(sessions.enrich_events)) == [(0, 200)]
        and pending_table.folders() == []
    )


def test_replay_writes_rows_once_and_streams_them_in_order(spark, tmp_path):
    history_df = make_clicks_df(
        spark, [click(second * 7 % 3000) for second in range(3000)]
    )
    batches = []
    with work_done(spark, tmp_path / "log") as metrics:
        stream = replay(history_df, f"{tmp_path}/inbox", batches=12)
    assert metrics["written_rows"] == 3000 and metrics["shuffled_rows"] < 100
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            sorted(collect_rows(batch_df, "received_at"))
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert len(batches) == 12
    assert [row for batch in batches for row in batch] == [
        (time_at(second),) for second in range(3000)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_product_sessions_closed_within_batch_avoid_extra_shuffle(
    spark, feed, tmp_path
):
    clicks = [click(30 * i, "AB"[i % 2]) for i in range(4000)]
    with work_done(spark, tmp_path / "log") as metrics:
        ranking_df = feed(sessions.rank_products, *clicks)
    assert sorted(collect_rows(ranking_df)) == [("c", 1, "A", 0), ("c", 2, "B", 0)]
    assert metrics["shuffled_rows"] < 4 * len(clicks)


def test_rank_products_scans_batch_and_sessions_at_most_twice_each(
    spark, feed, tmp_path
):
    feed(sessions.rank_products, *(click(second) for second in range(0, 5000, 100)))
    clicks = [click(5000 + 30 * i, "BA"[i % 2]) for i in range(60_000)]
    with work_done(spark, tmp_path / "log") as metrics:
        ranking_df = feed(sessions.rank_products, *clicks)
    assert sorted(collect_rows(ranking_df)) == [("c", 1, "A", 4900), ("c", 2, "B", 0)]
    assert metrics["read_rows"] < 4.5 * len(clicks)


def test_rejected_events_close_product_sessions_with_nulls_and_duplicates(feed):
    assert collect_rows(feed(sessions.rank_products, click(None, received=0))) == []
    null_key_clicks = [click(second, None, None, None) for second in (0.5, 0.5, 100.5)]
    assert collect_rows(feed(sessions.rank_products, *null_key_clicks)) == []
    assert collect_rows(feed(sessions.rank_products, (None,) * 6)) == []
    assert (
        collect_rows(feed(sessions.rank_products, click(None, received=3999.9))) == []
    )
    assert collect_rows(feed(sessions.rank_products, click(0, received=4000))) == [
        (None, 1, None, 100)
    ]
    assert collect_rows(feed(sessions.rank_products)) == [(None, 1, None, 100)]


@pytest.mark.parametrize("stop_at", ["sessions", "totals", "ranking"])
def test_open_product_sessions_survive_failure_before_events_are_buffered(
    feed, fail_commit, stop_at
):
    fail_commit(f"out/{stop_at}/commits", after=True)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        feed(
            sessions.rank_products,
            click(0, "B"),
            *(click(second) for second in range(100, 5000, 100)),
        )
    assert sorted(collect_rows(feed(sessions.rank_products))) == [
        ("c", 1, "A", 4800),
        ("c", 2, "B", 0),
    ]


@pytest.mark.parametrize("stop_at", [None, "pending", "open"])
def test_only_open_session_events_are_buffered_across_batches(
    spark, feed, tmp_path, fail_commit, stop_at
):
    clicks = click(0), click(100), click(100), click(20_000)
    if stop_at:
        fail_commit(f"out/{stop_at}/commits", after=True)
        with pytest.raises(StreamingQueryException, match="stopped at"):
            feed(sessions.enrich_events, *clicks)
    else:
        assert collect_session_bounds(feed(sessions.enrich_events, *clicks)) == [
            (0, 100)
        ]
    assert collect_rows(
        Table(spark, f"{tmp_path}/out/pending").read(), "event_time"
    ) == [(time_at(20_000),)]
    enriched_df = feed(sessions.enrich_events)
    assert (
        collect_session_bounds(enriched_df) == [(0, 100), (20_000, 20_000)]
        and enriched_df.count() == 4
    )


def test_dedup_scales_batches_and_tasks_with_input_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(stream_runs, "STATE_BATCH_ROWS", 2000)
    monkeypatch.setattr(stream_runs, "STATE_TASK_ROWS", 250)
    clicks = [
        click(second, received=second + delay)
        for second in range(0, 60_000, 10)
        for delay in (0, 3000)
    ]
    make_clicks_df(spark, clicks).write.parquet(f"{tmp_path}/click_events.parquet")
    with work_done(spark, tmp_path / "log") as metrics:
        events_df = stream_runs.stream_click_dedup(spark, str(tmp_path))
    assert sorted(collect_rows(events_df)) == [row[:5] for row in clicks[::2]]
    assert metrics["most_rows_in_a_task"] < 350


def test_replay_does_not_modify_spark_conf_shared_across_threads(
    spark, monkeypatch, tmp_path
):
    history_df = make_clicks_df(spark, [click(0), click(10)])
    changed_keys = []
    monkeypatch.setattr(spark.conf, "set", lambda key, value: changed_keys.append(key))
    replay(history_df, f"{tmp_path}/inbox")
    assert changed_keys == [] and spark.read.parquet(f"{tmp_path}/inbox").count() == 2
