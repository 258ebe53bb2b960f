"""Integration tests for batch jobs on real files, including failure recovery and reruns."""

import random
from datetime import datetime

import pytest

from clickweave.jobs import click_sessions, score_files, score_tables
from clickweave.jobs.click_cleanup import clean_clicks
from clickweave.jobs.click_ingest import ingest_clicks
from clickweave.jobs.csv_profile import profile_csv
from clickweave.jobs.session_analysis import analyse_sessions
from clickweave.jobs.session_export import export_sessions
from clickweave.jobs.session_table import SessionTable, build_session_table
from clickweave.plans import job_runs
from clickweave.sources.table import LoadConflictError, Table
from clickweave.sources.warehouse import TABLES, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    collect_session_bounds,
    click,
    make_clicks_df,
    day,
    frame,
    collect_rows,
    scores,
    with_file_numbers,
    write_csv_files,
)

WEEK_SECONDS = 7 * 86_400


@pytest.fixture(scope="module")
def click_files(odd_dir, tmp_path_factory):
    return write_csv_files(
        odd_dir, "click_lines", tmp_path_factory.mktemp("clicks"), line_end="\r\n"
    )


@pytest.fixture(scope="module")
def score_folder(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("scores")
    for side in ("old", "new"):
        write_csv_files(
            odd_dir, "score_lines", folder / f"side={side}", f"side = '{side}'"
        )
    return str(folder)


def test_session_analysis_writes_events_and_reports(
    spark, odd_dir, click_files, tmp_path
):
    assert_matches_sql(
        analyse_sessions(spark, click_files, str(tmp_path)),
        odd_dir,
        job_runs.SESSION_ANALYSIS_JOB_SQL,
    )
    query = "SELECT count(*), count(session_id), count(DISTINCT session_end), max(session_id) FROM {}_session_events"
    for session_type in ("gap", "product"):
        [(event_count, sessionized_count, distinct_end_count, max_session_id)] = (
            collect_rows(spark.sql(query.format(session_type)))
        )
        assert (
            event_count
            == sessionized_count
            == Table(spark, f"{tmp_path}/{session_type}_session_events").read().count()
        )
        assert distinct_end_count == max_session_id
    reports = ("mean_durations", "median_durations", "duration_bands", "top_products")
    assert all(Table(spark, f"{tmp_path}/{name}").exists() for name in reports)


def test_number_events_registers_input_view(spark, odd_dir, click_files):
    numbered = click_sessions.number_events(spark, click_files)
    assert_matches_sql(numbered, odd_dir, job_runs.EVENT_SEQUENCE_JOB_SQL)
    assert (
        spark.sql("SELECT userId, eventTime FROM raw_clicks").count()
        == numbered.count()
    )


def test_sessionize_jobs_match_reference_sql(spark, odd_dir, click_files):
    assert_matches_sql(
        click_sessions.sessionize_records(spark, click_files),
        odd_dir,
        job_runs.TYPED_SESSION_JOB_SQL,
    )
    distinct = click_sessions.sessionize_distinct(spark, click_files)
    assert_matches_sql(distinct, odd_dir, job_runs.AGGREGATE_SESSION_JOB_SQL)


def test_mark_most_recent_and_compare_snapshots_match_reference_sql(
    spark, odd_dir, score_folder
):
    assert_matches_sql(
        score_files.mark_most_recent(spark, score_folder, "old"),
        odd_dir,
        job_runs.MOST_RECENT_JOB_SQL,
    )
    for old_path, new_path in [
        (score_folder, score_folder),
        (f"{score_folder}/side=old", f"{score_folder}/side=new"),
    ]:
        assert_matches_sql(
            score_files.compare_snapshots(spark, old_path, new_path),
            odd_dir,
            job_runs.SNAPSHOT_DELTA_JOB_SQL,
        )


def test_click_ingest_resumes_after_failed_quarantine_commit(
    spark, odd_dir, click_files, tmp_path, fail_commit
):
    fail_commit("quarantine/commits")
    with pytest.raises(OSError, match="stopped"):
        ingest_clicks(spark, click_files, str(tmp_path))
    for _ in range(2):
        result = ingest_clicks(spark, click_files, str(tmp_path))
        assert_matches_sql(
            with_file_numbers(result), odd_dir, job_runs.CLICK_INGEST_JOB_SQL
        )
    quarantined = collect_rows(
        Table(spark, f"{tmp_path}/quarantine").read(), "line_text", "reason"
    )
    assert ("upstream timed out", "field_count") in quarantined
    assert "2023-10-10" in Table(spark, f"{tmp_path}/events").partitions()


def test_score_ingest_overwrites_outputs(spark, odd_dir, score_folder, tmp_path):
    expected_sql = (
        f"FROM ({job_runs.SCORE_INGEST_JOB_SQL}) WHERE side IN ('old', 'new')"
    )
    for _ in range(2):
        result = score_files.ingest_scores(spark, score_folder, str(tmp_path))
        assert_matches_sql(with_file_numbers(result), odd_dir, expected_sql)
    assert Table(spark, f"{tmp_path}/snapshots").partitions() == ["new", "old"]


def test_score_ingest_requires_side_partitions(spark, score_folder, tmp_path):
    with pytest.raises(ValueError, match="side=old"):
        score_files.ingest_scores(spark, f"{score_folder}/side=new", str(tmp_path))


def test_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic text built from the characters and tokens that CSV writers and readers treat specially.
    rng, tokens = random.Random(6), [
        *',"\\\n\r\t #\0a﻿\U0001f33f',
        "\r\n",
        '""',
        "null",
    ]
    texts = [
        *tokens,
        "x" * 50_000,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)),
    ]
    events = make_clicks_df(spark, [click(0, text, text, text, text) for text in texts])
    exported = collect_rows(
        export_sessions(events, str(tmp_path)),
        "category",
        "product",
        "user_id",
        "event_type",
    )
    assert_same_rows(exported, [(text or None,) * 4 for text in texts])


def test_export_partitions_by_session_start_day_and_overwrites_output(spark, tmp_path):
    export_sessions(make_clicks_df(spark, [click(WEEK_SECONDS)]), str(tmp_path))
    exported = export_sessions(
        make_clicks_df(spark, [click(86_399), click(86_401)]), str(tmp_path)
    )
    assert collect_rows(exported, "session_day") == [(day(1),)] * 2
    assert (
        collect_rows(spark.read.csv(f"{tmp_path}/sessions", header=True), "session_day")
        == [(day(1),)] * 2
    )
    [file] = tmp_path.glob("sessions/session_day=*/*.csv")
    assert file.read_text().startswith(
        "category,product,user_id,event_time,event_type,session_start,session_end\n"
    )


def test_late_event_merges_stored_sessions_across_week_partitions(spark, tmp_path):
    sessions = SessionTable(spark, str(tmp_path))
    sessions.add(
        make_clicks_df(
            spark,
            map(click, [WEEK_SECONDS - 200, WEEK_SECONDS + 200, 5 * WEEK_SECONDS]),
        ),
        "2023-11-13",
    )
    unaffected_folders = sessions.table.folders([day(36)])
    for _ in range(2):
        sessions.add(make_clicks_df(spark, [click(WEEK_SECONDS + 10)]), "2023-11-20")
    merged_session = (
        time_at(WEEK_SECONDS - 200),
        time_at(WEEK_SECONDS + 200),
        3,
        day(36),
        day(43),
    )
    expected = [
        merged_session,
        (time_at(5 * WEEK_SECONDS), time_at(5 * WEEK_SECONDS), 1, day(36), day(36)),
    ]
    assert_same_rows(
        collect_rows(sessions.read().drop("category", "user_id")), expected
    )
    assert sessions.table.folders([day(36)]) == unaffected_folders


def test_load_extends_session_started_weeks_earlier(spark, tmp_path):
    sessions = SessionTable(spark, str(tmp_path))
    sessions.add(
        make_clicks_df(spark, map(click, range(0, 2 * WEEK_SECONDS + 90_001, 200))),
        "2023-10-23",
    )
    sessions.add(
        make_clicks_df(spark, [click(2 * WEEK_SECONDS + 90_299)]), "2023-10-30"
    )
    assert collect_session_bounds(sessions.read()) == [(0, 2 * WEEK_SECONDS + 90_299)]


def test_load_handles_minimum_timestamp(spark, tmp_path):
    sessions = SessionTable(spark, str(tmp_path))
    min_offset = (datetime.min - time_at(0)).total_seconds()
    sessions.add(make_clicks_df(spark, [click(min_offset)]), "2023-10-23")
    sessions.add(make_clicks_df(spark, [click(min_offset + 5)]), "2023-10-30")
    assert collect_session_bounds(sessions.read()) == [(min_offset, min_offset + 5)]


def test_session_table_resumes_after_failed_load(
    spark, small_dir, tmp_path, fail_commit
):
    events = read_table(spark, small_dir, "click_events")
    fail_commit(f"{tmp_path}/commits/0000000002")
    with pytest.raises(OSError, match="stopped"):
        build_session_table(events, str(tmp_path))
    assert len(Table(spark, str(tmp_path)).loads()) == 2
    resumed = build_session_table(events, str(tmp_path))
    assert_matches_sql(resumed, small_dir, job_runs.SESSION_TABLE_INCREMENTAL_JOB_SQL)


def test_failed_sync_keeps_old_snapshot_and_delta_merge_is_idempotent(
    spark, odd_dir, tmp_path, fail_commit
):
    old, new = (
        read_table(spark, odd_dir, name) for name in ("scores_old", "scores_new")
    )
    target = Table(spark, f"{tmp_path}/scores", "score_week")
    fail_commit("scores/commits/0000000001")
    with pytest.raises(OSError, match="stopped"):
        score_tables.sync_snapshot(old, new, str(tmp_path))
    assert set(collect_rows(target.read(), "last_action")) == {("unchanged",)}
    assert_matches_sql(
        score_tables.sync_snapshot(old, new, str(tmp_path)),
        odd_dir,
        job_runs.SNAPSHOT_SYNC_JOB_SQL,
    )
    score_tables.merge_delta(target, Table(spark, f"{tmp_path}/delta").read())
    assert_matches_sql(
        target.read().drop("score_week"), odd_dir, job_runs.SNAPSHOT_SYNC_JOB_SQL
    )


def test_later_sync_reinserts_deleted_record(spark, tmp_path):
    first_snapshot = scores(spark, [(1, 1, 5)])
    second_snapshot = scores(spark, [(2, 1, 6)])
    score_tables.sync_snapshot(first_snapshot, second_snapshot, str(tmp_path))
    synced = score_tables.sync_snapshot(second_snapshot, first_snapshot, str(tmp_path))
    assert sorted(collect_rows(synced.drop("score_date"))) == [
        (1, 5, "inserted"),
        (2, 6, "deleted"),
    ]


def test_merge_changes_resumes_after_failed_load(spark, odd_dir, tmp_path, fail_commit):
    snapshot, changes = (
        read_table(spark, odd_dir, name) for name in ("scores_new", "score_changes")
    )
    fail_commit("scores/commits/0000000002")
    with pytest.raises(OSError, match="stopped"):
        score_tables.merge_changes(snapshot, changes, str(tmp_path))
    resumed = score_tables.merge_changes(snapshot, changes, str(tmp_path))
    assert_matches_sql(resumed, odd_dir, job_runs.SCORE_MERGE_JOB_SQL)
    invalid_rows = [
        row
        for row in collect_rows(changes)
        if None in row[1:3] or row[4] not in ("inserted", "updated", "deleted")
    ]
    assert_same_rows(
        collect_rows(Table(spark, f"{tmp_path}/quarantine").read().drop("reason")),
        invalid_rows,
    )


def test_out_of_order_update_does_not_restore_deleted_record(spark, tmp_path):
    changes = [
        (9, 1, day(1), 0, "deleted", time_at(0)),
        (4, 1, day(1), 7, "updated", time_at(WEEK_SECONDS)),
    ]
    snapshot = scores(spark, [(1, 1, 5), (2, 1, 6)])
    merged = score_tables.merge_changes(
        snapshot, frame(spark, changes, TABLES["score_changes"]), str(tmp_path)
    )
    assert collect_rows(merged) == [(2, day(1), 6, None)]


def test_sync_applies_changed_snapshots_and_skips_unchanged_ones(spark, tmp_path):
    for score in (2, 3, 2, 2):
        synced = score_tables.sync_snapshot(
            scores(spark, [(1, 1, 1)]), scores(spark, [(1, 1, score)]), str(tmp_path)
        )
        assert collect_rows(synced, "score") == [(score,)]
    assert collect_rows(
        Table(spark, f"{tmp_path}/delta").read(), "old_score", "new_score"
    ) == [(3, 2)]


def test_click_ingest_loads_new_files_and_rejects_modified_files(spark, tmp_path):
    def ingest(name, product):
        (tmp_path / name).write_text(
            f"header\nc,{product},u,2023-10-09 00:00:00,view\n"
        )
        return sorted(
            collect_rows(
                ingest_clicks(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out"), "product"
            )
        )

    assert ingest("first.csv", "A") == [("A",)]
    assert ingest("second.csv", "B") == [("A",), ("B",)]
    with pytest.raises(LoadConflictError, match="first.csv"):
        ingest("first.csv", "C")


def test_additional_rows_for_committed_load_raise_conflict(spark, tmp_path):
    build_session_table(make_clicks_df(spark, [click(0)]), f"{tmp_path}/sessions")
    with pytest.raises(LoadConflictError):
        build_session_table(
            make_clicks_df(spark, [click(0), click(5)]), f"{tmp_path}/sessions"
        )
    changes = frame(
        spark,
        [
            (change_no, 1, day(1), change_no, "updated", time_at(0))
            for change_no in (1, 2)
        ],
        TABLES["score_changes"],
    )
    score_tables.merge_changes(
        scores(spark, []), changes.filter("change_no = 1"), f"{tmp_path}/scores"
    )
    with pytest.raises(LoadConflictError):
        score_tables.merge_changes(scores(spark, []), changes, f"{tmp_path}/scores")


def test_profile_csv_matches_columns_by_name_and_reports_invalid_headers(
    spark, tmp_path
):
    contents = {
        "a": "ID,When\n1,2024-02-29\n1,\n\n",
        "b": "when,id\n2024-01-01 10:00:00,x,y",
    }
    contents |= {"c": "note", "d": "k,K\n1"}
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    profile = profile_csv(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out", "feed").drop(
        "source"
    )
    assert sorted(collect_rows(profile)) == [
        ("id", 2, 3, 0, 2, 2, 0, 0),
        ("note", 1, *[0] * 6),
        ("when", 2, 3, 1, 2, 0, 1, 1),
    ]
    assert sorted(collect_rows(spark.sql("SELECT id FROM feed_records"))) == [
        ("1",),
        ("1",),
        ("x",),
    ]
    assert collect_rows(
        Table(spark, f"{tmp_path}/out/unusable_files").read(), "fault"
    ) == [("repeated_name",)]


def test_clean_clicks_uses_most_frequent_spelling_and_is_idempotent(spark, tmp_path):
    events = make_clicks_df(
        spark,
        [
            click(0, name)
            for name in ("cafe\u0301 ", "caf\xe9", "CAF\xc9", " ", "b", "B")
        ],
    )
    cleaned = clean_clicks(events, str(tmp_path))
    assert_same_rows(
        collect_rows(cleaned, "product"), [("caf\xe9",)] * 3 + [(None,), ("B",), ("B",)]
    )
    assert (
        cleaned.filter("changed").count()
        == Table(spark, f"{tmp_path}/replacements").read().count()
        == 4
    )
    assert (
        collect_rows(clean_clicks(cleaned, str(tmp_path)), "changed") == [(False,)] * 6
    )
