"""Tests for the command-line interface."""

import pytest

from clickweave import cli
from clickweave.plans.catalog import QUERIES, QUERY_SQL
from tests.odd_tables import SCORE_HEADER
from tests.support import (
    assert_matches_sql,
    collect_session_bounds,
    click,
    make_clicks_df,
    collect_rows,
)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


@pytest.mark.parametrize("job", [None, *cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_every_command_has_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"] if job else ["--help"])
    assert "usage: clickweave" in capsys.readouterr().out


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "nonsense", "somewhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_query_saves_full_result(spark, small_dir, tmp_path):
    cli.main(["query", "mark_latest_ties", small_dir, "--save", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        small_dir,
        QUERY_SQL["mark_latest_ties"],
    )


def test_compare_snapshots_accepts_custom_keys(spark, tmp_path):
    old_path = tmp_path / "old.csv"
    new_path = tmp_path / "new.csv"
    old_path.write_text(f"{SCORE_HEADER}\n1,2023-10-09,5\n")
    new_path.write_text(f"{SCORE_HEADER}\n1,2023-10-10,6\n")
    cli.main(
        [
            "compare-snapshots",
            str(old_path),
            str(new_path),
            "--keys",
            "user_id",
            "--save",
            f"{tmp_path}/delta",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/delta")) == [(1, 6, "updated")]


def test_streaming_job_processes_inbox(spark, tmp_path, capsys):
    inbox = f"{tmp_path}/inbox"
    make_clicks_df(spark, map(click, [0, 10, 70])).write.parquet(inbox)
    cli.main(["close-inbox", inbox])
    cli.main(["emit-sessions", inbox, f"{tmp_path}/out", "--gap", "60"])
    assert collect_session_bounds(spark.read.parquet(f"{tmp_path}/out/sessions")) == [
        (0, 10),
        (70, 70),
    ]
    assert "2023-10-09 00:01:10" in capsys.readouterr().out
