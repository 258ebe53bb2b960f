"""Command-line interface. Run ``clickweave <command> --help`` for details on each job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from clickweave.jobs import click_sessions, score_files, score_tables
from clickweave.jobs.click_cleanup import clean_clicks
from clickweave.jobs.click_ingest import ingest_clicks
from clickweave.jobs.csv_profile import profile_csv
from clickweave.jobs.session_analysis import analyse_sessions
from clickweave.jobs.session_export import export_sessions
from clickweave.jobs.session_table import build_session_table
from clickweave.plans.catalog import QUERIES
from clickweave.sources.warehouse import TABLES
from clickweave.streaming import clicks, conversions, exports, inbox, scores, sessions
from clickweave.streaming.click_files import watch_click_files


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a directory of tables. Use the ``list`` command to see available queries."""
    return QUERIES[name](spark, data_dir)


BATCH_JOBS = (
    query,
    analyse_sessions,
    click_sessions.number_events,
    click_sessions.sessionize_records,
    click_sessions.sessionize_distinct,
    profile_csv,
    ingest_clicks,
    clean_clicks,
    export_sessions,
    build_session_table,
    score_files.mark_most_recent,
    score_files.compare_snapshots,
    score_files.ingest_scores,
    score_tables.sync_snapshot,
    score_tables.merge_changes,
    inbox.close_inbox,
)

STREAMING_JOBS = (
    watch_click_files,
    clicks.deduplicate,
    clicks.active_users,
    conversions.follow_views,
    sessions.emit_sessions,
    sessions.enrich_events,
    sessions.count_bands,
    sessions.rank_products,
    scores.compact_changes,
    scores.track_latest_scores,
    exports.publish_deltas,
)

# Maps a streaming job's parameter name to the table its inbox contains.
_INBOX_TABLES = {"deliveries": "click_events", "changes": "score_changes"}


def _add_command(subparsers, job: Callable) -> None:
    """Register a job as a subcommand. Required parameters become positional arguments, and the rest options."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0]
    command = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=summary, description=description
    )
    command.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        flag = f"--{name.replace('_', '-')}"
        if parameter.annotation is SparkSession:
            continue
        if default is parameter.empty:
            type_info = (
                "a folder of Parquet files"
                if parameter.annotation is DataFrame
                else None
            )
            choices = QUERIES if (job, name) == (query, "name") else None
            command.add_argument(name, metavar=name, help=type_info, choices=choices)
        elif isinstance(default, tuple):
            command.add_argument(
                flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
            )
        else:
            type_info = (
                get_args(parameter.annotation)[0] if default is None else type(default)
            )
            command.add_argument(
                flag, type=type_info, default=default, help="default: %(default)s"
            )
    command.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    command.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=30,
        help="without --save, print so many rows",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="clickweave", description="Clickstream sessions and snapshot deltas."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        _add_command(subparsers, job)
    return parser


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
):
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    if args.job in STREAMING_JOBS:
        return inbox.read_inbox(spark, value, TABLES[_INBOX_TABLES[parameter.name]])
    return spark.read.parquet(value)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Cluster configuration comes from ``spark-submit`` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    spark = SparkSession.builder.appName(
        f"clickweave {args.job.__name__}"
    ).getOrCreate()
    parameters = inspect.signature(args.job).parameters.values()
    result_df = args.job(
        *(_resolve_argument(spark, args, parameter) for parameter in parameters)
    )
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(args.show, truncate=40)
