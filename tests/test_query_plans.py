"""Test the physical plan properties that determine how queries scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from clickweave.operators.breaks import change_sessions, sessionize_on_change
from clickweave.operators.sessions import sessionize
from clickweave.operators.snapshots import mark_latest
from clickweave.plans.catalog import QUERIES
from clickweave.sources.scratch import materialize
from tests.support import collect_rows, spark_settings

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_event_time", 0),
        ("sample_user_sessions", 2),
        ("late_event_session_delta", 2),
        ("avg_session_duration", 3),
        ("session_gap_sensitivity", 3),
        ("session_funnel", 3),
        ("product_time_spent", 4),
    ],
)
def test_query_scans_events_once_without_python_udfs(plan, name, shuffles):
    plan_text = plan(name)
    assert (
        count_plan_operators(plan_text, "Scan"),
        count_plan_operators(plan_text, "Exchange"),
    ) == (1, shuffles)
    assert not re.search("SinglePartition|Python|Pandas|Join", plan_text)


def test_session_reports_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("median_session_duration")
    assert (
        "ReadSchema: struct<category:string,user_id:string,event_time:timestamp_ntz>"
        in plan_text
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan_text


@pytest.mark.parametrize(
    "name", ["sessionize_gap", "sessionize_product_change", "products_viewed_together"]
)
def test_range_and_pair_conditions_become_equi_joins(plan, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan(name))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("sessionize_product_change", 5), ("session_analysis_job", 20)],
)
def test_total_shuffle_count_across_steps(
    spark, small_dir, monkeypatch, capsys, name, shuffles
):
    steps = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        steps.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        steps.append(QUERIES[name](spark, small_dir))
        for step in steps:
            step.explain("formatted")
    assert count_plan_operators(capsys.readouterr().out, "Exchange") == shuffles


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert count_plan_operators(plan("top_products_by_time"), "WindowGroupLimit") == 2


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_counts.values()) / partition_counts.total()


def make_skewed_log(spark, bot_offset_expr):
    """Build an event log in which a single bot generates half of the events."""
    return materialize(
        spark.range(0, 160_000, numPartitions=16).selectExpr(
            "'c' AS category",
            "if(id % 2 = 0, 'robot', string(id % 2000)) AS user_id",
            "string(hash(id)) AS product",
            f"timestamp_ntz '2023-10-09' + INTERVAL 1 SECOND * if(id % 2 = 0, {bot_offset_expr}, id) AS event_time",
        )
    )


def test_bot_product_sessions_are_distributed_across_partitions(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            get_max_partition_share(change_sessions(make_skewed_log(spark, "id * 10")))
            < 0.2
        )


def test_heavily_duplicated_events_are_expanded_across_partitions(spark):
    events = make_skewed_log(spark, "0").withColumn("product", lit("A"))
    with spark_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        enriched = sessionize_on_change(events)
        assert (
            get_max_partition_share(enriched) < 0.2
            and enriched.count() == events.count()
        )


@pytest.mark.parametrize(
    "operator", [sessionize, lambda events: mark_latest(events, date="event_time")]
)
def test_join_on_skewed_timestamp_is_distributed_across_partitions(spark, operator):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with spark_settings(spark, scaled_down_conf):
        assert get_max_partition_share(operator(make_skewed_log(spark, "0"))) < 0.2
