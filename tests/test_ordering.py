"""Test skew-resistant row numbering, neighbour lookups and ranking against a plain sort."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from clickweave.operators import ordering
from clickweave.operators.ordering import (
    with_row_sequence,
    with_neighbour,
    with_time_rank,
)
from tests.support import assert_same_rows, time_at, frame, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "whole table"])
@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_row_numbers_are_contiguous_across_blocks(
    spark, monkeypatch, keys, broadcast_blocks
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 50)
    monkeypatch.setattr(ordering, "_BROADCAST_BLOCKS", broadcast_blocks)
    rng = random.Random(1)
    records = [
        (
            rng.choice([None] * 20 + ["hot"] * 30 + ["a", ""]),
            rng.choice([None, *range(30)]),
        )
        for _ in range(500)
    ]
    records = [(key if keys else "all", value) for key, value in records]
    expected = []
    for key in {key for key, _ in records}:
        values = sorted(
            (value for row_key, value in records if row_key == key),
            key=lambda v: -1 if v is None else v,
        )
        expected += [
            (key, value, i + 1, values[i - 1] if i else None)
            for i, value in enumerate(values)
        ]
    numbered = with_row_sequence(
        frame(spark, records, "key string, value int"), keys, ["value"], hot_key_rows=40
    )
    assert_same_rows(
        collect_rows(numbered, "key", "value", "row_position", "previous_row.value"),
        expected,
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "id div 80000 AS key", "id div 80000 AS value"
    )
    numbered = with_row_sequence(duplicates, ["key"], ["value"]).withColumn(
        "task", spark_partition_id()
    )
    positions, partition_ids = zip(*collect_rows(numbered, "row_position", "task"))
    assert sorted(positions) == list(range(1, 80_001))
    assert (
        max(partition_ids.count(partition_id) for partition_id in set(partition_ids))
        <= 30_000
    )


@pytest.mark.parametrize("following", [False, True])
def test_finds_neighbours_across_block_boundaries(spark, following):
    seconds = sorted(random.Random(2).sample(range(3000), 500), reverse=following)
    events = frame(
        spark,
        [(None, time_at(second)) for second in seconds],
        "key string, time timestamp_ntz",
    )
    expected = [(time_at(seconds[0]), None)]
    expected += [
        (time_at(b), time_at(a) if abs(a - b) < 10 else None)
        for a, b in zip(seconds, seconds[1:])
    ]
    paired = with_neighbour(events, ["key"], ["time"], within=10, following=following)
    assert_same_rows(collect_rows(paired, "time", "neighbour.time"), expected)


def test_time_rank_is_dense_across_days(spark):
    ranks = {-2 * 10**9: 1, 0: 2, 31: 3, 59: 4, 60: 5, 86_399: 6, 86_400: 7, 10**7: 8}
    times = frame(
        spark, [(time_at(second),) for second in [*ranks, 0]], "time timestamp_ntz"
    )
    expected = [(time_at(second), ranks[second]) for second in [*ranks, 0]]
    assert_same_rows(collect_rows(with_time_rank(times, "time", "rank")), expected)
