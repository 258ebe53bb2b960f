"""Iterative algorithms on edge lists. Each step is a join and an aggregation, so graphs need not fit in one task."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from clickweave.operators.nulls import null_safe_join
from clickweave.sources.scratch import materialize

# Query planning slows down as plans get deeper, so materialize after this many steps to truncate the lineage.
_STEPS_PER_PLAN = 10


def propagate(edges: DataFrame, values: DataFrame, steps: int) -> DataFrame:
    """Iterate ``value(target) = sum(weight * value(source) + constant)`` over each node's incoming edges.

    ``edges`` has ``source``, ``target``, ``weight`` and ``constant``; ``values`` has ``node`` and ``value``.
    Nodes without an incoming edge are dropped; add a zero-weight self-loop to retain them.
    """
    # Nodes can be long strings, so iterate on numeric IDs. Materializing the IDs keeps them stable across retries.
    nodes = materialize(values.withColumn("id", monotonically_increasing_id()))
    for endpoint in ("source", "target"):
        ids = nodes.select(col("node").alias(endpoint), "id")
        edges = (
            edges.join(ids, endpoint).drop(endpoint).withColumnRenamed("id", endpoint)
        )
    edges = materialize(edges)

    state = nodes.select(col("id").alias("source"), "value")
    for step in range(steps):
        if step and step % _STEPS_PER_PLAN == 0:
            state = materialize(state)
        # The null-safe join reshuffles the state; otherwise Spark would not split a hub node's skewed partition.
        messages = null_safe_join(edges, state, ["source"])
        new_value = F.sum(col("weight") * col("value") + col("constant"))
        state = messages.groupBy(col("target").alias("source")).agg(
            new_value.alias("value")
        )
    return (
        nodes.drop("value")
        .join(state.withColumnRenamed("source", "id"), "id")
        .select("node", "value")
    )


def connected_components(
    links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each non-root ``node`` of the undirected edges ``(a, b)`` to ``root``, the smallest node in its component.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. They never increase the edge count and shorten paths geometrically.
    ``checkpoint`` materializes each step.
    """
    oriented_edges = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = checkpoint(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint(
            _small_star(_large_star(edges, checkpoint(_lowest_neighbours(edges))))
        )
    return edges


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    # A large component skews the join on its root. With a materialized table, Spark can broadcast or split the join.
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_lowest_neighbours(edges), "node")
    larger_endpoint = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        larger_endpoint.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("end", "upper")
    )
    violation_flags = endpoints.groupBy("end").agg(
        (bool_or("upper") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
