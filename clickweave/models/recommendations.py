"""Item-to-item and per-user product recommendations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    stack,
    struct,
    xxhash64,
)

from clickweave.llm.batches import map_cogrouped_batches
from clickweave.models.tile_ranking import SHOP, best_in_tile
from clickweave.operators.ordering import with_row_sequence, top_n_per_group
from clickweave.operators.products import (
    PRODUCT_KEY,
    filter_complete_events,
    extract_product_switches,
)
from clickweave.sources.scratch import materialize

# Smoothing pseudocount of users. Prevents inflated affinities for products with only one or two switches.
_DOUBTERS = 5

# Approximate tile size: user-product interactions per user block, and edges per slice of target products.
TILE_TOUCHES = 500_000
TILE_TIES = 2_000_000

_TILE = ["category", "block", "slice"]


def compute_product_affinities(
    events: DataFrame, reverse_weight: float = 0.5
) -> DataFrame:
    """Compute the affinity from each product to a ``next_product``, as a ``strength`` that sums to less than 1.

    Each user counts once per direction, so bots carry no extra weight. Users compare products both ways, so a switch
    also counts partially toward the reverse edge. ``left`` flags products with an observed outgoing switch.
    """
    switches = extract_product_switches(events).groupBy(
        "category", "from_product", "to_product"
    )
    user_counts = switches.agg(count_distinct("user_id").cast("double").alias("users"))
    forward = ("from_product", "to_product", "users", lit(True))
    backward = ("to_product", "from_product", col("users") * reverse_weight, lit(False))
    directions = stack(lit(2), *forward, *backward).alias(
        "product", "next_product", "votes", "left"
    )
    edges = (
        user_counts.select("category", directions)
        .groupBy(*PRODUCT_KEY, "next_product")
        .agg(F.sum("votes").alias("votes"), bool_or("left").alias("left"))
    )
    product_window = Window.partitionBy(*PRODUCT_KEY)
    strength = col("votes") / (F.sum("votes").over(product_window) + _DOUBTERS)
    return edges.withColumns(
        {"strength": strength, "left": bool_or("left").over(product_window)}
    ).drop("votes")


def next_products(events: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` most likely next products for each product that users have switched away from."""
    ranked = top_n_per_group(
        compute_product_affinities(events).filter(col("left")),
        PRODUCT_KEY,
        [desc("strength"), "next_product"],
        count,
    )
    return ranked.select(*PRODUCT_KEY, "rank", "next_product")


def recommend(events: DataFrame, count: int = 10, tie_weight: float = 3.0) -> DataFrame:
    """Recommend the top ``count`` products that each user has not interacted with, or all if there are fewer.

    Each product in the user's history distributes a weight of 1 across its category by popularity, and a weight of
    ``tie_weight`` across its related products. Score ties are broken by popularity.

    The ranking is exact and avoids shuffling partial scores: a category's users and edges are cogrouped into tiles,
    which return only each user's top products. Other categories are used only when the user's own are exhausted.
    """
    if tie_weight < 0:
        raise ValueError(f"ties cannot have a negative weight, such as {tie_weight}")
    interactions = materialize(
        filter_complete_events(events).select("user_id", *PRODUCT_KEY).distinct()
    )
    popularity = materialize(
        interactions.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("fans"))
    )
    popularity_ranks = with_row_sequence(
        popularity.withColumn("obscurity", -col("fans")),
        [],
        ["obscurity", *PRODUCT_KEY],
    )
    items = materialize(
        popularity_ranks.select(*PRODUCT_KEY, "fans", col("row_position").alias("item"))
    )
    category_stats = items.groupBy("category").agg(
        F.count("*").alias("stocked"), F.sum("fans").alias("all_fans")
    )
    user_items = (
        interactions.join(items, list(PRODUCT_KEY))
        .groupBy("user_id", "category")
        .agg(collect_list("item").alias("items"))
    )
    history = materialize(user_items.join(category_stats, "category"))

    users, adjacency_lists = _assign_tiles(
        history,
        _build_weighted_edges(compute_product_affinities(events), items),
        category_stats,
    )
    schema = users.select("user_id").schema.add("item", "long").add("score", "double")
    scored = map_cogrouped_batches(
        users,
        adjacency_lists,
        _TILE,
        best_in_tile,
        schema,
        count=count,
        tie_weight=tie_weight,
    )
    candidates = scored.union(_cross_category_fallback(history, items, count))
    ranked = top_n_per_group(candidates, ["user_id"], [desc("score"), "item"], count)
    return ranked.join(items, "item").select("user_id", "rank", *PRODUCT_KEY)


def _build_weighted_edges(affinities: DataFrame, items: DataFrame) -> DataFrame:
    """Build edges from ``item`` to ``target`` ids. The ``weight`` is the affinity, or popularity for ``SHOP`` edges."""
    targets = items.select(
        "category", col("product").alias("next_product"), col("item").alias("target")
    )
    indexed = affinities.join(items, list(PRODUCT_KEY)).join(
        targets, ["category", "next_product"]
    )
    edges = indexed.select(
        "category", "item", "target", col("strength").alias("weight")
    )
    return materialize(
        edges.union(
            items.select("category", lit(SHOP), "item", col("fans").cast("double"))
        )
    )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _assign_tiles(
    history: DataFrame, edges: DataFrame, category_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition each category's users into blocks and targets into slices, replicating both to cover every pair."""
    slices = edges.groupBy("category").agg(
        ceil(F.count("*") / TILE_TIES).alias("slices")
    )
    blocks = category_stats.select(
        "category", ceil(col("all_fans") / TILE_TOUCHES).alias("blocks")
    )
    grid = materialize(slices.join(blocks, "category"))
    extra_tiles = grid.agg(F.sum(col("blocks") * col("slices") - 1)).first()[0] or 0
    n_partitions = extra_tiles + 2 * edges.sparkSession.sparkContext.defaultParallelism

    users = history.join(grid, "category").withColumn(
        "block", pmod(xxhash64("user_id"), "blocks")
    )
    users = users.withColumn("slice", _explode_range("slices")).select(
        *_TILE, "user_id", "items", "all_fans"
    )
    adjacency_lists = (
        edges.join(grid, "category")
        .groupBy("category", "blocks", pmod("target", "slices").alias("slice"), "item")
        .agg(collect_list(struct("target", "weight")).alias("links"))
        .withColumn("block", _explode_range("blocks"))
        .select(*_TILE, "item", "links")
    )
    return users.repartition(n_partitions, *_TILE), adjacency_lists.repartition(
        n_partitions, *_TILE
    )


def _cross_category_fallback(
    history: DataFrame, items: DataFrame, count: int
) -> DataFrame:
    """Return enough popular items from other categories to reach ``count`` for users with too few candidates."""
    fallback_users = (
        history.groupBy("user_id")
        .agg(F.sum(size("items")).alias("touched"), F.sum("stocked").alias("stocked"))
        .filter(col("stocked") - col("touched") < count)
    )
    top_item_ids = explode(sequence(lit(1), col("touched") + count)).alias("item")
    candidates = fallback_users.select("user_id", top_item_ids).join(items, "item")
    return candidates.join(history, ["user_id", "category"], "anti").select(
        "user_id", "item", lit(0.0).alias("score")
    )
