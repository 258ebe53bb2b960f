"""Graph algorithms on user transitions between the products of a category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from clickweave.operators.graphs import connected_components, propagate
from clickweave.operators.ordering import with_neighbour
from clickweave.operators.products import (
    PRODUCT_KEY,
    filter_complete_events,
    extract_product_switches,
)
from clickweave.schema import GAP_SECONDS, SESSION_KEY
from clickweave.sources.scratch import materialize


def _node(product_column: str | None) -> Column:
    """Build a (product, category) node ID. Passing ``None`` gives the category's virtual node."""
    product = (
        lit(None).cast("string") if product_column is None else col(product_column)
    )
    return struct(product.alias("product"), "category")


def _build_edge(
    source: str | None,
    target: str | None,
    weight: Column | float,
    constant: Column | float = 0.0,
) -> Column:
    fields = {
        "source": _node(source),
        "target": _node(target),
        "weight": lit(weight),
        "constant": lit(constant),
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def compute_product_pagerank(
    switches: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute count-weighted PageRank per category from :func:`~clickweave.operators.products.extract_product_switches`.

    A dangling node (a product with no outgoing edges) distributes its score to all products in its category. One
    virtual node per category accumulates the dangling scores, which requires n edges instead of n squared.
    """
    switch_counts = materialize(
        switches.groupBy("category", "from_product", "to_product").count()
    )
    endpoints = stack(
        lit(2), "from_product", "count", "to_product", lit(0).cast("long")
    ).alias("product", "count")
    products = (
        switch_counts.select("category", endpoints)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("count").alias("departures"))
    )
    is_dangling = col("departures") == 0
    node_count = col("size")
    category_stats = products.groupBy("category").agg(
        count("*").alias("size"), avg(is_dangling.cast("int")).alias("dead_share")
    )
    nodes = materialize(products.join(category_stats, "category"))
    virtual_nodes = nodes.select("category", "dead_share").distinct()

    source_nodes = nodes.select(
        "category",
        col("product").alias("from_product"),
        col("departures").alias("total"),
    )
    target_nodes = nodes.select(
        "category", col("product").alias("to_product"), "departures"
    )
    links = switch_counts.join(source_nodes, ["category", "from_product"]).join(
        target_nodes, ["category", "to_product"]
    )
    edge_weight = damping * col("count") / col("total")
    dangling_fraction = col("dead_share")
    edges = (
        links.select(
            _build_edge("from_product", "to_product", edge_weight).alias("edge")
        )
        .union(
            links.filter(is_dangling).select(
                _build_edge("from_product", None, edge_weight)
            )
        )
        .union(
            nodes.select(
                _build_edge(
                    None, "product", damping / node_count, (1 - damping) / node_count
                )
            )
        )
        .union(
            virtual_nodes.select(
                _build_edge(
                    None,
                    None,
                    damping * dangling_fraction,
                    (1 - damping) * dangling_fraction,
                )
            )
        )
    )
    initial_scores = nodes.select(
        _node("product").alias("node"), (1 / node_count).alias("value")
    )
    scores = propagate(
        edges.select("edge.*"),
        initial_scores.union(virtual_nodes.select(_node(None), dangling_fraction)),
        steps,
    )
    node_scores = scores.select(
        "node.category", "node.product", col("value").alias("score")
    )
    return node_scores.filter(col("product").isNotNull())


def find_product_components(
    events: DataFrame, min_users: int = 2, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return each product's connected component, labelled by its minimum product, and the component size.

    Two products share an edge if at least ``min_users`` users switched between them, in either direction.
    """
    source = _node("from_product")
    target = _node("to_product")
    pairs = extract_product_switches(events, gap).groupBy(
        least(source, target).alias("a"), greatest(source, target).alias("b")
    )
    edges = pairs.agg(count_distinct("user_id").alias("users")).filter(
        col("users") >= min_users
    )
    components = connected_components(edges).select(
        "node.*", col("root.product").alias("group_name")
    )
    component_sizes = components.groupBy("category", "group_name").agg(
        (count("*") + 1).alias("group_size")
    )
    products = filter_complete_events(events).select(*PRODUCT_KEY).distinct()
    with_component = products.join(components, list(PRODUCT_KEY), "left").withColumn(
        "group_name", coalesce("group_name", "product")
    )
    with_size = with_component.join(
        component_sizes, ["category", "group_name"], "left"
    ).fillna({"group_size": 1})
    return with_size.select(*PRODUCT_KEY, "group_name", "group_size")


def compute_cart_reach_probability(
    events: DataFrame, steps: int = 20, goal: str = "cart_add", gap: int = GAP_SECONDS
) -> DataFrame:
    """Compute each product's ``moves`` and the ``probability`` that a random walk from it reaches the cart within ``steps``.

    Each event is an equally likely transition from its product: to the cart if it is a ``goal`` event, otherwise
    to the product of the session's next event, or to the exit state if there is none.
    """
    order_by = ["event_time", "product", "event_type"]
    distinct_events = (
        filter_complete_events(events)
        .groupBy(*SESSION_KEY, *order_by)
        .agg(count("*").alias("copies"))
    )
    is_goal = col("event_type").eqNullSafe(goal)
    event_count = col("copies")
    # Every occurrence of a duplicated event except the last is a self-transition.
    transitions = materialize(
        with_neighbour(distinct_events, SESSION_KEY, order_by, gap, following=True)
        .groupBy(*PRODUCT_KEY, col("neighbour.product").alias("next_product"))
        .agg(
            F.sum(event_count).alias("moves"),
            F.sum(when(is_goal, event_count).otherwise(0)).alias("to_cart"),
            F.sum(when(is_goal, 0).otherwise(event_count - 1)).alias("to_itself"),
            count_if(~is_goal).alias("to_next"),
        )
    )
    products = transitions.groupBy(*PRODUCT_KEY).agg(
        *(F.sum(name).alias(name) for name in ("moves", "to_cart", "to_itself"))
    )
    next_product_counts = transitions.filter(col("next_product").isNotNull()).select(
        *PRODUCT_KEY, "next_product", "to_next"
    )
    total = col("moves")
    self_loops = products.select(
        _build_edge(
            "product", "product", col("to_itself") / total, col("to_cart") / total
        )
    )
    reverse_edges = next_product_counts.join(products, list(PRODUCT_KEY)).select(
        _build_edge("next_product", "product", col("to_next") / total)
    )
    initial_values = products.select(
        _node("product").alias("node"), lit(0.0).alias("value")
    )
    node_values = propagate(
        self_loops.union(reverse_edges).toDF("edge").select("edge.*"),
        initial_values,
        steps,
    )
    probabilities = node_values.select("node.*", col("value").alias("probability"))
    return products.select(*PRODUCT_KEY, "moves").join(probabilities, list(PRODUCT_KEY))
