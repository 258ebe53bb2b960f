"""Product co-occurrence within sessions.

A narrow session (one with few products) is a single row, so its pairs are generated without a shuffle. Other
sessions go through a set-overlap join with prefix filtering.

See Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
With those sessions ordered by product count, two products that share two sessions must share one that is not
the last for either product. Candidate generation therefore skips each product's widest session. A crawl of
the whole catalogue yields no candidates and is only probed for pairs found in other sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickweave.functions.hashing import checksum
from clickweave.functions.times import day_of, seconds_interval
from clickweave.operators.products import (
    PRODUCT_KEY,
    filter_complete_events,
    aggregate_session_products,
)
from clickweave.operators.sessions import aggregate_time_slots, assign_session_seq
from clickweave.schema import GAP_SECONDS, SESSION_BOUNDS, SESSION_KEY
from clickweave.sources.scratch import materialize

# Wide sessions are salted into tiles of roughly this many products, each with its own join key.
TILE_PRODUCTS = 200

# Maximum product count of a narrow session, summed over its time slots.
_NARROW_PRODUCTS = 50

_BASKET_KEYS = ["category", "session"]
_PAIR_KEYS = ["category", "product_a", "product_b"]


def find_coviewed_products(
    events: DataFrame, gap: int = GAP_SECONDS, tile_products: int = TILE_PRODUCTS
) -> DataFrame:
    """Return product pairs that co-occur in at least two sessions, with their count (``together``) and ``lift``."""
    baskets = materialize(
        _build_baskets(
            filter_complete_events(events), gap, min(_NARROW_PRODUCTS, tile_products)
        )
    )
    narrow_baskets = baskets.filter("rest IS NULL")
    product = explode("products").alias("product")
    slot_events = baskets.select(
        "category",
        "rest.user_id",
        "products",
        explode("rest.bounds").alias("event_time"),
    )
    session = struct("session_start", "user_id").alias("session")
    basket_items = materialize(
        aggregate_session_products(
            slot_events.withColumn("product", product), gap
        ).select(*PRODUCT_KEY, session)
    )
    basket_widths = basket_items.groupBy(*_BASKET_KEYS).agg(count("*").alias("width"))
    items_with_width = basket_items.join(basket_widths, _BASKET_KEYS)
    widest_sessions = materialize(
        items_with_width.groupBy(*PRODUCT_KEY).agg(
            F.max(struct("width", "session")).alias("widest")
        )
    )
    prefixes = items_with_width.join(widest_sessions, list(PRODUCT_KEY)).filter(
        col("session") != col("widest.session")
    )
    candidates = _explode_pairs(narrow_baskets).union(
        _generate_tiled_pairs(
            prefixes.select(*_BASKET_KEYS, "product", "width"), tile_products
        )
    )
    pairs = _join_on_both_products(
        candidates.groupBy(*_PAIR_KEYS).agg(F.sum("copies").alias("together")),
        widest_sessions,
        "widest",
    )
    needs_probe = col("widest_a").isNotNull() & col("widest_b").isNotNull()
    is_frequent = col("together") >= 2
    frequent_pairs = _add_widest_session(
        pairs.filter(is_frequent | needs_probe), basket_items
    ).filter(is_frequent)

    occurrences = narrow_baskets.select("category", product).union(
        basket_items.select(*PRODUCT_KEY)
    )
    product_counts = materialize(
        occurrences.groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("sessions"))
        .filter(col("sessions") >= 2)
    )
    sessions = narrow_baskets.select("category").union(basket_widths.select("category"))
    category_totals = sessions.groupBy("category").agg(
        count("*").cast("double").alias("all_sessions")
    )
    lift = (
        col("together")
        * col("all_sessions")
        / (col("sessions_a").cast("double") * col("sessions_b"))
    )
    pair_stats = _join_on_both_products(
        frequent_pairs, product_counts, "sessions"
    ).join(category_totals, "category")
    return pair_stats.select(*_PAIR_KEYS, "together", lift.alias("lift"))


def _build_baskets(events: DataFrame, gap: int, max_narrow_products: int) -> DataFrame:
    """Collect sorted ``products`` per narrow session, or per slot for other sessions, with user and bounds in ``rest``.

    Each key is processed one day at a time, so sessions near midnight are also returned per slot.
    """
    slots = aggregate_time_slots(
        events, width=gap, measures=[collect_set("product").alias("products")]
    )
    fragment_keys = [*SESSION_KEY, "day", "session_seq"]
    sessionized = assign_session_seq(
        slots.withColumn("day", day_of("session_start")), fragment_keys[:-1], gap
    )
    # A slot from the previous day can extend one gap into this day, and its session can continue one gap after that.
    fragment_window = Window.partitionBy(*fragment_keys)
    margin = seconds_interval(2 * gap)
    start = F.min("session_start").over(fragment_window)
    end = F.max("session_end").over(fragment_window)
    is_complete = day_of(start - margin) == day_of(end + margin)
    is_narrow = F.sum(size("products")).over(fragment_window) <= max_narrow_products
    slot_info = when(
        ~(is_complete & is_narrow),
        struct("user_id", array(*SESSION_BOUNDS).alias("bounds")),
    )
    products = sort_array(array_distinct(flatten(collect_list("products")))).alias(
        "products"
    )
    return (
        sessionized.withColumn("rest", slot_info)
        .groupBy(*fragment_keys, "rest")
        .agg(products)
        .select("category", "rest", "products")
    )


def _join_on_both_products(
    pairs: DataFrame, products: DataFrame, column: str
) -> DataFrame:
    """Left join ``column`` from ``products`` onto both sides of each pair, leaving null where there is no match."""
    for side in "ab":
        renamed = products.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("product", column)}
        )
        pairs = pairs.join(renamed, ["category", f"product_{side}"], "left")
    return pairs


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select(
        "category", "products", posexplode("products").alias("nth", "product_a")
    )
    product_b = explode(F.slice("products", col("nth") + 2, size("products")))
    return exploded.withColumn("product_b", product_b).select(
        *_PAIR_KEYS, lit(1).alias("copies")
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_products: int) -> DataFrame:
    """Generate pairs with a tiled self-join. Identical baskets are deduplicated and weighted by ``copies``."""
    checksums = basket_items.groupBy(*_BASKET_KEYS).agg(
        checksum("product").alias("content")
    )
    distinct_baskets = checksums.groupBy("category", "content").agg(
        F.min("session").alias("session"), count("*").alias("copies")
    )
    basket_items = materialize(
        basket_items.join(distinct_baskets.drop("content"), _BASKET_KEYS)
    )
    num_tiles = ceil(col("width") / tile_products)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    product_tile = pmod(xxhash64("product"), num_tiles)
    left = basket_items.select(
        *_BASKET_KEYS,
        col("product").alias("product_a"),
        "copies",
        all_tiles.alias("tile"),
    )
    right = basket_items.select(
        *_BASKET_KEYS, col("product").alias("product_b"), product_tile.alias("tile")
    )
    pairs = (
        left.hint("merge")
        .join(right, [*_BASKET_KEYS, "tile"])
        .filter(col("product_a") < col("product_b"))
    )
    return pairs.select(*_PAIR_KEYS, "copies")


def _add_widest_session(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count the one shared session that prefix filtering can miss: the smaller of the products' widest sessions."""
    a_sorts_first = col("widest_a") <= col("widest_b")
    probe_keys = {
        "session": when(a_sorts_first, col("widest_a.session")).otherwise(
            col("widest_b.session")
        ),
        "product": when(a_sorts_first, col("product_b")).otherwise(col("product_a")),
    }
    joined = pairs.withColumns(probe_keys).join(
        basket_items.withColumn("found", lit(1)), [*_BASKET_KEYS, "product"], "left"
    )
    return joined.withColumn("together", col("together") + coalesce("found", lit(0)))
