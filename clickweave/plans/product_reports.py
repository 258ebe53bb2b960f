"""Queries for product engagement and user behavior within sessions."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import attribution, baskets, journeys, product_graph, products
from clickweave.operators.events import timestamped_events
from clickweave.plans import inputs
from clickweave.plans.shared_sql import (
    GAP_SESSIONS,
    COMPLETE_EVENTS,
    GAP_BREAK_CONDITION,
    PRODUCT_SESSIONS,
    PRODUCT_TIMES,
    SESSIONS_TEMPLATE,
    TOP_TEN_PRODUCTS,
)

_SWITCHES = f"""
    SELECT category, user_id, lag(product) OVER w AS from_product, product AS to_product FROM ({COMPLETE_EVENTS})
    WINDOW w AS (PARTITION BY category, user_id ORDER BY event_time, product)
    QUALIFY from_product <> to_product AND epoch(event_time - lag(event_time) OVER w) < 300"""


def product_time_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the time spent per product, using sessions split on inactivity or a product change."""
    return products.aggregate_time_by_product(
        inputs.load_product_sessions(spark, data_dir)
    )


PRODUCT_TIME_SPENT_SQL = f"WITH {PRODUCT_SESSIONS} {PRODUCT_TIMES}"


def top_products_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by time spent."""
    return products.top_products(product_time_spent(spark, data_dir))


TOP_PRODUCTS_BY_TIME_SQL = f"WITH {PRODUCT_SESSIONS} {TOP_TEN_PRODUCTS}"


def top_products_weekly_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that entered, left or changed rank in each category's top ten, week over week."""
    return products.compute_weekly_ranking_changes(
        inputs.load_product_sessions(spark, data_dir)
    )


TOP_PRODUCTS_WEEKLY_DELTA_SQL = f"""
    WITH {PRODUCT_SESSIONS},
    credits AS (SELECT *, date_trunc('week', session_start)::DATE AS week, unnest(products) AS product FROM sessions),
    ranks AS (
        SELECT category, week, product, (row_number() OVER w)::INT AS rank FROM credits GROUP BY category, week, product
        WINDOW w AS (PARTITION BY category, week ORDER BY sum(duration) DESC, product NULLS FIRST) QUALIFY rank <= 10)
    SELECT coalesce(o.category, n.category) AS category, coalesce(o.week + 7, n.week) AS week,
           coalesce(o.product, n.product) AS product, o.rank AS old_rank, n.rank AS new_rank,
           CASE WHEN o.rank IS NULL THEN 'inserted' WHEN n.rank IS NULL THEN 'deleted' ELSE 'updated' END AS status
    FROM ranks o FULL JOIN ranks n ON o.week + 7 = n.week
        AND o.category IS NOT DISTINCT FROM n.category AND o.product IS NOT DISTINCT FROM n.product
    WHERE o.rank IS DISTINCT FROM n.rank AND coalesce(o.week + 7, n.week) IN (SELECT week FROM credits)"""


def entry_exit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and single-product sessions for each product."""
    return products.count_entries_and_exits(
        timestamped_events(inputs.events(spark, data_dir))
    )


ENTRY_EXIT_PRODUCTS_SQL = f"""
    WITH {GAP_SESSIONS},
    trails AS (
        SELECT category, list(product ORDER BY event_time, product) AS trail
        FROM enriched WHERE product IS NOT NULL GROUP BY category, user_id, session_seq)
    SELECT category, product, count(*) AS sessions, count(*) FILTER (product = trail[1]) AS entries,
           count(*) FILTER (product = trail[-1]) AS exits, count(*) FILTER (list_unique(trail) = 1) AS sole
    FROM (SELECT *, unnest(list_distinct(trail)) AS product FROM trails) GROUP BY ALL"""


def product_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product-to-product switches within sessions."""
    return products.count_product_switches(
        products.extract_product_switches(inputs.events(spark, data_dir))
    )


PRODUCT_SWITCHES_SQL = f"""
    SELECT category, from_product, to_product, count(*) AS switches, count(DISTINCT user_id) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY category, from_product) AS share
    FROM ({_SWITCHES}) GROUP BY category, from_product, to_product"""


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in sessions, with their lift."""
    return baskets.find_coviewed_products(inputs.events(spark, data_dir))


PRODUCTS_VIEWED_TOGETHER_SQL = f"""
    WITH {SESSIONS_TEMPLATE.format(events=COMPLETE_EVENTS, rule=GAP_BREAK_CONDITION)},
    members AS (
        SELECT *, count(*) OVER (PARTITION BY category, product) AS own
        FROM (SELECT * EXCLUDE (products), count(*) OVER (PARTITION BY category) AS total, unnest(products) AS product
              FROM sessions))
    SELECT category, a.product AS product_a, b.product AS product_b, count(*) AS together,
           count(*) * min(a.total) / min(a.own * b.own) AS lift
    FROM members a JOIN members b USING (category, user_id, session_seq)
    WHERE a.product < b.product GROUP BY ALL HAVING together >= 2"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over each category's product switch graph."""
    return product_graph.compute_product_pagerank(
        products.extract_product_switches(inputs.events(spark, data_dir))
    )


PRODUCT_RANK_SQL = f"""
    WITH RECURSIVE links AS ({PRODUCT_SWITCHES_SQL}),
    nodes AS (
        SELECT *, count(*) OVER (PARTITION BY category) AS n
        FROM (SELECT category, from_product AS product FROM links UNION SELECT category, to_product FROM links)),
    flows AS MATERIALIZED (
        SELECT category, from_product AS product, to_product, share FROM links
        UNION ALL SELECT category, product, product, 0 FROM nodes
        UNION ALL SELECT category, a.product, b.product, 1 / a.n FROM nodes a JOIN nodes b USING (category)
        WHERE NOT EXISTS (FROM links WHERE links.category = a.category AND from_product = a.product)),
    scores AS (
        SELECT 0 AS step, category, product, n, 1 / n AS score FROM nodes
        UNION ALL
        SELECT step + 1, category, to_product, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
        FROM scores JOIN flows USING (category, product) WHERE step < 20 GROUP BY step, category, to_product, n)
    SELECT category, product, score FROM scores WHERE step = 20"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the product switch graph."""
    return product_graph.find_product_components(inputs.events(spark, data_dir))


PRODUCT_GROUPS_SQL = f"""
    WITH RECURSIVE moves AS ({_SWITCHES}),
    links AS (
        SELECT category, from_product AS product, to_product
        FROM (FROM moves UNION SELECT category, user_id, to_product, from_product FROM moves)
        GROUP BY ALL HAVING count(*) >= 2),
    reach AS (
        SELECT category, product, product AS origin FROM ({COMPLETE_EVENTS})
        UNION
        SELECT category, to_product, origin FROM reach JOIN links USING (category, product) WHERE origin < to_product)
    SELECT category, product, min(origin) AS group_name,
           count(*) OVER (PARTITION BY category, min(origin)) AS group_size
    FROM reach GROUP BY category, product"""


def cart_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching a cart add from each product before the session ends."""
    return product_graph.compute_cart_reach_probability(inputs.events(spark, data_dir))


CART_REACH_PROBABILITY_SQL = f"""
    WITH RECURSIVE walks AS MATERIALIZED (
        SELECT category, product, event_type,
               CASE WHEN epoch(lead(event_time) OVER w - event_time) < 300 THEN lead(product) OVER w END AS onward
        FROM ({COMPLETE_EVENTS})
        WINDOW w AS (PARTITION BY category, user_id ORDER BY event_time, product, event_type NULLS FIRST)),
    chances AS (
        SELECT 0 AS step, category, product, count(*) AS moves, 0::DOUBLE AS probability FROM walks GROUP BY ALL
        UNION ALL
        SELECT step + 1, w.category, w.product, count(*),
               avg(CASE WHEN event_type = 'cart_add' THEN 1 WHEN onward IS NULL THEN 0 ELSE probability END)
        FROM walks w JOIN chances c ON c.category = w.category AND c.product = coalesce(onward, w.product)
        WHERE step < 20 GROUP BY step, w.category, w.product)
    SELECT * EXCLUDE (step) FROM chances WHERE step = 20"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view -> stock check -> cart add funnel and mean time to convert per category."""
    return journeys.funnel(timestamped_events(inputs.events(spark, data_dir)))


SESSION_FUNNEL_SQL = f"""
    WITH {GAP_SESSIONS},
    steps AS (
        SELECT category, min(event_time) FILTER (event_type = 'view') AS t1,
               list(event_time) FILTER (event_type = 'stock_check') AS checks,
               list(event_time) FILTER (event_type = 'cart_add') AS carts
        FROM enriched GROUP BY category, user_id, session_seq),
    checked AS (SELECT *, list_min(list_filter(checks, lambda t: t >= t1)) AS t2 FROM steps),
    carted AS (SELECT *, list_min(list_filter(carts, lambda t: t >= t2)) AS t3 FROM checked)
    SELECT category, count(*) AS sessions, count(t1) AS viewed, count(t2) AS checked, count(t3) AS carted,
           avg(epoch(t3 - t1)) AS mean_seconds
    FROM carted GROUP BY ALL"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common session paths (sequences of event types) per category."""
    return journeys.common_paths(timestamped_events(inputs.events(spark, data_dir)))


SESSION_PATHS_SQL = f"""
    WITH {GAP_SESSIONS},
    turns AS (
        SELECT * FROM (SELECT *, coalesce(event_type, 'unknown') AS kind FROM enriched)
        WINDOW w AS (PARTITION BY category, user_id, session_seq ORDER BY event_time, kind)
        QUALIFY kind IS DISTINCT FROM lag(kind) OVER w),
    paths AS (
        SELECT category, string_agg(kind, '>' ORDER BY event_time, kind) AS path
        FROM turns GROUP BY category, user_id, session_seq)
    SELECT category, (row_number() OVER w)::INT AS rank, path, count(*) AS sessions FROM paths GROUP BY category, path
    WINDOW w AS (PARTITION BY category ORDER BY count(*) DESC, path) QUALIFY rank <= 20"""


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent event sequences of any length with a minimum support of 5% of sessions."""
    return journeys.frequent_sequences(
        timestamped_events(inputs.events(spark, data_dir))
    )


def cart_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cart adds to viewed products using first-touch, last-touch and linear models."""
    return attribution.attribute_carts(
        timestamped_events(inputs.events(spark, data_dir))
    )


CART_ATTRIBUTION_SQL = f"""
    WITH {GAP_SESSIONS},
    named AS (SELECT *, (category, user_id, session_start) AS session FROM enriched WHERE product IS NOT NULL),
    carts AS MATERIALIZED (SELECT *, row_number() OVER () AS cart FROM named WHERE event_type = 'cart_add'),
    touches AS (
        SELECT c.category, coalesce(v.product, c.product) AS product, count(*) OVER w AS total,
               row_number() OVER (w ORDER BY v.event_time, v.product) AS nth
        FROM carts c LEFT JOIN named v
            ON v.event_type = 'view' AND v.session IS NOT DISTINCT FROM c.session AND v.event_time <= c.event_time
        WINDOW w AS (PARTITION BY cart))
    SELECT category, product, count(cart) AS carts, count(*) FILTER (nth = 1) AS first_credit,
           count(*) FILTER (nth = total) AS last_credit, coalesce(sum(1 / total), 0) AS even_credit
    FROM (FROM touches UNION ALL BY NAME SELECT category, product, cart FROM carts) GROUP BY ALL"""
