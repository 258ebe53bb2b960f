"""Feature extraction for the session models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickweave.functions.durations import duration
from clickweave.operators.events import timestamped_events
from clickweave.operators.products import aggregate_session_products
from clickweave.schema import GAP_SECONDS, SESSION

SESSION_FEATURES = ("duration", "events", "products")


def compute_session_features(
    events: DataFrame, gap: int = GAP_SECONDS, least: Sequence[str] = ()
) -> DataFrame:
    """Compute per-session ``duration``, ``events``, distinct ``products`` and the minimum of each ``least`` column."""
    sessions = aggregate_session_products(
        timestamped_events(events), gap, least
    ).groupBy(*SESSION, duration().alias("duration"))
    min_aggs = [F.min(name).alias(name) for name in least]
    return sessions.agg(
        F.sum("events").alias("events"), count("product").alias("products"), *min_aggs
    )
