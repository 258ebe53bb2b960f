"""Timestamp arithmetic that is independent of the Spark session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_seconds`` interpret a ``timestamp_ntz`` in the session time zone,
which shifts timestamps that fall in a daylight saving time (DST) gap. The functions here avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    convert_timezone,
    expr,
    lit,
    second,
    trunc,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal, e.g. ``timestamp_ntz_literal("2024-01-31 12:00:00")``."""
    return lit(text).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval for timestamp arithmetic."""
    return expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")


def floor_time(time: Column | str, width: int = 1) -> Column:
    """Round ``time`` down to a multiple of ``width`` seconds, preserving nulls.

    A tumbling window uses integer arithmetic, which is several times cheaper than calendar functions.
    Spark allows only one time window per projection, so use a separate ``withColumn`` for each call.
    """
    time = _to_column(time)
    window = F.window(
        coalesce(time, timestamp_ntz_literal("1970-01-01")), f"{width} seconds"
    )
    return when(time.isNotNull(), window["start"])


def epoch_seconds(time: Column | str) -> Column:
    """Convert a whole-second timestamp to seconds since 1970-01-01 00:00:00."""
    return seconds_between(timestamp_ntz_literal("1970-01-01"), time)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_seconds`."""
    return timestamp_ntz_literal("1970-01-01") + seconds_interval(_to_column(seconds))


def to_utc(time: Column | str, time_zone: str) -> Column:
    """Convert local time in ``time_zone`` to UTC. DST gaps and overlaps use the pre-transition offset."""
    return convert_timezone(lit(time_zone), lit("UTC"), _to_column(time))


def second_bit(time: Column | str, width: int = 60) -> Column:
    """Return the bitmask for a timestamp's second within its minute, or a ``width``-second slot of that minute."""
    return call_function("shiftleft", lit(1).cast("long"), second(time) % width)


def day_of(time: Column | str) -> Column:
    """Return the date of a timestamp."""
    return _to_column(time).cast("date")


def week_of(time: Column | str) -> Column:
    """Return the week start date (Monday) for a timestamp or date."""
    return trunc(day_of(time), "week")
