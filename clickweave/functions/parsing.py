"""CSV field splitting and strict type conversion.

Loaders must report why a line was rejected. Spark's CSV reader does not expose a line's field count,
and its casts accept surrounding whitespace, decimals in integer fields and partial dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_TEXT = r'(?:[^"\\]++|\\"?+)*+'
_FIELD = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" \d{2}:\d{2}:\d{2}(\.\d{1,6})?",
}


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. An unterminated quote consumes the rest of the line."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Return the unquoted value of a raw field, or null if it is empty."""
    unquoted = replace(
        regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1), lit('\\"'), lit('"')
    )
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_strictly(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed, out of range or an invalid date."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
