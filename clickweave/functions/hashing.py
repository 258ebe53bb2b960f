"""Row hashes and checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns. Includes null flags because Spark's hash functions skip nulls."""
    return xxhash64(*columns, *(col(name).isNull() for name in columns))


def checksum(*columns: str) -> Column:
    """Return an order-independent aggregate checksum made of the row count and the sum of row hashes."""
    return concat_ws(
        ":", count("*"), F.sum(fingerprint(*columns).cast("decimal(20,0)"))
    )
