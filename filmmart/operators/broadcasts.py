"""Apply broadcast hints based on a DataFrame's measured size.

Spark only detects that a derived table is small after it has also shuffled the large side.
Measuring the size up front costs one pass over the small side and avoids that shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialised size, including strings, is within the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df
