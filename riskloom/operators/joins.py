"""Joins with a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table (in rows) that is shipped to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup table: broadcast when it has at most ``max_rows`` rows,
    otherwise a shuffle join (AQE may still broadcast or split skew at run time)."""
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
