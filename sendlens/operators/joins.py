"""Join helpers with explicit size discipline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table that is ever broadcast by hint.  The sender registry holds a few
# hundred rows; anything past this bound is joined by shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it provably holds at most ``max_rows`` rows, else ``df``.

    The proof is a count of at most ``max_rows + 1`` rows of the (small, projected)
    dimension table.  Past the bound the join falls back to a shuffle join, and adaptive
    execution still converts it at run time if the real size turns out small.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
