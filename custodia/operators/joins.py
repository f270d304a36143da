"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with more rows than this is never broadcast; Spark then plans the join itself.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    Used for the small side of keyed updates and deletes (one batch's changes
    against a whole table), so the large table is read and rewritten without a
    shuffle.  A side over the bound is returned unchanged and joined normally.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
