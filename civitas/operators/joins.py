"""Join helpers that broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a lookup side, broadcasting it only when small.

    The lookup side is counted first (one cheap job).  Under ``max_rows`` it
    is broadcast, so the large side is never shuffled and a hot key costs
    nothing; above it the join is left to the planner, where AQE can still
    pick a broadcast or split skewed partitions of a sort-merge join.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
