"""Joining a large fact table to a small, filtered set of keys.

A broadcast join never shuffles the fact rows, so a hot key cannot pile up in one task; but the broadcast side must
be small. :func:`join_small` counts the small side first and broadcasts it only under ``max_rows``; beyond that it
leaves a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of keys small enough to ship to every task (a few MB of ids).
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows."""
    rows = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on, how)
