"""Joins against a side whose size is only known at run time.

`join_small` counts the small side first and broadcasts it only when the
count is within a limit; beyond it the join is left to Spark (a shuffled
sort-merge join, which adaptive execution may still convert).  So a side
that is small on today's data but grows with it never breaks the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast.  At a few hundred bytes a row
# this keeps the broadcast under a few tens of megabytes.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`big.join(small, on, how)`, broadcasting `small` when its row count is within the limit."""
    n = small.count()
    side = F.broadcast(small) if n <= row_limit else small
    return big.join(side, on, how)
