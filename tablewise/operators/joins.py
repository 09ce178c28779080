"""Joins against small derived tables.

A table derived by grouping on a low-cardinality key (one row per item count, per day) is
usually tiny, but joining it back by a shuffle would send every row with the same key to one
task. :func:`join_small` materialises the small side once in the checkpoint folder, counts it,
and broadcasts it only when the count is under a bound; otherwise it falls back to a shuffle
join, which adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import checkpoint_root

#: Largest row count broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    checkpoint_root(small.sparkSession)
    fixed = small.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return big.join(F.broadcast(fixed), on, how)
    return big.join(fixed, on, how)
