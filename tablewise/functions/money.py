"""Exact money arithmetic.

Amounts arrive as doubles holding whole cents. Summing doubles drifts with row order
(367.16 + 379.50 + 253.34 exceeds 1000), so amounts are converted to a whole number of cents,
summed as 64-bit integers (exact, and cheaper than decimals) and turned back into a double only
for output: the nearest double to the exact decimal sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column | str = "TransTotal") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100).cast("bigint")


def cents_to_amount(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("double") / F.lit(100.0))


def sum_cents(col: Column | str = "TransTotal") -> Column:
    """Exact sum of an amount column in cents; null when every value is null."""
    return F.sum(cents(col))


def is_whole_cents(col: Column | str = "TransTotal") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.abs(c * 100 - F.round(c * 100)) < F.lit(1e-6)
