"""Health status normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SICK = "sick"
NOT_SICK = "not-sick"
HEALTHY = "healthy"
#: Statuses that count as healthy in the per-table check by default.
DEFAULT_HEALTHY_VALUES = (HEALTHY, NOT_SICK)

_EDGE_SPACE = r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$"


def normalize_status(col: Column | str, trim_controls: bool = True) -> Column:
    """The status with surrounding spaces and control characters removed, lower-cased; null
    stays null. With ``trim_controls=False`` only lower-casing is applied."""
    c = F.col(col) if isinstance(col, str) else col
    if trim_controls:
        c = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.lower(c)


def is_status(col: Column | str, value: str, trim_controls: bool = True) -> Column:
    """True when the normalised status equals ``value``; false (never null) otherwise."""
    return F.coalesce(normalize_status(col, trim_controls) == F.lit(value), F.lit(False))


def is_sick(col: Column | str = "test", trim_controls: bool = True) -> Column:
    return is_status(col, SICK, trim_controls)


def is_one_of(col: Column | str, values, trim_controls: bool = True) -> Column:
    """True when the normalised status is one of ``values``; null and empty are false."""
    return F.coalesce(normalize_status(col, trim_controls).isin(list(values)), F.lit(False))
