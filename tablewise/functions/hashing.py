"""Reproducible per-key random draws.

A draw depends only on a seed, a tag and the key, never on partitioning or row order, so
every copy of a key gets the same draw and reruns give the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform(key: Column | str, seed: int, tag: str = "") -> Column:
    """A number in [0, 1) determined by ``seed``, ``tag`` and the key (cast to bigint)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(tag), k.cast("bigint"))
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def bucket(key: Column | str, seed: int, n: int, tag: str = "") -> Column:
    """An integer in [0, n) determined by ``seed``, ``tag`` and the key."""
    return F.floor(uniform(key, seed, tag) * F.lit(n)).cast("int")
