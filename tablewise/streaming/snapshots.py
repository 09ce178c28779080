"""Result tables of streams, kept as one Parquet folder per micro-batch."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tablewise.sources.files import exists, list_names


class VersionedTable:
    """A table stored as ``<path>/v=<batch id>-<attempt>`` folders; the newest complete folder
    is current.

    A version is complete once Spark has written its ``_SUCCESS`` marker. A merge for batch
    ``b`` always starts from the newest complete version below ``b``, so running batch ``b``
    again after a failure produces the same rows again, in a fresh attempt folder: nothing is
    overwritten or deleted, and readers never see a half-written version.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Complete versions as (batch id, folder name), oldest first."""
        found = []
        for name, is_dir in list_names(spark, self.path):
            if is_dir and name.startswith("v=") and exists(spark, f"{self.path}/{name}/_SUCCESS"):
                found.append((int(name[2:].split("-")[0]), name))
        return sorted(found)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest complete version (below batch ``before`` when given), or None."""
        candidates = [n for b, n in self.versions(spark) if before is None or b < before]
        if not candidates:
            return None
        return spark.read.parquet(f"{self.path}/{candidates[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.parquet(f"{self.path}/v={version:012d}-{time.time_ns():020d}")

    def replace(self, changed: DataFrame, batch_id: int,
                replace_on: Sequence[str] | None = None,
                touched: DataFrame | None = None) -> None:
        """New version = previous rows whose ``replace_on`` values (the keys by default) are not
        ``touched`` (by default: not in ``changed``), plus all of ``changed``. Passing
        ``touched`` lets a recomputation remove rows that no longer exist."""
        on = list(replace_on or self.keys)
        previous = self.read(changed.sparkSession, before=batch_id)
        if previous is None:
            merged = changed
        else:
            touched = (changed if touched is None else touched).select(*on).distinct()
            merged = previous.join(touched, on, "left_anti").unionByName(changed)
        self.write(merged, batch_id)


class BatchLog:
    """Rows appended once per micro-batch, stored as ``<path>/v=<batch id>-<attempt>`` folders.

    A replayed batch writes a fresh attempt folder; readers take the newest complete attempt of
    each batch, so every batch's rows appear exactly once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self.path}/v={batch_id:012d}-{time.time_ns():020d}")

    def read(self, spark: SparkSession, before: int | None = None, after: int = -1) -> DataFrame | None:
        """The rows of all batches (below ``before`` and above ``after`` when given), or None."""
        newest: dict[int, str] = {}
        for batch, name in VersionedTable(self.path, []).versions(spark):
            if batch > after and (before is None or batch < before):
                newest[batch] = name
        if not newest:
            return None
        return spark.read.parquet(*[f"{self.path}/{n}" for _, n in sorted(newest.items())])


class CombinedTable:
    """Aggregates per key over all micro-batches, stored as what each batch adds.

    A batch appends only the keys it has rows for, so its cost does not grow with the table. Readers
    combine the rows of a key by ``aggregates`` (for example ``{"count": F.sum}``). Every ``fold``
    batches the combined table is written once, and later reads start from there.
    """

    def __init__(self, path: str, keys: Sequence[str], aggregates: dict[str, Callable[[str], Column]],
                 fold: int = 20):
        self.keys, self.aggregates, self.fold = list(keys), aggregates, fold
        self.added = BatchLog(f"{path.rstrip('/')}/added")
        self.folded = VersionedTable(f"{path.rstrip('/')}/folded", keys)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[f(name).alias(name) for name, f in self.aggregates.items()])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add ``rows`` (the keys and a column per aggregate) of a batch. A batch that runs again after a
        failure takes the place of its first attempt."""
        self.added.append(self._combine(rows), batch_id)
        if (batch_id + 1) % self.fold == 0:
            self.folded.write(self.read(rows.sparkSession, before=batch_id + 1), batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The combined rows of all batches (below batch ``before`` when given), or None."""
        folds = [batch for batch, _ in self.folded.versions(spark) if before is None or batch < before]
        last = max(folds, default=-1)
        recent = self.added.read(spark, before=before, after=last)
        if last < 0:
            return None if recent is None else self._combine(recent)
        total = self.folded.read(spark, before=last + 1)
        return total if recent is None else self._combine(total.unionByName(recent))
