"""Incremental versions of the reports on Structured Streaming.

Every stream keeps its progress in a checkpoint folder and can be stopped and restarted at any
point without losing or repeating input. Append-only results use Spark's exactly-once file
sink. Running aggregates per key are appended to a :class:`CombinedTable` from ``foreachBatch`` and
combined when read; small results whose rows are replaced are versions of a
:class:`VersionedTable`. Both name what they write after the batch id, so a batch that runs again
takes the place of its first attempt.
"""

from tablewise.streaming.snapshots import BatchLog, CombinedTable, VersionedTable

__all__ = ["BatchLog", "CombinedTable", "VersionedTable"]
