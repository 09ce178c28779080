"""Session settings and the shared scratch location.

Work that must survive the loss of an executor (lineage cuts, stream checkpoints, model files,
published reports) is written under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

#: Settings the operators are written for: adaptive execution re-plans joins from runtime sizes
#: and splits skewed shuffle partitions; timestamps are rendered in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(input_bytes: int, total_cores: int,
                 target_partition_bytes: int = 256 * 1024 * 1024,
                 input_per_shuffle_partition: int = 2 * 1024 ** 3) -> dict[str, str]:
    """Settings sized for a cluster reading ``input_bytes`` with ``total_cores`` task slots.

    Scans are cut into splits of ``target_partition_bytes``. Shuffles carry far less than the
    input once columns are pruned and aggregates pre-combined, so the initial shuffle partition
    count is one per ``input_per_shuffle_partition`` of input, and at least two waves of
    tasks; adaptive execution coalesces small partitions and splits skewed ones.
    """
    wanted = input_bytes // input_per_shuffle_partition
    partitions = int(max(2 * total_cores, wanted))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes":
            str(target_partition_bytes * 4),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(app_name: str = "tablewise", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the context). When neither
    is set, a local-mode session gets a private temporary folder; a cluster session must name
    one, because a machine-local folder would vanish with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
        return root.rstrip("/")
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
        root = tempfile.mkdtemp(prefix="tablewise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/tablewise/{purpose}/{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written once under the checkpoint folder and read back.

    The plan behind it is not run again, a lost executor costs no more than the tasks it ran, and
    Catalyst knows the size of what was written, so it broadcasts the result only if it is small.
    """
    path = scratch_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
