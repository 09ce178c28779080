"""File-system steps around Spark writes: listing, atomic moves and removing our own staging.

Local paths use the operating system directly (this also works without a JVM gateway, as
under Spark Connect); other schemes go through Hadoop's ``FileSystem`` of the session.
"""

from __future__ import annotations

import os
import shutil

from pyspark.sql import SparkSession

from tablewise.session import is_local_path, local_os_path


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, hpath, hpath.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    if is_local_path(path):
        return os.path.exists(local_os_path(path))
    _, _, hpath, fs = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_folder) of the entries of ``folder``; empty when it does not exist."""
    if is_local_path(folder):
        base = local_os_path(folder)
        if not os.path.isdir(base):
            return []
        return [(n, os.path.isdir(os.path.join(base, n))) for n in os.listdir(base)]
    _, _, hpath, fs = _hadoop(spark, folder)
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(hpath)]


def move_replacing(spark: SparkSession, source: str, target: str) -> None:
    """Move file ``source`` onto ``target`` in one step, replacing an existing target."""
    if is_local_path(source) and is_local_path(target):
        os.replace(local_os_path(source), local_os_path(target))
        return
    jvm, conf, src, _ = _hadoop(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    ctx.rename(src, dst, opts)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder this library created in the same run."""
    if is_local_path(folder):
        shutil.rmtree(local_os_path(folder))
        return
    _, _, hpath, fs = _hadoop(spark, folder)
    fs.delete(hpath, True)
