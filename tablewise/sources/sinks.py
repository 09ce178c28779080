"""Sinks: CSV folders, a single published CSV file, text line reports, tables and previews.

Sinks never delete what they did not write: by default a write fails when its target exists,
and a caller replaces an earlier result only by passing ``mode="overwrite"`` (or
``overwrite=True`` when publishing a file)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.formatting import plain_decimal
from tablewise.sources.files import exists, list_names, move_replacing, remove_own_folder
from tablewise.sources.tables import CSV_TIMESTAMP_FORMAT


def write_csv_folder(df: DataFrame, path: str, mode: str = "errorifexists",
                     quote_all: bool = False) -> None:
    """Write ``df`` as a folder of CSV part files with a header row, one file per task.
    Values with commas, quotes or line breaks are quoted, so the folder reads back exactly
    through :func:`tablewise.sources.tables.read_csv_table` with ``trim=False``: a null is
    an empty field, an empty string is ``""`` and surrounding spaces are kept."""
    (df.write.mode(mode)
     .option("header", "true")
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", "true" if quote_all else "false")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))


def write_lines(df: DataFrame, path: str, column: str = "line",
                mode: str = "errorifexists") -> None:
    """Write one text line per row of column ``column`` as a folder of text files."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_single_csv(df: DataFrame, target: str, overwrite: bool = False) -> str:
    """Publish ``df`` as one CSV file with a header at ``target``.

    The rows are gathered into a single writer task only after all upstream work has run in
    parallel (``repartition(1)`` keeps the aggregation stages wide). The file is written to a
    fresh hidden folder beside the target, then moved onto the target in one rename, which
    replaces an earlier file only once the new one is complete. The hidden folder, made by this
    call, is removed afterwards. Any failure raises; output is never silently lost.
    """
    spark = df.sparkSession
    parent, name = target.rstrip("/").rsplit("/", 1) if "/" in target else (".", target)
    if exists(spark, target) and not overwrite:
        raise FileExistsError(target)
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex}"
    write_csv_folder(df.repartition(1), staging, mode="errorifexists", quote_all=False)
    parts = [n for n, is_dir in list_names(spark, staging)
             if not is_dir and n.startswith("part-") and n.endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    move_replacing(spark, f"{staging}/{parts[0]}", target)
    if not exists(spark, target):
        raise RuntimeError(f"publishing {target} failed")
    remove_own_folder(spark, staging)
    return target


def _render(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        text = F.convert_timezone(None, F.lit("UTC"), col).cast("string")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = plain_decimal(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("null"))


def preview(df: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` with every value rendered as text (numbers in plain
    decimal, timestamps in UTC, null as ``null``) and values longer than ``width`` characters
    cut to ``width - 3`` characters followed by ``...``. Only ``n`` rows are read."""
    out = []
    for field in df.schema.fields:
        text = _render(F.col(field.name), field.dataType)
        out.append(F.when(F.length(text) > width,
                          F.concat(F.substring(text, 1, width - 3), F.lit("...")))
                   .otherwise(text).alias(field.name))
    return df.limit(n).select(*out)


def write_sorted(df: DataFrame, path: str, *keys: str, block_bytes: int = 8 << 20) -> None:
    """Write ``df`` as Parquet in order of ``keys``, across files too. A filter on the first key then
    reads only the blocks whose range holds the value."""
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.option("parquet.block.size", block_bytes).parquet(path))
