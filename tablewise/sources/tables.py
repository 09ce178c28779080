"""Table readers with declared schemas.

A table named ``name`` lives in a folder as ``<name>.parquet`` (a file or a folder of part
files) or ``<name>.csv`` (a CSV file or folder with a header row). The declared schema is always
applied, so no inference pass is made and filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pyspark.sql import functions as F

from tablewise.schemas import OPTIONAL_COLUMNS, TABLES, check_schema


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None, path: str | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema, from ``path`` or from
    ``<root>/<name>.<fmt>``. CSV tables are matched to the schema by their header."""
    schema = schema or TABLES[name]
    path = path or f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return read_parquet_checked(spark, path, schema, OPTIONAL_COLUMNS.get(name, ()))
    if fmt == "csv":
        return read_csv_by_header(spark, path, schema, OPTIONAL_COLUMNS.get(name, ()))
    raise ValueError(f"unsupported table format {fmt!r}")


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType,
                         optional: tuple[str, ...] = ()) -> DataFrame:
    """Parquet files with the columns of ``schema``. The schema the files carry is checked before
    any row is read: a missing column, or one whose type does not convert without loss, is an
    error that names it. Columns named in ``optional`` may be missing and are then null."""
    own = spark.read.parquet(path).schema
    check_schema(own, schema, optional)
    types = {f.name: f.dataType for f in own.fields}
    # Timestamps stored without a zone are UTC instants, which only a declared type makes of them.
    stored = T.StructType([
        f if isinstance(f.dataType, T.TimestampType)
        else T.StructField(f.name, types.get(f.name, f.dataType)) for f in schema.fields])
    table = spark.read.schema(stored).parquet(path)
    if stored == schema:
        return table
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType,
                       optional: tuple[str, ...] = ()) -> DataFrame:
    """Quote-aware CSV whose columns are found by the names in its header row and cast to the
    declared types (a value that does not convert fails the read). Columns named in
    ``optional`` may be missing and are then null; any other missing column is an error.
    Only the header line is read to learn the names; no inference pass is made."""
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
           .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("mode", "FAILFAST")
           .csv(path))
    present = set(raw.columns)
    missing = [f.name for f in schema.fields
               if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"{path} lacks columns {', '.join(missing)}")
    return raw.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_tables(spark: SparkSession, root: str, *names: str,
                fmt: str = "parquet") -> list[DataFrame]:
    return [read_table(spark, root, n, fmt) for n in names]


#: Timestamp text in CSV files: UTC instant with microseconds and zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   mode: str = "FAILFAST", trim: bool = True,
                   multi_line: bool = False) -> DataFrame:
    """Quote-aware CSV with a header: commas inside double quotes do not split, a doubled quote
    inside quotes is one quote, an empty field is null and ``""`` is an empty string. With
    ``trim`` surrounding white space of unquoted fields is removed. Malformed rows fail the
    read (``FAILFAST``) unless ``mode`` says otherwise. ``multi_line`` allows quoted line
    breaks; each file is then read by one task, so it suits folders of many part files.
    Without ``trim`` the read is exact for folders from
    :func:`tablewise.sources.sinks.write_csv_folder`: values keep their spaces and ``""`` stays
    an empty string."""
    flag = "true" if trim else "false"
    reader = spark.read if trim else spark.read.option("nullValue", "\u0000")
    return (reader.schema(schema)
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", flag)
            .option("ignoreTrailingWhiteSpace", flag)
            .option("multiLine", "true" if multi_line else "false")
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("mode", mode)
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header whose column types are inferred from the values. This costs an extra
    pass over the files; prefer a declared schema."""
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("quote", '"').option("escape", '"').csv(path))


def read_plain_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV split at every comma, quotes meaning nothing and fields untrimmed; the header row is
    read as a header."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("quote", "\u0000")
            .option("mode", "PERMISSIVE")
            .csv(path))


def register_tables(spark: SparkSession, root: str, names=None, fmt: str = "parquet") -> list[str]:
    """Register each input table of ``root`` (all seven by default) as a temporary view under
    its name, read with its declared schema, so Spark SQL can query them directly."""
    registered = []
    for name in names or TABLES:
        read_table(spark, root, name, fmt).createOrReplaceTempView(name)
        registered.append(name)
    return registered
