"""Declared schemas of the seven input tables and the purchase schema check.

Declaring schemas avoids an inference pass over every file and pins the types the operators
expect. Timestamps are instants (``TimestampType``); files that store them without a zone are
read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTENDEES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("table_i", T.LongType()),
    T.StructField("test", T.StringType()),
])

SEATING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("table_i", T.LongType()),
])

REPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("test", T.StringType()),
    T.StructField("tested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("CustID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Address", T.StringType()),
    T.StructField("Salary", T.IntegerType()),
])

PURCHASES = T.StructType([
    T.StructField("TransID", T.LongType()),
    T.StructField("CustID", T.LongType()),
    T.StructField("TransTotal", T.DoubleType()),
    T.StructField("TransNumItems", T.IntegerType()),
    T.StructField("TransDesc", T.StringType()),
    T.StructField("TransTime", T.TimestampType()),
    T.StructField("LoadTime", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

EVENT_FILES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

#: The youth-cohort spend file.
COHORT = T.StructType([
    T.StructField("CustID", T.LongType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("TotalItems", T.LongType()),
    T.StructField("TotalSpent", T.DoubleType()),
])

TABLES: dict[str, T.StructType] = {
    "attendees": ATTENDEES,
    "seating": SEATING,
    "reports": REPORTS,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "text_lines": TEXT_LINES,
    "event_files": EVENT_FILES,
}

#: Columns a table may lack in older CSV exports; they are read as null when absent.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "reports": ("tested_at", "received_at"),
    "purchases": ("TransTime", "LoadTime"),
}

#: The five columns every purchase report relies on, with the type each is bound to.
PURCHASE_CORE = T.StructType(PURCHASES.fields[:5])

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_LOSSLESS: dict[type, tuple] = {
    T.LongType: _WHOLE,
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.DoubleType: (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


def _converts_without_loss(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(source, T.DecimalType):
        if isinstance(target, T.LongType):
            return source.scale == 0 and source.precision <= 18
        if isinstance(target, T.IntegerType):
            return source.scale == 0 and source.precision <= 9
        if isinstance(target, T.DoubleType):
            return source.precision <= 15
        return False
    return isinstance(source, _LOSSLESS.get(type(target), ()))


def check_schema(found: T.StructType, schema: T.StructType,
                 optional: tuple[str, ...] = ()) -> None:
    """Raise ``ValueError`` naming every column of ``schema`` that ``found`` lacks, unless it is
    ``optional``, or has with a type that cannot be converted without loss."""
    present = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            if field.name in optional:
                continue
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif not _converts_without_loss(present[field.name], field.dataType):
            problems.append(
                f"column {field.name} has type {present[field.name].simpleString()}, "
                f"which does not convert without loss to {field.dataType.simpleString()}")
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))


def bind_schema(df: DataFrame, schema: T.StructType = PURCHASE_CORE) -> DataFrame:
    """Return ``df`` reduced to the columns of ``schema``, cast to their declared types.

    Columns are matched by name; extra columns are dropped. A missing or mistyped column is an
    error (:func:`check_schema`), before any data is read.
    """
    check_schema(df.schema, schema)
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)
