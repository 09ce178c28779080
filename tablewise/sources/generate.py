"""Distributed generators of test tables with the domains of the input tables.

Rows come from ``spark.range``, so any size is generated in parallel. Every value is a draw
``pmod(xxhash64(seed, tag, id), n)``: it depends on the seed, the column and the row id only,
never on partitioning, so the same call gives the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Syllables of invented names and words (three letters each, so lengths are predictable).
SYLLABLES = ["bar", "cor", "dan", "eli", "fen", "gor", "hal", "isa", "jon", "kem", "lor",
             "mar", "nel", "oru", "pim", "qua", "ros", "sel", "tam", "uri", "ven", "wyn",
             "xan", "yor", "zel"]
#: Street kinds of invented addresses.
STREETS = ["Street", "Lane", "Road", "Way", "Court", "Row"]


def draw(tag: str, n: int, seed: int = 42, key: str = "id") -> Column:
    """A whole number in [0, n) determined by ``seed``, ``tag`` and the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col(key)), F.lit(n))


def _pick(values: list[str], tag: str, seed: int) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (draw(tag, len(values), seed) + 1).cast("int"))


def _word(tag: str, syllables: int, seed: int) -> Column:
    return F.concat(*[_pick(SYLLABLES, f"{tag}{i}", seed) for i in range(syllables)])


def clean_text(col: Column) -> Column:
    """Line breaks become spaces and commas are removed, so a value fits one CSV field."""
    return F.translate(F.regexp_replace(col, r"\r?\n", " "), ",", "")


def person_name(seed: int, tag: str = "name") -> Column:
    """``First Last``: two and two or three syllables, 13 to 16 characters."""
    first = F.initcap(_word(f"{tag}f", 2, seed))
    last2, last3 = F.initcap(_word(f"{tag}l", 2, seed)), F.initcap(_word(f"{tag}l", 3, seed))
    last = F.when(draw(f"{tag}n", 2, seed) == 0, last2).otherwise(last3)
    return clean_text(F.concat_ws(" ", first, last))


def attendees(spark: SparkSession, people: int, tables: int | None = None,
              seed: int = 42) -> DataFrame:
    """``id, name, table_i, test``: a uniform seat among ``tables`` (``people / 5`` by
    default) and ``sick`` with probability 1/16, else ``not-sick``."""
    tables = tables or max(1, people // 5)
    return spark.range(people).select(
        F.col("id"), person_name(seed).alias("name"),
        draw("table", tables, seed).alias("table_i"),
        F.when(draw("test", 16, seed) == 0, F.lit("sick")).otherwise(F.lit("not-sick"))
        .alias("test"))


def seating(attendee_rows: DataFrame) -> DataFrame:
    return attendee_rows.drop("test")


def reports(attendee_rows: DataFrame) -> DataFrame:
    return attendee_rows.where(F.col("test") == "sick").select("id", "test")


def customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``CustID, Name, Age, Address, Salary``: age uniform 18..100, salary 1000..10000."""
    address = F.concat_ws(" ", (draw("house", 9999, seed) + 1).cast("string"),
                          F.initcap(_word("street", 2, seed)), _pick(STREETS, "kind", seed))
    return spark.range(n).select(
        F.col("id").alias("CustID"), person_name(seed, "cname").alias("Name"),
        (18 + draw("age", 83, seed)).cast("int").alias("Age"),
        clean_text(address).alias("Address"),
        (1000 + draw("salary", 9001, seed)).cast("int").alias("Salary"))


def purchases(spark: SparkSession, n: int, customer_count: int, seed: int = 42) -> DataFrame:
    """``TransID, CustID, TransTotal, TransNumItems, TransDesc``: customer, amount (whole cents
    from 10.00 to 2000.00) and item count (1..15) drawn independently; descriptions of five
    to ten four-letter words, 24 to 49 characters."""
    words = [F.concat(_pick(SYLLABLES, f"d{i}", seed), F.lit("s")) for i in range(10)]
    count = (5 + draw("dlen", 6, seed)).cast("int")
    desc = F.array_join(F.slice(F.array(*words), 1, count), " ")
    return spark.range(n).select(
        F.col("id").alias("TransID"), draw("cust", customer_count, seed).alias("CustID"),
        ((1000 + draw("total", 199001, seed)) / F.lit(100.0)).alias("TransTotal"),
        (1 + draw("items", 15, seed)).cast("int").alias("TransNumItems"),
        clean_text(F.initcap(desc)).alias("TransDesc"))
