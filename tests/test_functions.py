"""Column expressions: status normalisation, money, rendering, hash draws and case folding."""

from pyspark.sql import functions as F

from tablewise.functions.formatting import plain_decimal
from tablewise.functions.hashing import bucket, uniform
from tablewise.functions.money import cents, is_whole_cents
from tablewise.functions.status import is_one_of, is_sick, normalize_status
from tablewise.functions.tokens import fold_case, tokens


def test_status_normalisation(spark):
    values = [("sick",), (" SICK\t",), ("\x01Sick\r\n",), ("si ck",), ("",), (None,), ("Healthy ",)]
    df = spark.createDataFrame(values, "test string")
    got = [tuple(r) for r in df.select(normalize_status("test"), is_sick("test"),
                                       is_one_of("test", ["healthy", "not-sick"])).collect()]
    assert got == [("sick", True, False), ("sick", True, False), ("sick", True, False),
                   ("si ck", False, False), ("", False, False), (None, False, False),
                   ("healthy", False, True)]
    lower_only = df.select(is_sick("test", trim_controls=False).alias("s")).collect()
    assert [r.s for r in lower_only] == [True, False, False, False, False, False, False]


def test_cents_and_whole_cents(spark):
    df = spark.createDataFrame([(367.16,), (379.50,), (253.34,), (10.005,), (None,)], "x double")
    got = df.select(cents("x").alias("c"), is_whole_cents("x").alias("w")).collect()
    assert [r.c for r in got[:3]] == [36716, 37950, 25334] and sum(r.c for r in got[:3]) == 100000
    assert [r.w for r in got] == [True, True, True, False, None]


def test_plain_decimal(spark):
    df = spark.createDataFrame([(240.5,), (1e-5,), (12345678.25,), (0.0,), (None,), (-3.5e8,)],
                               "x double")
    got = [r[0] for r in df.select(plain_decimal("x")).collect()]
    assert got == ["240.5", "0.00001", "12345678.25", "0.0", None, "-350000000.0"]


def test_hash_draws(spark):
    df = spark.range(20000)
    stats = df.select(uniform("id", 42, "t").alias("u"), bucket("id", 42, 3, "b").alias("b")) \
        .agg(F.min("u"), F.max("u"), F.avg("u"), F.min("b"), F.max("b")).collect()[0]
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01
    assert (stats[3], stats[4]) == (0, 2)
    again = df.select(uniform("id", 42, "t").alias("u")).repartition(7)
    assert sorted(r.u for r in again.collect())[:5] == \
        sorted(r.u for r in df.select(uniform("id", 42, "t").alias("u")).collect())[:5]


def test_tokens_and_folding(spark):
    df = spark.createDataFrame([(" A  b ",), ("   ",), ("",), ("ΣΟΦΟΣ İi",), (None,)], "v string")
    got = [tuple(r) for r in df.select(tokens("v"), fold_case("v")).collect()]
    assert got[0] == (["", "A", "", "b"], " a  b ")
    assert got[1][0] == [] and got[2][0] == [""]
    assert got[3][1] == "σοφοσ ii" and got[4] == (None, None)
