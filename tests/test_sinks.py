"""Readers and sinks: CSV round trips, single-file publishing, previews and text folders."""

import os

import pytest
from pyspark.sql import functions as F

from tablewise.schemas import PURCHASES
from tablewise.sources.sinks import preview, publish_single_csv, write_csv_folder
from tablewise.sources.tables import read_csv_table
from tablewise.sources.text import read_text_folder

from .conftest import rows

# Made-up descriptions for the test: quotes, commas, padding, empty, null, line break.
TRICKY = ['say "hi", ok', "  padded  ", "", None, "naïve, ünïcode", "two\nlines"]


def _purchases(spark):
    data = [(i, i, 10.5 + i, i, d) for i, d in enumerate(TRICKY)]
    return spark.createDataFrame(data, "TransID long, CustID long, TransTotal double, "
                                       "TransNumItems int, TransDesc string").select(
        "*", F.to_timestamp(F.lit("2026-01-01 10:00:00.123456")).alias("TransTime"),
        F.to_timestamp(F.lit("2026-01-01 10:00:00")).alias("LoadTime"))


def test_csv_folder_round_trip(spark, workdir):
    df = _purchases(spark)
    write_csv_folder(df, f"{workdir}/p")
    back = read_csv_table(spark, f"{workdir}/p", PURCHASES, trim=False, multi_line=True)
    assert rows(back) == rows(df)


def test_publish_single_file_replaces_only_when_complete(spark, workdir):
    target = f"{workdir}/out.csv"
    publish_single_csv(spark.createDataFrame([(1, "a")], "k int, v string"), target)
    publish_single_csv(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), target,
                       overwrite=True)
    with open(target) as fh:
        assert sorted(fh.read().splitlines()) == ["2,b", "3,c", "k,v"]
    assert sorted(os.listdir(workdir)) == ["out.csv"]
    back = read_csv_table(spark, target, spark.createDataFrame([], "k int, v string").schema)
    assert rows(back) == [(2, "b"), (3, "c")]
    with pytest.raises(FileExistsError):
        publish_single_csv(spark.createDataFrame([(4, "d")], "k int, v string"), target)


def test_preview_shortens_long_values(spark):
    got = preview(_purchases(spark)).collect()
    assert len(got) == 6
    by_id = {r.TransID: r for r in got}
    assert by_id["0"].TransTime == "2026-01-01 10:00:..."
    assert by_id["3"].TransDesc == "null" and by_id["0"].TransTotal == "10.5"
    long_row = preview(spark.createDataFrame([("x" * 25,)], "s string")).collect()[0]
    assert long_row.s == "x" * 17 + "..."


def test_text_folder(spark, workdir):
    os.makedirs(f"{workdir}/t/sub")
    with open(f"{workdir}/t/1.txt", "w") as fh:
        fh.write("Hello Spark\nHello Scala")
    with open(f"{workdir}/t/sub/2.txt", "w") as fh:
        fh.write("Hello Spark\nHello Scala")
    from tablewise.operators.words import word_count
    got = dict(rows(word_count(read_text_folder(spark, f"{workdir}/t"))))
    assert got == {"Hello": 4, "Spark": 2, "Scala": 2}


def test_inferred_csv(spark, workdir):
    from tablewise.sources.tables import read_csv_inferred
    with open(f"{workdir}/c.csv", "w") as fh:
        fh.write('CustID,Name,Age\n1,"Ann, Jr",18\n2,Ben,40\n')
    df = read_csv_inferred(spark, f"{workdir}/c.csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "int"]
    assert rows(df) == [(1, "Ann, Jr", 18), (2, "Ben", 40)]


def test_sinks_do_not_replace_unless_asked(spark, workdir):
    from pyspark.errors import AnalysisException
    from tablewise.sources.sinks import write_table
    df = spark.createDataFrame([(1,)], "k int")
    write_table(df, f"{workdir}/t")
    with pytest.raises(AnalysisException):
        write_table(df, f"{workdir}/t")
    write_table(spark.createDataFrame([(2,)], "k int"), f"{workdir}/t", mode="overwrite")
    assert rows(spark.read.parquet(f"{workdir}/t")) == [(2,)]


def test_cluster_conf_scales_with_input():
    from tablewise.session import cluster_conf
    small = cluster_conf(10 * 1024 ** 3, 64)
    large = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 // 2
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_numbered_lines_across_splits(spark, workdir):
    from tablewise.sources.text import read_numbered_lines
    os.makedirs(f"{workdir}/u")
    with open(f"{workdir}/u/big.csv", "w") as fh:
        fh.write("\n".join(f"line {i} " + "x" * (i % 37) for i in range(1, 3001)) + "\n")
    with open(f"{workdir}/u/small.csv", "w") as fh:
        fh.write("head\r\nrow one\r\n\r\nrow three")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_numbered_lines(spark, f"{workdir}/u")
        assert df.rdd.getNumPartitions() > 5
        got = {(os.path.basename(r.path), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 3004
    assert all(got[("big.csv", i)].startswith(f"line {i} ") for i in range(1, 3001))
    assert [got[("small.csv", i)] for i in range(1, 5)] == ["head", "row one", "", "row three"]


def test_plain_csv_splits_at_every_comma(spark, workdir):
    from tablewise.sources.tables import read_plain_csv
    # Made-up rows for the test; the quoted name contains a comma.
    with open(f"{workdir}/plain.csv", "w") as fh:
        fh.write('id,name,table_i,test\n1,Ada,10,sick\n2,"Bo, Jr",10,not-sick\n')
    df = read_plain_csv(spark, f"{workdir}/plain.csv",
                        spark.createDataFrame([], "id string, name string, table_i string, "
                                                  "test string").schema)
    assert rows(df) == [("1", "Ada", "10", "sick"), ("2", '"Bo', ' Jr"', "10")]


def test_registered_views(spark, data_dir):
    from tablewise.sources import register_tables
    names = register_tables(spark, os.path.join(data_dir, "sf0.001"), ["purchases", "customers"])
    assert names == ["purchases", "customers"]
    n = spark.sql("SELECT count(*) AS n FROM purchases p JOIN customers c USING (CustID)")
    assert n.collect()[0].n > 0
    assert spark.table("purchases").schema["TransTime"].dataType.simpleString() == "timestamp"
