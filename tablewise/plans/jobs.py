"""Standalone jobs: ``python -m tablewise.plans.jobs JOB --input IN --output OUT``.

``IN`` is a folder of input tables (``<name>.parquet``, or ``<name>.csv`` with ``--format
csv``); the word count also accepts a folder of text files (``--text``) and the event-file jobs
a folder of uploaded CSV files (``--uploads``). ``OUT`` is the folder the job writes to. Every
job prints a short report of what it wrote.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.formatting import person_line
from tablewise.functions.status import HEALTHY
from tablewise.operators import model, purchases, tracing, words
from tablewise.schemas import COHORT, PURCHASES, bind_schema
from tablewise.session import build_session
from tablewise.sources.event_csv import parse_event_lines
from tablewise.sources.sinks import (
    preview, publish_single_csv, write_csv_folder, write_lines, write_table,
)
from tablewise.sources.tables import read_csv_table, read_table
from tablewise.sources.text import read_numbered_lines, read_text_folder


class Job:
    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.out = args.output.rstrip("/")
        self.mode = "overwrite" if args.replace else "errorifexists"

    def table(self, name: str) -> DataFrame:
        override = dict(t.split("=", 1) for t in self.args.table or [])
        return read_table(self.spark, self.args.input, name, self.args.format,
                          path=override.get(name))

    def event_lines(self) -> DataFrame:
        if self.args.uploads:
            return read_numbered_lines(self.spark, self.args.input)
        return self.table("event_files")

    def text(self) -> DataFrame:
        if self.args.text:
            return read_text_folder(self.spark, self.args.input)
        return self.table("text_lines").select("path", "value")


def _lines(df: DataFrame, job: Job, name: str) -> None:
    write_lines(df, f"{job.out}/{name}", mode=job.mode)
    print(f"wrote {name} lines to {job.out}/{name}")


def sick_attendees(job: Job) -> None:
    _lines(tracing.sick_attendee_lines(job.table("attendees")), job, "sick_attendees")


def reported_attendees(job: Job) -> None:
    _lines(tracing.reported_attendee_lines(job.table("seating"), job.table("reports")), job,
           "reported_attendees")


def exposed_attendees(job: Job) -> None:
    _lines(tracing.exposed_attendee_lines(job.table("attendees")), job, "exposed_attendees")


def table_health(job: Job) -> None:
    values = (HEALTHY,) if job.args.strict else ("healthy", "not-sick")
    health = tracing.table_health(job.table("attendees"), healthy_values=values)
    _lines(tracing.table_health_lines(health), job, "table_health")


def exposed_from_reports(job: Job) -> None:
    rows = tracing.exposed_from_reports(job.table("seating"), job.table("reports"))
    _lines(rows.select(person_line().alias("line")), job, "exposed_from_reports")


def parse_event_csv(job: Job) -> None:
    good, bad = parse_event_lines(job.event_lines())
    write_table(good, f"{job.out}/attendees", mode=job.mode)
    write_table(bad, f"{job.out}/quarantine", mode=job.mode)
    print(f"parsed rows in {job.out}/attendees; quarantined lines in {job.out}/quarantine")


def exposed_from_event_files(job: Job) -> None:
    good, bad = parse_event_lines(job.event_lines())
    write_table(bad, f"{job.out}/quarantine", mode=job.mode)
    exposed = tracing.exposed_attendees(good)
    _lines(exposed.select(person_line().alias("line")), job, "exposed_attendees")


def table_health_from_event_files(job: Job) -> None:
    good, bad = parse_event_lines(job.event_lines())
    write_table(bad, f"{job.out}/quarantine", mode=job.mode)
    _lines(tracing.table_health_lines(tracing.table_health(good, trim_controls=False)), job,
           "table_health")


def small_purchases(job: Job) -> None:
    rows = purchases.small_purchases(bind_schema(job.table("purchases"), PURCHASES))
    write_csv_folder(rows, f"{job.out}/small_purchases", mode=job.mode)
    preview(rows).show(truncate=False)


def basket_stats(job: Job) -> None:
    source = job.table("purchases")
    if not job.args.all:
        source = purchases.small_purchases(source)
    stats = purchases.basket_stats(source)
    write_table(stats, f"{job.out}/basket_stats", mode=job.mode)
    stats.orderBy("TransNumItems").show(truncate=False)


def cohort_spend(job: Job) -> None:
    result = purchases.cohort_spend(purchases.small_purchases(job.table("purchases")),
                                    job.table("customers"))
    print("published", publish_single_csv(result, f"{job.out}/cohort_spend.csv",
                                          overwrite=job.args.replace))


def small_purchase_cohort_report(job: Job) -> None:
    folder = f"{job.out}/small_purchases"
    write_csv_folder(purchases.small_purchases(bind_schema(job.table("purchases"), PURCHASES)),
                     folder, mode=job.mode)
    reread = read_csv_table(job.spark, folder, PURCHASES, trim=False, multi_line=True)
    target = publish_single_csv(purchases.cohort_spend(reread, job.table("customers")),
                                f"{job.out}/cohort_spend.csv", overwrite=job.args.replace)
    read_csv_table(job.spark, target, COHORT).show(truncate=False)


def overspenders(job: Job) -> None:
    result = purchases.overspenders(job.table("purchases"), job.table("customers"))
    write_table(result, f"{job.out}/overspenders", mode=job.mode)
    result.show(truncate=False)


def purchase_validation(job: Job) -> None:
    good, bad = purchases.validate_purchases(job.table("purchases"))
    write_table(good, f"{job.out}/clean_purchases", mode=job.mode)
    write_table(bad, f"{job.out}/quarantine", mode=job.mode)
    job.spark.read.parquet(f"{job.out}/quarantine").groupBy("reason").count() \
        .orderBy("reason").show(truncate=False)


def dedup_purchases(job: Job) -> None:
    source = job.table("purchases")
    write_table(purchases.dedup_purchases(source), f"{job.out}/purchases", mode=job.mode)
    kept = job.spark.read.parquet(f"{job.out}/purchases").count()
    print(f"removed {source.count() - kept} repeated rows; kept {kept}")


def customer_validation(job: Job) -> None:
    write_table(purchases.customer_validation(job.table("customers")), f"{job.out}/quarantine",
                mode=job.mode)
    print(f"failing customers in {job.out}/quarantine")


def spend_features(job: Job) -> None:
    source = job.table("purchases")
    feats = model.spend_features(source, job.table("customers"))
    write_table(feats, f"{job.out}/spend_features", mode=job.mode)
    kept = job.spark.read.parquet(f"{job.out}/spend_features").count()
    print(f"left out {source.count() - kept} purchases with a missing customer or value")


def spend_model(job: Job) -> None:
    feats = model.spend_features(job.table("purchases"), job.table("customers"))
    fitted, predictions, summary = model.spend_model(feats)
    writer = fitted.write().overwrite() if job.args.replace else fitted.write()
    writer.save(f"{job.out}/spend_model")
    predictions.select(*model.FEATURES, model.LABEL, "prediction").show(truncate=False)
    for row in model.spend_metric_lines(summary).collect():
        print(row.line)


def spend_model_score_all(job: Job) -> None:
    fitted = PipelineModel.load(job.args.model)
    scored = model.score_purchases(fitted, job.table("purchases"), job.table("customers"))
    write_table(scored, f"{job.out}/predictions", mode=job.mode)
    print(f"predictions in {job.out}/predictions")


def word_count(job: Job) -> None:
    counts = words.word_count(job.text())
    write_table(counts, f"{job.out}/word_count", mode=job.mode)
    _lines(words.word_count_lines(job.spark.read.parquet(f"{job.out}/word_count")), job,
           "word_count_lines")


JOBS = {f.__name__: f for f in [
    sick_attendees, reported_attendees, exposed_attendees, table_health, exposed_from_reports,
    parse_event_csv, exposed_from_event_files, table_health_from_event_files, small_purchases,
    basket_stats, cohort_spend, small_purchase_cohort_report, overspenders,
    purchase_validation, dedup_purchases, customer_validation, spend_features, spend_model,
    spend_model_score_all, word_count,
]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewise.plans.jobs", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--table", action="append", metavar="NAME=PATH",
                        help="read table NAME from PATH instead of the input folder")
    parser.add_argument("--text", action="store_true", help="input is a folder of text files")
    parser.add_argument("--uploads", action="store_true",
                        help="input is a folder of uploaded attendee CSV files")
    parser.add_argument("--strict", action="store_true",
                        help="table_health: only 'healthy' counts as healthy")
    parser.add_argument("--all", action="store_true", help="basket_stats: all purchases")
    parser.add_argument("--model", help="spend_model_score_all: saved model folder")
    parser.add_argument("--replace", action="store_true",
                        help="replace results left in the output folder by an earlier run")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"tablewise-{args.job}", args.master)
    try:
        JOBS[args.job](Job(spark, args))
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
