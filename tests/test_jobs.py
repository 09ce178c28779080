"""The command-line jobs, run in-process against the shared session."""

import argparse
import os

from tablewise.plans import jobs


def _job(spark, data_dir, out, **flags):
    args = argparse.Namespace(input=os.path.join(data_dir, "sf0.001"), output=out,
                              format="parquet", text=False, uploads=False, strict=False,
                              all=False, model=None, replace=False, table=None)
    for key, value in flags.items():
        setattr(args, key, value)
    return jobs.Job(spark, args)


def test_line_jobs_and_replace(spark, data_dir, workdir):
    jobs.table_health(_job(spark, data_dir, workdir))
    lines = spark.read.text(f"{workdir}/table_health").collect()
    assert lines and all(r.value.startswith("Table: ") for r in lines)
    jobs.table_health(_job(spark, data_dir, workdir, strict=True, replace=True))
    assert spark.read.text(f"{workdir}/table_health").count() == len(lines)


def test_cohort_and_validation_jobs(spark, data_dir, workdir):
    jobs.small_purchase_cohort_report(_job(spark, data_dir, workdir))
    assert os.path.isfile(f"{workdir}/cohort_spend.csv")
    assert sorted(os.listdir(workdir)) == ["cohort_spend.csv", "small_purchases"]
    jobs.purchase_validation(_job(spark, data_dir, workdir))
    clean = spark.read.parquet(f"{workdir}/clean_purchases").count()
    bad = spark.read.parquet(f"{workdir}/quarantine").count()
    total = spark.read.parquet(os.path.join(data_dir, "sf0.001", "purchases.parquet")).count()
    assert clean + bad == total


def test_upload_folder(spark, data_dir, workdir):
    os.makedirs(f"{workdir}/up")
    # A made-up upload with one malformed line.
    with open(f"{workdir}/up/a.csv", "w") as fh:
        fh.write("id,name,table_i,test\n1,Ann,5,sick\n2,\"B, b\",5,not-sick\nbad line\n")
    out = f"{workdir}/out"
    jobs.exposed_from_event_files(_job(spark, data_dir, out, input=f"{workdir}/up",
                                       uploads=True))
    assert [r.value for r in spark.read.text(f"{out}/exposed_attendees").collect()] == \
        ["Person(2,B, b,5,not-sick)"]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_csv_exports_with_their_own_file_names(spark, data_dir, workdir):
    # Made-up CSV exports for the test: reports without timestamps, purchases without times.
    with open(f"{workdir}/Mega_Event_No_Disclosure.csv", "w") as fh:
        fh.write("id,name,table_i\n1,Ann,5\n2,Ben,5\n3,Cy,6\n")
    with open(f"{workdir}/Reported_Illnesses.csv", "w") as fh:
        fh.write("id,test\n1,sick\n")
    with open(f"{workdir}/Purchases.csv", "w") as fh:
        fh.write("TransID,CustID,TransTotal,TransNumItems,TransDesc\n1,1,99.5,2,a b\n")
    job = _job(spark, data_dir, f"{workdir}/out", format="csv", input=workdir, table=[
        f"seating={workdir}/Mega_Event_No_Disclosure.csv",
        f"reports={workdir}/Reported_Illnesses.csv",
        f"purchases={workdir}/Purchases.csv"])
    jobs.exposed_from_reports(job)
    assert [r.value for r in spark.read.text(f"{workdir}/out/exposed_from_reports").collect()] \
        == ["Person(2,Ben,5,not-sick)"]
    purchases = job.table("purchases").collect()
    assert purchases[0].TransTotal == 99.5 and purchases[0].LoadTime is None


def test_every_job_runs(spark, data_dir, workdir, capsys):
    out = f"{workdir}/all"
    for name in sorted(jobs.JOBS):
        if name in ("spend_model_score_all", "exposed_from_event_files",
                    "table_health_from_event_files", "parse_event_csv"):
            continue
        jobs.JOBS[name](_job(spark, data_dir, out, replace=True))
    jobs.spend_model_score_all(_job(spark, data_dir, out, model=f"{out}/spend_model"))
    for name in ("parse_event_csv", "exposed_from_event_files", "table_health_from_event_files"):
        jobs.JOBS[name](_job(spark, data_dir, f"{workdir}/{name}"))
    printed = capsys.readouterr().out
    assert "Root Mean Squared Error (RMSE): " in printed and "removed " in printed
    produced = set(os.listdir(out))
    assert {"sick_attendees", "reported_attendees", "exposed_attendees", "table_health",
            "small_purchases", "basket_stats", "cohort_spend.csv", "overspenders",
            "predictions", "word_count", "word_count_lines", "spend_features"} <= produced
    total = spark.read.parquet(os.path.join(data_dir, "sf0.001", "purchases.parquet")).count()
    assert spark.read.parquet(f"{out}/predictions").count() == total
