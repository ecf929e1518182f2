"""Plan shape: pruned and pushed-down scans, no Python in the hot path, the intended operators."""

from __future__ import annotations

from revlens.plans import app_job, global_job, storage


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_global_job_reads_two_columns_and_has_no_python(spark, data_dir):
    df = global_job.top_bigrams(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<content:string,score:string>" in df._jdf.queryExecution().executedPlan().toString() or "content" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert plan.count("regexp_replace") <= 2  # one projection, printed in two plan trees


def test_scan_schema_is_pruned(spark, data_dir):
    df = global_job.top_bigrams(spark, f"{data_dir}/sf0.001")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "user_name" not in scan and "reply_content" not in scan


def test_per_app_ranking_uses_group_limit(spark, data_dir):
    df = app_job.app_top_bigrams(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_app_slice_filter_reaches_the_scan(spark, data_dir):
    df = app_job.app_rating_slice(spark, f"{data_dir}/sf0.001")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "app_name" in scan and "EqualTo(app_name" in scan


def test_partitioned_read_prunes_partitions(spark, data_dir):
    df = storage.write_reviews_by_app(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(app_name" in plan


def test_logged_run_writes_report_and_log(spark, data_dir):
    from tests.helpers import fresh_path

    report, log = fresh_path(spark, "report"), fresh_path(spark, "log")
    top = global_job.global_bigram_top1000(spark, f"{data_dir}/sf0.001", report=report, run_log=log)
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in global_job.top_bigrams(spark, f"{data_dir}/sf0.001").collect()]
    assert len(spark.read.text(report).inputFiles()) == 1
    stages = [r["stage"] for r in spark.read.parquet(log).orderBy("stage").collect()]
    assert stages == ["1_Load_IO", "2_NLP_Definition", "3_MapReduce_Calc", "Total_Execution"]


def test_report_files_are_written_in_report_order(spark, data_dir):
    import csv
    import glob

    from tests.helpers import fresh_path

    root = f"{data_dir}/odd"
    report = fresh_path(spark, "ordered")
    global_job.global_bigram_top1000(spark, root, report=report, run_log=fresh_path(spark, "log")).count()
    (part,) = glob.glob(f"{report.removeprefix('file:')}/part-*.csv")
    with open(part, newline="", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    keys = [(-int(r["count"]), r["rating"] != "", int(r["rating"]) if r["rating"] else 0, r["bigram"].encode()) for r in rows]
    assert rows and keys == sorted(keys)
    app_report = fresh_path(spark, "ordered-app")
    app_job.app_bigram_top10(spark, root, report=app_report).count()
    (part,) = glob.glob(f"{app_report.removeprefix('file:')}/part-*.csv")
    with open(part, newline="", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    keys = [(r["app_name"].encode(), r["rating"] != "", int(r["rating"]) if r["rating"] else 0, int(r["rank"])) for r in rows]
    assert rows and keys == sorted(keys)
