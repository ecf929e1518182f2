"""Command line runs, partitioned storage by app, and percent-decoding against Python."""

from __future__ import annotations

import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.__main__ import main
from revlens.functions import decode_name
from revlens.plans import storage
from tests.helpers import fresh_path, rows_of


def test_cli_runs_a_job_by_name(spark, data_dir):
    out = fresh_path(spark, "cli")
    assert main(["job", "list_apps", "--tables", f"{data_dir}/odd", "--out", out]) == 0
    got = rows_of(spark.read.parquet(out).collect())
    want = rows_of(spark.read.parquet(f"{data_dir}/odd/app_reviews.parquet").groupBy("app_name").count().collect())
    assert got == want


def test_partitioned_store_keeps_null_apps_and_one_copy(spark, data_dir):
    root = f"{data_dir}/odd"
    out = fresh_path(spark, "by-app")
    storage.write_reviews_by_app(spark, root, out=out)
    storage.write_reviews_by_app(spark, root, out=out)
    cols = ["review_id", "app_name", "content", "score", "at", "ingested_at"]
    src = spark.read.parquet(f"{root}/app_reviews.parquet").select(*cols)
    stored = spark.read.schema(src.schema).parquet(out).select(*cols)
    assert rows_of(stored.collect()) == rows_of(src.collect())
    nulls = storage.write_reviews_by_app(spark, root, app="Pixel%20Farm%20Saga", out=fresh_path(spark, "by-app"))
    assert nulls.where(F.col("app_name").isNull()).count() == 0


def py_decode(tag: str) -> str:
    """Percent-decoding with '+' kept and any malformed escape or byte leaving the tag as is."""
    if "%" in tag:
        parts = tag.split("%")[1:]
        if any(len(p) < 2 or any(c not in "0123456789abcdefABCDEF" for c in p[:2]) for p in parts):
            return tag
    try:
        return urllib.parse.unquote(tag, errors="strict")
    except UnicodeDecodeError:
        return tag


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab +&%2025C3A9zZ.")), min_size=1, max_size=12), min_size=1, max_size=15))
def test_decode_matches_python(spark, tags):
    df = spark.createDataFrame([(t,) for t in tags], "t string")
    got = [r[0] for r in df.select(decode_name("t")).collect()]
    assert got == [py_decode(t) for t in tags]


def test_cli_prepare_and_global_run(spark, data_dir):
    import os

    exports = fresh_path(spark, "exports").removeprefix("file:")
    # Made-up export file for the test.
    os.makedirs(f"{exports}/1", exist_ok=True)
    with open(f"{exports}/1/Tiny App.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("reviewId,userName,content,score,thumbsUpCount,reviewCreatedVersion,at,appVersion\n")
        fh.write('rv-1,ann,"great sound, great sound quality",5,1,1.0,2024-01-01 00:00:00,1.0\n')
        fh.write("rv-2,bob,crashes on start crashes again,1,0,1.0,2024-01-02 00:00:00,1.0\n")
    out, report, log = fresh_path(spark, "prepared"), fresh_path(spark, "report"), fresh_path(spark, "log")
    assert main(["prepare", "--exports", exports, "--out", out, "--target-rows", "10"]) == 0
    assert spark.read.parquet(out).count() == 2 * (10 // 2 + 1)
    stop = fresh_path(spark, "stop")
    spark.createDataFrame([("on", "english", "all")], "word string, list_name string, used_by string").write.parquet(stop)
    assert main(["global", "--dataset", out, "--stop-words", stop, "--report", report, "--run-log", log]) == 0
    top = {(r[0], r[1]): r[2] for r in spark.read.option("header", True).csv(report).collect()}
    assert top[("5", "great sound")] == str(2 * 6) and top[("1", "crashes start")] == "6"
    assert spark.read.parquet(log).count() == 4
    spark.read.parquet(out).withColumn("app_name", F.lit("Tiny")).write.parquet(f"{out}-apps")
    run = ["--dataset", f"{out}-apps", "--stop-words", stop, "--report", f"{report}-apps", "--run-log", log, "--own-words", "Sound,start"]
    assert main(["per-app", *run]) == 0
    top = {(r["rating"], r["bigram"]): r["count"] for r in spark.read.option("header", True).csv(f"{report}-apps").collect()}
    assert top == {("5", "great great"): "6", ("5", "great quality"): "6", ("1", "crashes crashes"): "6", ("1", "crashes again"): "6"}
    assert sorted(r["job"] for r in spark.read.parquet(log).collect()) == ["global"] * 4 + ["per_app"] * 4
    assert main(["load", "--exports", exports, "--out", f"{out}-all", "--type", "at=timestamp"]) == 0
    assert dict(spark.read.parquet(f"{out}-all").dtypes)["at"] == "timestamp"


def test_null_and_empty_apps_come_back_from_their_shared_partition(spark, data_dir):
    root = fresh_path(spark, "apps")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/app_reviews.parquet")
    app = F.when(F.crc32("review_id") % 3 == 0, F.lit("")).when(F.crc32("review_id") % 3 == 1, F.lit(" a/b% "))
    rows.withColumn("app_name", app).write.parquet(f"{root}/app_reviews.parquet")
    stored = spark.read.parquet(f"{root}/app_reviews.parquet")
    for name in (None, "", " a/b% "):
        got = storage.write_reviews_by_app(spark, root, name)
        assert rows_of(got.collect()) == rows_of(stored.where(F.col("app_name").eqNullSafe(F.lit(name))).select(*got.columns).collect())
