"""Streaming jobs reach the batch results, including across a stop and a restart."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from revlens.plans import app_job, global_job, quality
from revlens.streaming import jobs
from tests.helpers import fresh_path, rows_of


def _fresh(spark, name):
    return fresh_path(spark, name)


def _split_reviews(spark, src, parts):
    """A table folder whose review table is several files, arriving one by one."""
    dst = _fresh(spark, "split")
    reviews = spark.read.parquet(f"{src}/app_reviews.parquet")
    bucket = F.pmod(F.xxhash64("review_id", "ingested_at"), F.lit(parts))
    for i in range(parts):
        reviews.where(bucket == i).coalesce(1).write.mode("append").parquet(f"{dst}/app_reviews.parquet")
    spark.read.parquet(f"{src}/stop_words.parquet").write.parquet(f"{dst}/stop_words.parquet")
    return dst


def test_streaming_counts_survive_restart(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    root = _split_reviews(spark, src, 3)
    out, ckpt = _fresh(spark, "out"), _fresh(spark, "ckpt")
    jobs.run_to_end(jobs.start_bigram_counts(spark, root, out, ckpt))
    want = rows_of(global_job.bigram_counts_by_rating(spark, src).collect())
    assert jobs.compact_counts(spark, out) is not None
    jobs.run_to_end(jobs.start_bigram_counts(spark, root, out, ckpt))
    assert rows_of(jobs.current_counts(spark, out).collect()) == want


def test_streaming_app_top10_equals_batch(spark, data_dir):
    src = f"{data_dir}/odd"
    got = rows_of(jobs.streaming_app_top10(spark, src).collect())
    assert got == rows_of(app_job.app_bigram_top10(spark, src).collect())


def test_streaming_dedupe_equals_batch(spark, data_dir):
    src = f"{data_dir}/odd"
    root = _split_reviews(spark, src, 2)
    got = rows_of(jobs.streaming_dedupe_reviews(spark, root).collect())
    want = rows_of(quality.dedupe_exact_rows(spark, src).drop("copies").collect())
    assert got == want


def test_streaming_drop_ingest_rerun_adds_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    out, ckpt = _fresh(spark, "drops"), _fresh(spark, "drops-ckpt")
    first = rows_of(jobs.streaming_drop_ingest(spark, src, out, ckpt).collect())
    second = rows_of(jobs.streaming_drop_ingest(spark, src, out, ckpt).collect())
    assert first == second
    assert len({(r[0], r[1]) for r in first}) == len(first)


def test_daily_windows_emit_closed_days_only(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    got = jobs.streaming_daily_bigram_windows(spark, src, lateness="2 days")
    occ_days = global_job.occurrences(spark, src, "global", keep=["rating", "at"], extra=["at"])
    from revlens.operators.time import utc_date

    last = spark.read.parquet(f"{src}/app_reviews.parquet").agg(F.max("at")).first()[0]
    want = (
        occ_days.select(utc_date("at").alias("day"), "rating", "bigram")
        .groupBy("day", "rating", "bigram")
        .count()
        .where(F.date_add("day", 1) <= F.to_date(F.lit(last) - F.expr("INTERVAL 2 DAYS")))
    )
    got_rows = rows_of(got.collect())
    assert got_rows and got_rows == rows_of(want.collect())


def test_daily_windows_never_change_after_closing(spark):
    # Made-up reviews for the test, landing as four files in arrival order. The third file is
    # late but arrives in the micro-batch that closes 2024-01-01, so it may still count; the
    # fourth arrives after that day was emitted and must not change it.
    root = _fresh(spark, "late")
    batches = [
        ("r1", "2024-01-01 10:00:00", "2024-01-01 10:00:00"),
        ("r2", "2024-01-10 10:00:00", "2024-01-10 10:00:00"),
        ("r3", "2024-01-01 12:00:00", "2024-01-10 11:00:00"),
        ("r4", "2024-01-01 13:00:00", "2024-01-10 12:00:00"),
    ]
    for review_id, at, ingested in batches:
        time.sleep(1.5)  # distinct modification times: the file stream reads files in that order
        spark.createDataFrame(
            [(review_id, "A", "great sound quality", "5", at, ingested)],
            "review_id string, app_name string, content string, score string, at string, ingested_at string",
        ).selectExpr(
            "review_id", "app_name", "content", "score", "CAST(at AS TIMESTAMP) AS at", "CAST(ingested_at AS TIMESTAMP) AS ingested_at"
        ).coalesce(1).write.mode("append").parquet(f"{root}/app_reviews.parquet")
    spark.createDataFrame([("the", "english", "all")], "word string, list_name string, used_by string").write.parquet(
        f"{root}/stop_words.parquet"
    )
    rows = jobs.streaming_daily_bigram_windows(spark, root, lateness="2 days", files_per_batch=1).collect()
    got = [(str(r["day"]), r["bigram"], r["count"]) for r in rows if r["bigram"] == "great sound"]
    assert got in ([("2024-01-01", "great sound", 1)], [("2024-01-01", "great sound", 2)])
