"""Incremental jobs: merging drops one at a time, all at once or twice gives the same table."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.plans import global_job
from revlens.plans.ingest import incremental_bigram_counts, incremental_review_upsert
from tests.helpers import fresh_path, rows_of


def _store(spark):
    return fresh_path(spark, "t")


def _copy_with_drops(spark, src, dst, drop_ids):
    for name in ("app_reviews", "stop_words"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    drops = spark.read.parquet(f"{src}/review_drops.parquet")
    drops.where(F.col("drop_id").isin(drop_ids)).write.parquet(f"{dst}/review_drops.parquet")


def test_upsert_one_at_a_time_equals_all_at_once_and_rerun(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    ids = [r["drop_id"] for r in spark.read.parquet(f"{src}/review_drops.parquet").orderBy("landed_at").collect()]
    once = rows_of(incremental_review_upsert(spark, src, _store(spark)).collect())
    store = _store(spark)
    for i in range(1, len(ids) + 1):
        stage = _store(spark)
        _copy_with_drops(spark, src, stage, ids[:i])
        step = incremental_review_upsert(spark, stage, store)
    stepwise = rows_of(step.collect())
    again = rows_of(incremental_review_upsert(spark, src, store).collect())
    assert once == stepwise == again
    assert len({r[0] for r in once}) == len(once)


def test_incremental_counts_equal_batch_recount(spark, data_dir):
    from revlens.operators.counts import phrase_counts
    from revlens.operators.phrases import phrase_occurrences
    from revlens.operators.reviews import drop_incomplete, to_reviews
    from revlens.plans.common import load_stop_set
    from revlens.plans.ingest import first_deliveries
    from revlens.sources.csv_exports import is_cut_off, read_export_table

    src = f"{data_dir}/odd"
    store = _store(spark)
    first = rows_of(incremental_bigram_counts(spark, src, store).collect())
    rerun = rows_of(incremental_bigram_counts(spark, src, store).collect())
    assert first == rerun
    drops = spark.read.parquet(f"{src}/review_drops.parquet")
    digests = drops.select("drop_id", "file_name", "landed_at", F.sha2("csv_text", 256).alias("digest"))
    originals = drops.join(first_deliveries(digests, digests.limit(0)), "drop_id", "left_semi")
    records = read_export_table(originals).where(~is_cut_off()).select("content", "score")
    stored = spark.read.parquet(f"{src}/app_reviews.parquet").select("content", "score")
    everything = drop_incomplete(to_reviews(stored.unionByName(records), keep=[]), "global")
    recount = rows_of(phrase_counts(phrase_occurrences(everything, load_stop_set(spark, src))).collect())
    assert first == recount


def test_a_twin_that_comes_late_with_an_earlier_landing_time_adds_nothing(spark, data_dir):
    src, store, late = f"{data_dir}/sf0.001", _store(spark), _store(spark)
    before = rows_of(incremental_bigram_counts(spark, src, store).collect())
    _copy_with_drops(spark, src, late, [])
    drops = spark.read.parquet(f"{src}/review_drops.parquet")
    twins = drops.withColumn("drop_id", F.col("drop_id") + 1_000_000).withColumn("landed_at", F.col("landed_at") - F.expr("INTERVAL 9 DAYS"))
    twins.union(drops).write.mode("overwrite").parquet(f"{late}/review_drops.parquet")
    assert rows_of(incremental_bigram_counts(spark, late, store).collect()) == before
