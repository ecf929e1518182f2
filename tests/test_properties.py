"""Laws of the jobs: per-app counts never exceed whole-corpus counts, partitioning does not
change results, and ANSI mode does not change results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators.counts import phrase_counts, top_k
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.reviews import drop_incomplete, to_reviews
from revlens.plans import app_job, global_job
from revlens.plans.common import load_stop_set
from tests.helpers import rows_of


def test_per_app_counts_sum_below_global_counts(spark, data_dir):
    root = f"{data_dir}/odd"
    per_app = app_job.bigram_counts_by_app_rating(spark, root)
    summed = {(r[0], r[1]): r[2] for r in per_app.groupBy("rating", "bigram").agg(F.sum("count")).collect()}
    glob = {(r[0], r[1]): r[2] for r in global_job.bigram_counts_by_rating(spark, root, scope="app").collect()}
    assert summed and all(v <= glob[k] for k, v in summed.items())


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_ranking_does_not_depend_on_partitioning(spark, data_dir, parts):
    root = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{root}/app_reviews.parquet").repartition(parts)
    reviews = drop_incomplete(to_reviews(raw, keep=[]), "global")
    got = top_k(phrase_counts(phrase_occurrences(reviews, load_stop_set(spark, root))), 1000).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in global_job.global_bigram_top1000(spark, root).collect()]


@pytest.mark.parametrize("job", [global_job.global_bigram_top1000, app_job.app_bigram_top10])
def test_results_equal_with_ansi_off(spark, data_dir, job):
    root = f"{data_dir}/odd"
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = rows_of(job(spark, root).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = rows_of(job(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert on == off
