"""Exports as files and as delivered rows: the same records, tags and prepared dataset."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from revlens.operators.counts import phrase_counts, top_k
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.reviews import drop_incomplete, to_reviews
from revlens.operators.stopwords import stop_set
from revlens.plans import global_job, ingest
from revlens.sources.csv_exports import EXPORT_COLUMNS, read_export_files, typed
from tests.helpers import fresh_path, rows_of

TEXT_COLUMNS = ["reviewId", "userName", "content", "score", "reviewCreatedVersion", "appVersion"]


@pytest.fixture(scope="module")
def export_folder(spark, data_dir, tmp_path_factory):
    """Every delivery of the smallest tables as a file of its own."""
    folder = tmp_path_factory.mktemp("exports")
    for r in spark.read.parquet(f"{data_dir}/sf0.001/review_drops.parquet").collect():
        (folder / str(r["drop_id"])).mkdir()
        (folder / str(r["drop_id"]) / r["file_name"]).write_text(r["csv_text"], encoding="utf-8", newline="")
    return str(folder)


def test_files_and_delivered_rows_match_duckdb(spark, data_dir, export_folder):
    sql = (
        f"SELECT {', '.join(TEXT_COLUMNS)} FROM read_csv('{export_folder}/*/*.csv', header=true, union_by_name=true, "
        "all_varchar=true, quote='\"', escape='\"', null_padding=true, parallel=false)"
    )
    want = sorted(duckdb.sql(sql).fetchall(), key=repr)
    for records in (read_export_files(spark, export_folder), ingest.read_review_csv(spark, f"{data_dir}/sf0.001")):
        assert sorted((tuple(r) for r in records.select(*TEXT_COLUMNS).collect()), key=repr) == want


def test_tags_come_from_file_names(spark, data_dir, export_folder):
    root = f"{data_dir}/sf0.001"
    names = {r["file_name"] for r in spark.read.parquet(f"{root}/review_drops.parquet").collect()}
    want = {n.replace("%", "%25").replace(" ", "%20").replace(".csv", "") for n in names}
    assert {r["app_name"] for r in ingest.tag_app_from_file(spark, root).collect()} == want
    assert {r["app_name"] for r in read_export_files(spark, export_folder).collect()} == want


def test_exports_that_spark_would_skip_are_an_error(spark, tmp_path):
    (tmp_path / "_Hidden App.csv").write_text("reviewId\n1\n")
    with pytest.raises(ValueError, match="_Hidden App.csv"):
        read_export_files(spark, str(tmp_path))


def test_prepared_dataset_is_replaced_as_a_whole(spark, export_folder):
    out = fresh_path(spark, "prepared")
    for _ in range(2):
        stored, summary = ingest.prepare_reviews(read_export_files(spark, export_folder), out, target_rows=1000)
        assert summary.factor == 1000 // summary.records + 1
        assert stored.count() == stored.select("unique_id").distinct().count() == summary.records * summary.factor


def test_ranking_of_replicated_drops_is_factor_times_the_single_one(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = global_job.drops_global_bigram_top1000(spark, root, target_rows=5000).collect()
    records = typed(ingest.delivered_records(spark, root)).select(*EXPORT_COLUMNS)
    factor = 5000 // records.count() + 1
    once = drop_incomplete(to_reviews(records, keep=[]), "global")
    stop = stop_set(spark.read.parquet(f"{root}/stop_words.parquet"))
    ranked = top_k(phrase_counts(phrase_occurrences(once, stop)), 1000)
    assert rows_of(got) == rows_of(ranked.select("rating", "bigram", (F.col("count") * factor).alias("count")).collect())
