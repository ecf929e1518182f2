"""Changes of reports against plain recomputation, and the laws they keep."""

from __future__ import annotations

import csv
import datetime
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators.cosine import cosine_pairs
from revlens.plans import app_job, changes, ingest, quality, reports
from revlens.sources.batches import BatchedTable
from tests.helpers import fresh_path, rows_of

TIME = "%Y-%m-%d %H:%M:%S"


def merged_in_python(con) -> pd.DataFrame:
    """Current reviews after all drops, record by record."""
    best = {}

    def offer(review_id, rank, row):
        if review_id not in best or rank > best[review_id][0]:
            best[review_id] = (rank, row)

    for review_id, at, app, content, score in con.execute(f'SELECT review_id, "at", app_name, content, score FROM app_reviews {quality.LATEST_ONLY_SQL}').fetchall():
        offer(review_id, (at.astimezone(datetime.timezone.utc).replace(tzinfo=None), 0), (app, content, score))
    for drop_id, name, landed, text in con.execute("SELECT drop_id, file_name, landed_at, csv_text FROM review_drops").fetchall():
        header, *records = csv.reader(io.StringIO(text, newline=""))
        app = name.replace("%", "%25").replace(" ", "%20").replace(".csv", "")
        for number, fields in enumerate([r for r in records if r]):
            row = dict(zip(header, fields))
            if len(fields) == len(header) and row["reviewId"]:
                at = datetime.datetime.strptime(row["at"], TIME) if row["at"] else datetime.datetime.min
                offer(row["reviewId"], (at, 1, landed, drop_id, number), (app, row["content"] or None, row["score"] or None))
    return pd.DataFrame([row for _, row in best.values()], columns=["app_name", "content", "score"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_changes_equal_two_separate_reports(spark, data_dir, duck_factory, folder):
    root, store = f"{data_dir}/{folder}", fresh_path(spark, "merged")
    con = duck_factory(root)
    old = {(r[0], r[1], r[3]): (r[2], r[4]) for r in con.execute(app_job.LATEST_APP_BIGRAM_TOP10_SQL).fetchall()}
    merged = merged_in_python(con)
    con.register("merged", merged)
    sql = app_job.APP_BIGRAM_TOP10_SQL.replace("FROM app_reviews, stop", "FROM (SELECT '' AS review_id, * FROM merged), stop")
    new = {(r[0], r[1], r[3]): (r[2], r[4]) for r in con.execute(sql).fetchall()}
    got = changes.report_changes_after_drops(spark, root, store)
    first = rows_of(got.collect())
    want = []
    for key in old.keys() | new.keys():
        a, b = old.get(key, (None, None)), new.get(key, (None, None))
        change = "entered" if a[0] is None else "left" if b[0] is None else "up" if b[0] < a[0] else "down" if b[0] > a[0] else "same"
        want.append((key[0], key[1], key[2], *a, *b, change))
    assert first == rows_of(want)
    assert len({r[-1] for r in first}) > 1
    assert rows_of(changes.report_changes_after_drops(spark, root, store).collect()) == first


def test_own_words_that_change_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for own in ([], ["The", "the", "not a word!"]):
        rows = changes.stop_list_impact(spark, root, own).collect()
        assert len(rows) == 1000 and all((r["old_rank"], r["old_count"]) == (r["new_rank"], r["new_count"]) for r in rows)
    rows = changes.stop_list_impact(spark, root, ["GAME", "game"]).collect()
    assert not any("game" in r["bigram"].split() for r in rows if r["new_rank"]) and any(r["new_rank"] is None for r in rows)


def test_profiles_in_many_blocks_equal_all_pairs(spark):
    weights = {(i, f): 1 + (i * 7 + f) % 5 for i in range(40) for f in (0, i % 3, 3 + i % 7, 100 + i)}
    rows = spark.createDataFrame([(f"i{i:02}", str(f), w) for (i, f), w in weights.items()], "item string, feature string, n long")
    got = {(r["a"], r["b"]): (r["shared"], r["similarity"]) for r in cosine_pairs(rows, "item", "feature", "n", block=6).collect()}
    profile = {i: {f: w for (j, f), w in weights.items() if j == i} for i in range(40)}
    for i in range(40):
        for j in range(i + 1, 40):
            shared = profile[i].keys() & profile[j].keys()
            lengths = [sum(w * w for w in profile[k].values()) for k in (i, j)]
            similarity = sum(profile[i][f] * profile[j][f] for f in shared) / (lengths[0] * lengths[1]) ** 0.5
            assert got.pop((f"i{i:02}", f"i{j:02}")) == (len(shared), pytest.approx(similarity))
    assert not got


def test_forecast_recovers_a_known_serial_share(spark):
    """Made-up runs: one job that takes 20 s plus 80 s of shared work, one that gets slower with nodes."""
    runs = [(n, "steady", 20 + 80 / n, n) for n in (1, 2, 4, 8)] + [(n, "slower", 50.0 + n, n) for n in (1, 4)] + [(1, "once", 9.0, 1)]
    rows = spark.createDataFrame(runs, "run_id long, job string, seconds double, nodes int")
    root = fresh_path(spark, "runs")
    rows.selectExpr("*", "'Total_Execution' AS stage", "'csv' AS format", "timestamp'2024-01-01' AS started_at").write.parquet(f"{root}/run_metrics.parquet")
    got = {(r["job"], r["nodes"]): r for r in reports.scaling_forecast(spark, root, [16]).collect()}
    assert got.keys() == {("steady", 16), ("slower", 16)}
    assert got["steady", 16]["serial_share"] == pytest.approx(0.2) and got["steady", 16]["predicted_seconds"] == pytest.approx(25)
    assert got["slower", 16]["serial_share"] == 1 and got["slower", 16]["predicted_seconds"] == pytest.approx(52.5)


def test_remains_of_a_stopped_run_are_replaced(spark):
    table = BatchedTable(spark, fresh_path(spark, "batches"), {"rows": "n long"})
    table.add(whole=True, rows=spark.range(3).toDF("n"))
    # What a run leaves that stopped before it listed its batch.
    spark.range(90, 99).toDF("n").withColumn("batch", F.lit(1)).write.mode("append").partitionBy("batch").parquet(f"{table.root}/rows")
    assert [d.count() for d in table.current("rows")] == [3, 0]
    table.add(rows=spark.range(5, 6).toDF("n"))
    assert [rows_of(d.collect()) for d in table.current("rows")] == [[(0,), (1,), (2,)], [(5,)]] and table.changes() == 1
    table.add(whole=True, rows=spark.range(4).toDF("n"))
    assert [d.count() for d in table.current("rows")] == [4, 0]


def test_folded_versions_equal_merged_ones(spark, data_dir, monkeypatch):
    root, store = f"{data_dir}/sf0.001", fresh_path(spark, "folded")
    merged = rows_of(ingest.incremental_review_upsert(spark, root, store).collect())
    monkeypatch.setattr(ingest, "FOLD_AFTER", 1)
    assert rows_of(ingest.incremental_review_upsert(spark, root, store).collect()) == merged
    assert rows_of(ingest.incremental_review_upsert(spark, root, store).collect()) == merged
