"""Learned jobs: held-out accuracy of the polarity classifier, shapes of drivers and topics."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from revlens.operators.reviews import spread
from revlens.plans import learning


def test_polarity_classifier_meets_quality_bar(spark, data_dir):
    rows = learning.rating_polarity_classifier(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    assert all((r["predicted"] == "negative") == (r["p_negative"] >= 0.5) for r in rows)
    negatives = [r for r in rows if r["rating"] == 1]
    positives = [r for r in rows if r["rating"] == 5]
    accuracy = sum((r["predicted"] == "negative") == (r["rating"] == 1) for r in rows) / len(rows)
    assert accuracy >= 0.85
    assert sum(r["predicted"] == "negative" for r in negatives) / len(negatives) >= 0.70
    assert sum(r["predicted"] == "positive" for r in positives) / len(positives) >= 0.70


def test_driver_weights_are_signed_by_direction(spark, data_dir):
    rows = learning.driver_bigram_weights(spark, f"{data_dir}/sf0.001", top=20).collect()
    assert rows and len(rows) <= 40
    assert all((r["weight"] > 0) == (r["direction"] == "low") for r in rows)


def test_buckets_of_bigrams_are_those_of_the_features(spark):
    bigrams = spark.createDataFrame([(f"word{i} other{i}",) for i in range(200)], "bigram string")
    keyed = bigrams.select(F.array(learning._key("bigram")).alias("keys"), learning._bucket("bigram", 1000).alias("bucket"))
    rows = HashingTF(inputCol="keys", outputCol="features", numFeatures=1000).transform(keyed).collect()
    assert [r["features"].indices.tolist() for r in rows] == [[r["bucket"]] for r in rows]


def test_topic_shares_sum_to_one_per_app(spark, data_dir):
    rows = learning.review_topic_clusters(spark, f"{data_dir}/sf0.001", k=4).collect()
    totals = {}
    for r in rows:
        totals[r["app_name"]] = totals.get(r["app_name"], 0.0) + r["share"]
    assert totals and all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_topics_are_inferred_once_per_review(spark, data_dir):
    clusters = learning.review_topic_clusters(spark, f"{data_dir}/sf0.001", k=4)
    # Features and topics come from functions of the fitted model; none may be left for the join to repeat.
    assert "UDF(" not in clusters._jdf.queryExecution().optimizedPlan().toString()


def test_scans_are_spread_over_several_tasks_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, cores + 1)
    finer = spread(rows, tasks_per_core=4)
    assert finer.rdd.getNumPartitions() == 4 * cores and finer.distinct().count() == 1000
    assert spread(rows).rdd.getNumPartitions() == cores + 1
