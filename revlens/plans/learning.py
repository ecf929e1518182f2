"""Learned views of what separates bad from good reviews, with Spark ML.

* ``rating_polarity_classifier``: logistic regression on hashed word and bigram features,
  trained on 1-star and 5-star reviews written before a cut-off date, scored on the rest.
* ``driver_bigram_weights``: logistic regression on hashed bigram counts of low (1-2) versus high
  (4-5) reviews; the coefficients rank bigrams as drivers, each adjusted for the others.
* ``review_topic_clusters``: LDA over hashed bigram counts; every review joins its most likely topic,
  and each app gets its topic mix with the topics' leading bigrams.

Features are built with Spark's own transformers over the same text path as the counting
jobs. Every bigram falls into one of a fixed number of buckets, so none is left out and what the
driver holds (coefficients, topic weights) has a fixed bound.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import is_valid_ngram
from revlens.operators.phrases import with_phrases
from revlens.operators.reviews import drop_incomplete, spread, to_reviews
from revlens.plans.common import REVIEWS, load_stop_set
from revlens.sources.tables import read_table

# Reviews written before this instant train the classifier; later ones are held out.
HOLDOUT_FROM = datetime(2025, 10, 1, tzinfo=timezone.utc)
HASH_FEATURES = 1 << 18
DRIVER_BUCKETS = 1 << 18
TOPIC_BUCKETS = 1 << 16


def _review_terms(spark: SparkSession, root: str, extra=("review_id", "at", "app_name"), tasks_per_core: int = 1) -> DataFrame:
    """Reviews with their stop-word-free words (``words``) and bigram list (``bigrams``)."""
    raw = read_table(spark, root, REVIEWS, [*extra, "content", "score"])
    reviews = spread(drop_incomplete(to_reviews(raw, keep=list(extra)), "global"), tasks_per_core=tasks_per_core)
    staged = with_phrases(reviews, load_stop_set(spark, root, "global"), 2, out="bigrams", keep_tokens=True)
    return staged.withColumnRenamed("_filtered", "words").drop("review_text")


def _key(bigram) -> Column:
    """The integer that stands for a bigram in hashed features."""
    return F.hash(bigram)


def _bucket(bigram, buckets: int) -> Column:
    """The feature that ``HashingTF`` counts the key of a bigram in."""
    return F.pmod(F.hash(_key(bigram)), F.lit(buckets))


def _usage(docs: DataFrame, buckets: int) -> DataFrame:
    """Per bigram: the reviews that use it, its bucket, and its share of the bucket's reviews."""
    used = docs.select(F.explode(F.array_distinct("bigrams")).alias("bigram")).groupBy("bigram")
    used = used.agg(F.count(F.lit(1)).alias("reviews")).withColumn("bucket", _bucket("bigram", buckets))
    return used.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("bucket")))


def _class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Weight rows so both classes carry equal total weight (ratings are skewed toward 5)."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    weight = F.lit(1.0)
    for value, n in sizes.items():
        weight = F.when(F.col(label) == value, F.lit(total / (2.0 * n))).otherwise(weight)
    return df.withColumn("weight", weight)


def rating_polarity_classifier(spark: SparkSession, root: str, holdout_from: datetime = HOLDOUT_FROM) -> DataFrame:
    """Held-out 1-star and 5-star reviews with the predicted polarity and P(negative)."""
    terms = _review_terms(spark, root).where((F.size("bigrams") > 0) & F.col("rating").isin(1, 5))
    labelled = terms.select(
        "review_id",
        "rating",
        "at",
        F.concat("words", "bigrams").alias("terms"),
        F.when(F.col("rating") == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    ).checkpoint(eager=True)
    cut = F.lit(holdout_from)
    train = _class_weights(labelled.where(F.col("at") < cut))
    held = labelled.where(F.col("at") >= cut)

    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features").fit(tf.transform(train))
    model = LogisticRegression(weightCol="weight", regParam=0.01, elasticNetParam=0.0, maxIter=100).fit(
        idf.transform(tf.transform(train))
    )
    scored = model.transform(idf.transform(tf.transform(held)))
    p_negative = vector_to_array("probability")[1]
    return scored.select(
        "review_id",
        "rating",
        F.when(p_negative >= 0.5, F.lit("negative")).otherwise(F.lit("positive")).alias("predicted"),
        p_negative.alias("p_negative"),
    )


def driver_bigram_weights(spark: SparkSession, root: str, top: int = 100, buckets: int = DRIVER_BUCKETS) -> DataFrame:
    """Bigrams ranked by how strongly they push a review toward a low or a high rating.

    Labels: ratings 1-2 are low, 4-5 high; 3 and unparsed ratings are left out. The weight is
    the logistic-regression coefficient of the bigram's bucket (positive: toward low), times the
    bigram's share of the reviews in that bucket. Returns the ``top`` bigrams of each direction with their weight and how many reviews use them.
    """
    terms = _review_terms(spark, root, extra=("review_id",))
    valid = F.filter("bigrams", lambda p: is_valid_ngram(p))
    labelled = terms.where(F.col("rating").isin(1, 2, 4, 5)).select(
        valid.alias("bigrams"), F.when(F.col("rating") <= 2, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label")
    ).where(F.size("bigrams") > 0).checkpoint(eager=True)
    tf = HashingTF(inputCol="keys", outputCol="features", numFeatures=buckets)
    counted = tf.transform(_class_weights(labelled).withColumn("keys", F.transform("bigrams", _key)))
    model = LogisticRegression(weightCol="weight", regParam=0.0001, standardization=False, maxIter=100).fit(counted)
    # Without standardisation the penalty keeps the weights of rare bigrams small.
    weights = spark.createDataFrame(pa.table({"bucket": np.arange(buckets, dtype=np.int32), "of_bucket": model.coefficients.toArray()}))
    ranked = _usage(labelled, buckets).join(weights, "bucket").withColumn("weight", F.col("of_bucket") * F.col("share")).withColumn(
        "direction", F.when(F.col("weight") > 0, F.lit("low")).otherwise(F.lit("high"))
    )
    w = Window.partitionBy("direction").orderBy(F.abs("weight").desc(), F.col("bigram").asc())
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "direction", "rank", "bigram", "weight", "reviews"
    )


def review_topic_clusters(
    spark: SparkSession, root: str, k: int = 8, terms_per_topic: int = 6, seed: int = 7, buckets: int = TOPIC_BUCKETS
) -> DataFrame:
    """Each app's reviews grouped by their most likely LDA topic over bigrams.

    One model is fitted over all apps (topics are shared, so apps can be compared); each
    (app, topic) row gives the reviews assigned, their share of the app and the topic's
    leading bigrams (of each leading bucket the bigram in most reviews).
    """
    terms = _review_terms(spark, root, extra=("review_id", "app_name"), tasks_per_core=4)
    valid = F.filter("bigrams", lambda p: is_valid_ngram(p))
    docs = terms.where(F.col("app_name").isNotNull()).select("app_name", valid.alias("bigrams")).where(
        F.size("bigrams") > 0
    ).checkpoint(eager=True)
    tf = HashingTF(inputCol="keys", outputCol="features", numFeatures=buckets)
    # Every step of the fit passes over the features again, and so does the assignment.
    counted = tf.transform(docs.withColumn("keys", F.transform("bigrams", _key))).select("app_name", "features").persist()
    lda = LDA(k=k, maxIter=15, optimizer="online", seed=seed, subsamplingRate=0.2, learningOffset=10.0, topicConcentration=0.01).fit(counted)
    leading = lda.describeTopics(terms_per_topic).select("topic", F.posexplode("termIndices").alias("place", "bucket"))
    names = _usage(docs, buckets).groupBy("bucket").agg(F.max_by("bigram", F.struct("reviews", "bigram")).alias("bigram"))
    labels = names.join(F.broadcast(leading), "bucket").groupBy("topic").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "bigram"))), lambda t: t["bigram"]), ", ").alias("top_bigrams")
    )
    dist = vector_to_array(F.col("topicDistribution"))
    assigned = lda.transform(counted).select(
        "app_name", F.array_position(dist, F.array_max(dist)).cast("int").alias("topic1")
    ).select("app_name", (F.col("topic1") - 1).alias("topic"))
    # Stored before the join: its filter on the topic would otherwise infer every review's topics again.
    per = assigned.groupBy("app_name", "topic").agg(F.count(F.lit(1)).alias("reviews")).checkpoint(eager=True)
    counted.unpersist()
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("app_name"))
    return per.join(F.broadcast(labels), "topic").select("app_name", "topic", "reviews", share.alias("share"), "top_bigrams")
