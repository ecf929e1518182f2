"""Graph views of the corpus: central words per rating, and groups of near-copy reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import ngrams
from revlens.operators.graph import pagerank
from revlens.operators.phrases import with_filtered, with_tokens
from revlens.operators.reviews import drop_incomplete, spread, to_reviews
from revlens.operators.similarity import similar_groups
from revlens.plans.common import REVIEWS, load_stop_set
from revlens.plans.global_job import bigram_counts_by_rating
from revlens.sources.tables import read_table

# Graph key for reviews without a parsed rating (ratings are keyed by their decimal text).
NO_RATING = "none"


def keyphrase_rank(spark: SparkSession, root: str, top: int = 25, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Words ranked per rating by weighted PageRank on the word-adjacency graph.

    Every valid bigram "a b" links a and b both ways with its occurrence count as weight, so
    a word ranks high when it sits next to many other well-connected words, not merely when
    it is frequent. Returns the ``top`` words of each rating (NULL rating is its own graph).
    """
    # Written once: both directions of every edge are read from it.
    counts = bigram_counts_by_rating(spark, root).checkpoint(eager=True)
    graph = F.coalesce(F.col("rating").cast("string"), F.lit(NO_RATING))
    words = F.split("bigram", " ")
    pairs = counts.select(graph.alias("g"), words[0].alias("x"), words[1].alias("y"), "count")
    both = pairs.select("g", F.col("x").alias("src"), F.col("y").alias("dst"), "count").union(
        pairs.select("g", F.col("y").alias("src"), F.col("x").alias("dst"), "count")
    )
    edges = both.groupBy("g", "src", "dst").agg(F.sum("count").cast("double").alias("weight"))
    scores = pagerank(edges, "g", damping, rounds)
    w = Window.partitionBy("g").orderBy(F.col("score").desc(), F.col("vertex").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    rating = F.when(F.col("g") == NO_RATING, F.lit(None)).otherwise(F.col("g")).cast("int")
    return ranked.select(rating.alias("rating"), "rank", F.col("vertex").alias("word"), "score")


def review_bigram_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each review id with the distinct bigrams over all its stored rows (no length filter)."""
    raw = read_table(spark, root, REVIEWS, ["review_id", "content", "score"])
    reviews = spread(drop_incomplete(to_reviews(raw, keep=["review_id"]), "global"))
    filtered = with_filtered(with_tokens(reviews), load_stop_set(spark, root, "global"))
    grams = filtered.select("review_id", F.explode_outer(ngrams("filtered", 2)).alias("bigram")).where(
        F.col("bigram").isNotNull()
    )
    distinct = grams.dropDuplicates(["review_id", "bigram"])
    return distinct.groupBy("review_id").agg(F.collect_list("bigram").alias("tokens"))


def near_duplicate_review_groups(spark: SparkSession, root: str, threshold: float = 0.8, min_bigrams: int = 3) -> DataFrame:
    """Reviews whose bigram sets chain together at Jaccard >= ``threshold``, with group ids."""
    items = review_bigram_sets(spark, root).select(F.col("review_id").alias("id"), "tokens")
    groups = similar_groups(items, threshold, min_bigrams)
    return groups.select(F.col("id").alias("review_id"), "group_id", "group_size")
