"""The phrase counts over a stand-in corpus: shared documents mapped to reviews.

Documents play the part of reviews: the document's source is its app, its text the review
text, and a rating cycles through 1..5 in blocks of twenty document ids (so every app gets
every rating). Only the common English stop words are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.counts import phrase_counts
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.reviews import spread
from revlens.operators.stopwords import stop_set
from revlens.plans.sql import tokens_sql
from revlens.sources.tables import read_table


def stand_in_reviews(documents: DataFrame) -> DataFrame:
    """Documents as reviews: app_name = source, review_text = text, rating from doc_id."""
    block = F.expr("(doc_id - pmod(doc_id, 20)) div 20")
    return documents.select(
        F.col("source").alias("app_name"),
        F.col("text").alias("review_text"),
        (F.pmod(block, F.lit(5)) + 1).cast("int").alias("rating"),
    ).where(F.col("review_text").isNotNull())


def documents_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bigram occurrences per (app_name, rating) of the stand-in reviews."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    stop = stop_set(read_table(spark, root, "stop_words", ["word", "list_name", "used_by"]), lists=("english",))
    occ = phrase_occurrences(spread(stand_in_reviews(docs)), stop, keep=["app_name", "rating"])
    return phrase_counts(occ, ["app_name", "rating"], "bigram")


# DuckDB statement of documents_bigram_counts.
DOCUMENTS_BIGRAM_COUNTS_SQL = f"""WITH stop AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name = 'english'),
toks AS (
  SELECT source AS app_name, CAST((doc_id // 20) % 5 + 1 AS INTEGER) AS rating,
         list_filter({tokens_sql('text')}, lambda w: NOT list_contains(stop.words, w)) AS t
  FROM documents, stop WHERE text IS NOT NULL),
grams AS (SELECT app_name, rating, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram FROM toks)
SELECT app_name, rating, bigram, count(*) AS count FROM grams WHERE length(trim(bigram)) > 3 AND NOT contains(bigram, '  ') GROUP BY ALL"""
