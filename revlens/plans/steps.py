"""The analysis pipeline one step at a time, each step as its own table.

These jobs expose the intermediate tables of the phrase jobs (normalised reviews, cleaned
text, tokens, stop-word-free tokens, bigram lists and occurrences) and the corpus summaries
an ingest preview shows (row totals, apps, display names). Each one reads only the columns it
needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.names import decode_name
from revlens.functions.text import clean_text, ngrams, tokenize
from revlens.operators.phrases import explode_phrases, valid_only, with_filtered
from revlens.operators.reviews import drop_incomplete, spread, to_reviews
from revlens.operators.reviews import drop_short_text as keep_long_text
from revlens.plans.common import REVIEWS, load_stop_set
from revlens.plans.sql import CLEAN, filtered_cte, rating_sql
from revlens.sources.tables import read_table


def normalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row as review_id, app_name, review_text and a leniently parsed rating."""
    raw = read_table(spark, root, REVIEWS, ["review_id", "app_name", "content", "score"])
    return to_reviews(raw)


def drop_incomplete_reviews(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Normalised rows with text ('global'), or with text and app ('app')."""
    return drop_incomplete(normalize_reviews(spark, root), scope)


def clean_review_text(spark: SparkSession, root: str) -> DataFrame:
    """review_id and cleaned text of every row with content."""
    raw = read_table(spark, root, REVIEWS, ["review_id", "content"]).where(F.col("content").isNotNull())
    return spread(raw).select("review_id", clean_text("content").alias("clean_text"))


def drop_short_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows whose text is longer than one character."""
    return drop_short_text_of(clean_review_text(spark, root))


def drop_short_text_of(cleaned: DataFrame) -> DataFrame:
    return keep_long_text(cleaned, "clean_text", 2)


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Words of each kept cleaned text, in order."""
    return drop_short_text_of(clean_review_text(spark, root)).select("review_id", tokenize("clean_text").alias("tokens"))


def remove_stop_words(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Tokens without the stop words of ``scope``, order and repeats kept."""
    stop = load_stop_set(spark, root, scope)
    return with_filtered(tokenize_reviews(spark, root), stop, "tokens", "filtered").select("review_id", "filtered")


def review_bigrams(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Adjacent pairs of each review's remaining words."""
    return remove_stop_words(spark, root, scope).select("review_id", ngrams("filtered", 2).alias("bigrams"))


def _bigram_rows(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    raw = read_table(spark, root, REVIEWS, ["review_id", "app_name", "content", "score"])
    reviews = spread(drop_incomplete(to_reviews(raw), "global"))
    cleaned = reviews.withColumn("clean_text", clean_text("review_text"))
    kept = keep_long_text(cleaned, "clean_text", 2).withColumn("tokens", tokenize("clean_text"))
    filtered = with_filtered(kept, load_stop_set(spark, root, scope), "tokens", "filtered")
    return filtered.select("review_id", "app_name", "rating", ngrams("filtered", 2).alias("bigrams"))


def bigram_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per bigram of every review, with its app, rating and 1-based position."""
    rows = _bigram_rows(spark, root, "global")
    return explode_phrases(rows, ["review_id", "app_name", "rating"], "bigrams", "bigram", position="position").select(
        "review_id", "app_name", "rating", "position", "bigram"
    )


def valid_bigram_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Bigram occurrences longer than three characters with no double space."""
    return valid_only(bigram_occurrences(spark, root), "bigram")


def review_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row totals in one pass: all rows, with text, kept after cleaning, with text and app."""
    raw = read_table(spark, root, REVIEWS, ["app_name", "content"])
    has_text = F.col("content").isNotNull()
    long_enough = F.length(clean_text("content")) > 1
    return spread(raw).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("content").alias("with_text"),
        F.count(F.when(has_text & long_enough, F.lit(1))).alias("cleaned_rows"),
        F.count(F.when(has_text & F.col("app_name").isNotNull(), F.lit(1))).alias("with_app"),
    )


def list_apps(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Distinct encoded app names (NULL included) with their row counts."""
    apps = read_table(spark, root, REVIEWS, ["app_name"]).groupBy("app_name").agg(F.count(F.lit(1)).alias("rows"))
    if limit is not None:
        apps = apps.orderBy(F.col("app_name").asc_nulls_first()).limit(limit)
    return apps


def decode_app_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct encoded app name with its percent-decoded display name."""
    apps = read_table(spark, root, REVIEWS, ["app_name"]).where(F.col("app_name").isNotNull()).distinct()
    return apps.select("app_name", decode_name("app_name").alias("display_name"))


def read_review_columns(
    spark: SparkSession, root: str, cols: Sequence[str] = ("app_name", "content", "score")
) -> DataFrame:
    """Only the named columns of the stored reviews, in the given order."""
    return read_table(spark, root, REVIEWS, list(cols))


# DuckDB statement of normalize_reviews.
NORMALIZE_REVIEWS_SQL = f"""SELECT review_id, app_name, content AS review_text, {rating_sql('score')} AS rating FROM app_reviews"""

# DuckDB statement of drop_incomplete_reviews (global scope).
DROP_INCOMPLETE_REVIEWS_SQL = f"""{NORMALIZE_REVIEWS_SQL} WHERE content IS NOT NULL"""

# DuckDB statement of clean_review_text.
CLEAN_REVIEW_TEXT_SQL = f"""SELECT review_id, {CLEAN.format(text='content')} AS clean_text FROM app_reviews WHERE content IS NOT NULL"""

# DuckDB statement of drop_short_text.
DROP_SHORT_TEXT_SQL = f"""SELECT * FROM ({CLEAN_REVIEW_TEXT_SQL}) WHERE length(clean_text) > 1"""

# DuckDB statement of tokenize_reviews.
TOKENIZE_REVIEWS_SQL = f"""SELECT review_id, string_split(clean_text, ' ') AS tokens FROM ({DROP_SHORT_TEXT_SQL})"""

# DuckDB statement of remove_stop_words (global scope).
REMOVE_STOP_WORDS_SQL = f"""WITH stop AS (SELECT list(DISTINCT word) AS words FROM stop_words)
SELECT review_id, list_filter(tokens, lambda w: NOT list_contains(stop.words, w)) AS filtered
FROM ({TOKENIZE_REVIEWS_SQL}), stop"""

# DuckDB statement of review_bigrams (global scope).
REVIEW_BIGRAMS_SQL = f"""SELECT review_id, list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1]) AS bigrams
FROM ({REMOVE_STOP_WORDS_SQL})"""

_OCCURRENCES = f"""WITH {filtered_cte()},
grams AS (
  SELECT review_id, app_name, rating, unnest(range(1, len(t))) AS i, t FROM filtered)
SELECT review_id, app_name, rating, CAST(i AS INTEGER) AS position, t[i] || ' ' || t[i + 1] AS bigram FROM grams"""

# DuckDB statement of bigram_occurrences.
BIGRAM_OCCURRENCES_SQL = _OCCURRENCES

# DuckDB statement of valid_bigram_occurrences.
VALID_BIGRAM_OCCURRENCES_SQL = f"""SELECT * FROM ({_OCCURRENCES}) WHERE length(trim(bigram)) > 3 AND NOT contains(bigram, '  ')"""

# DuckDB statement of review_row_counts.
REVIEW_ROW_COUNTS_SQL = f"""SELECT count(*) AS raw_rows, count(content) AS with_text,
  count(*) FILTER (WHERE content IS NOT NULL AND length({CLEAN.format(text='content')}) > 1) AS cleaned_rows,
  count(*) FILTER (WHERE content IS NOT NULL AND app_name IS NOT NULL) AS with_app
FROM app_reviews"""

# DuckDB statement of list_apps.
LIST_APPS_SQL = """SELECT app_name, count(*) AS rows FROM app_reviews GROUP BY app_name"""

# DuckDB statement of read_review_columns.
READ_REVIEW_COLUMNS_SQL = """SELECT app_name, content, score FROM app_reviews"""

