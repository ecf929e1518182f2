"""Approximate and sampled views of the phrase counts, for fast previews and bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.counts import phrase_counts
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.reviews import drop_incomplete, spread, to_reviews
from revlens.operators.sketches import approx_distinct, count_quantiles, heavy_hitters
from revlens.plans.common import REVIEWS, load_stop_set, occurrences
from revlens.plans.global_job import bigram_counts_by_rating
from revlens.plans.sql import filtered_cte, grams_cte
from revlens.sources.tables import read_table

# Default fraction of reviews read by the sampled preview, and its seed.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17


def approx_distinct_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct bigrams per rating (HyperLogLog++, about 1% error)."""
    return approx_distinct(occurrences(spark, root, "global"), ["rating"], "bigram")


def approx_bigram_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per rating: distinct bigrams and approximate median, 90th and 99th percentile counts."""
    return count_quantiles(bigram_counts_by_rating(spark, root), ["rating"])


def approx_heavy_hitter_bigrams(spark: SparkSession, root: str, k: int = 1000, error: float = 0.0002) -> DataFrame:
    """The most frequent (rating, bigram) pairs from a bounded-memory sketch; counts may be
    overestimated by at most ``error`` times the number of occurrences."""
    return heavy_hitters(occurrences(spark, root, "global"), "bigram", k, error)


def sampled_bigram_counts(
    spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Per-rating bigram counts from a Bernoulli sample of reviews, scaled by 1 / fraction.

    The sample is drawn right after the scan, so only the sampled reviews go through the text
    pipeline. ``sampled`` keeps the raw count in the sample.
    """
    raw = read_table(spark, root, REVIEWS, ["content", "score"]).sample(fraction=fraction, seed=seed)
    reviews = spread(drop_incomplete(to_reviews(raw, keep=[]), "global"))
    counts = phrase_counts(phrase_occurrences(reviews, load_stop_set(spark, root, "global")), ["rating"], "bigram")
    return counts.select(
        "rating",
        "bigram",
        F.round(F.col("count") / F.lit(fraction)).cast("bigint").alias("est_count"),
        F.col("count").alias("sampled"),
    )


# DuckDB statement of the exact distinct counts that approx_distinct_bigrams estimates.
EXACT_DISTINCT_BIGRAMS_SQL = f"""WITH {filtered_cte()},
{grams_cte(2)}
SELECT rating, count(DISTINCT phrase) AS exact FROM valid GROUP BY rating"""
