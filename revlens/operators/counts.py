"""Counting and ranking phrases.

Counts are a plain ``groupBy().count()``: Spark aggregates partially inside every map task
before the shuffle, so a phrase that holds a third of all occurrences still sends one row per
task. Global top-k is ``orderBy().limit()``, which Spark plans as ``TakeOrderedAndProject``
(a bounded heap per task, no full sort). Per-group top-k is ``row_number() <= k``, which Spark
plans with ``WindowGroupLimit`` on both sides of the shuffle, so even a huge group sends at most
k rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def phrase_counts(occurrences: DataFrame, by: Sequence[str] = ("rating",), phrase: str = "bigram") -> DataFrame:
    """Occurrences per ``(*by, phrase)``; NULL keys are groups of their own."""
    return occurrences.groupBy(*by, phrase).agg(F.count(F.lit(1)).alias("count"))


def ranking_order(by_first: Sequence[str], phrase: str, count: str = "count"):
    """Count descending, then ``by_first`` ascending with NULL first, then phrase in binary order."""
    return [F.col(count).desc(), *[F.col(c).asc_nulls_first() for c in by_first], F.col(phrase).asc()]


def top_k(counts: DataFrame, k: int = 1000, phrase: str = "bigram", tie_cols: Sequence[str] = ("rating",)) -> DataFrame:
    """The ``k`` largest counts, ties broken by ``tie_cols`` then phrase."""
    return counts.orderBy(*ranking_order(tie_cols, phrase)).limit(k)


def top_k_per_group(
    counts: DataFrame,
    by: Sequence[str],
    k: int = 10,
    phrase: str = "bigram",
    rank: str = "rank",
    count: str = "count",
) -> DataFrame:
    """Ranks 1..k within each ``by`` group by count descending, then phrase ascending."""
    w = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(phrase).asc())
    ranked = counts.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k)


def distinct_pairs(counts: DataFrame, phrase: str = "bigram") -> DataFrame:
    """One row: distinct (rating, phrase) pairs, distinct phrases, total occurrences.

    Counted with ``count(*)`` over the grouped table, so NULL ratings are included (a
    ``count(DISTINCT rating, phrase)`` would skip them).
    """
    return counts.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct(phrase).alias("bigrams"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("occurrences"),
    )
