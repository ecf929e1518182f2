"""Shared inputs of the jobs: the review corpus and the stop sets, read from a table folder.

``root`` is a folder holding ``app_reviews.parquet``, ``stop_words.parquet`` and the other
tables. Nothing here runs an action except building a stop set, which fetches a bounded
number of words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from revlens.operators.phrases import phrase_occurrences
from revlens.operators.reviews import drop_incomplete, spread, to_reviews
from revlens.operators.stopwords import StopSet, stop_set
from revlens.sources.tables import read_table

REVIEWS = "app_reviews"
STOP_WORDS = "stop_words"


def load_stop_set(spark: SparkSession, root: str, scope: str = "global") -> StopSet:
    return stop_set(read_table(spark, root, STOP_WORDS, ["word", "list_name", "used_by"]), scope)


def load_reviews(
    spark: SparkSession,
    root: str,
    scope: str = "global",
    keep: Sequence[str] = (),
    extra: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Normalised reviews with text (and, for the per-app scope, an app), spread for cleaning.

    Only ``content``, ``score`` and the ``keep``/``extra`` columns are read from storage;
    ``where`` (on stored columns) is applied at the scan, so Parquet can skip row groups.
    """
    keep = list(keep)
    if scope == "app" and "app_name" not in keep:
        keep.append("app_name")
    cols = list(dict.fromkeys([*keep, *extra, "content", "score"]))
    raw = read_table(spark, root, REVIEWS, cols)
    if where is not None:
        raw = raw.where(where)
    reviews = drop_incomplete(to_reviews(raw, keep=[*keep, *extra]), scope)
    return spread(reviews)


def occurrences(
    spark: SparkSession,
    root: str,
    scope: str = "global",
    keep: Sequence[str] = ("rating",),
    n: int = 2,
    out: str = "bigram",
    extra: Sequence[str] = (),
    position: str | None = None,
    valid: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """Valid phrase occurrences of the corpus with the ``keep`` columns of each review."""
    row_cols = [c for c in keep if c not in ("rating",)]
    reviews = load_reviews(spark, root, scope, keep=row_cols, extra=extra, where=where)
    stop = load_stop_set(spark, root, scope)
    return phrase_occurrences(reviews, stop, keep=keep, n=n, out=out, position=position, valid=valid)
