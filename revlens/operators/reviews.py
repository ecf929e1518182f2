"""Review-level steps: normalise raw rows, drop incomplete ones, spread narrow scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.rating import parse_rating


def to_reviews(
    df: DataFrame,
    text: str = "content",
    score: str = "score",
    keep: Sequence[str] = ("review_id", "app_name"),
) -> DataFrame:
    """Project raw rows to ``keep`` columns, ``review_text`` and an integer ``rating``."""
    return df.select(
        *[F.col(c) for c in keep],
        F.col(text).alias("review_text"),
        parse_rating(score).alias("rating"),
    )


def drop_incomplete(df: DataFrame, scope: str = "global", text: str = "review_text", app: str = "app_name") -> DataFrame:
    """Keep rows with text, and for the per-app scope also with an app. A NULL rating stays."""
    cond = F.col(text).isNotNull()
    if scope == "app":
        cond = cond & F.col(app).isNotNull()
    elif scope != "global":
        raise ValueError(f"scope must be 'global' or 'app', got {scope!r}")
    return df.where(cond)


def drop_short_text(df: DataFrame, col: str = "clean_text", min_len: int = 2) -> DataFrame:
    """Keep rows whose cleaned text has at least ``min_len`` characters."""
    return df.where(F.length(F.col(col)) >= min_len)


def spread(df: DataFrame, min_partitions: int | None = None, tasks_per_core: int = 1) -> DataFrame:
    """Spread the rows over ``min_partitions`` tasks when the scan has fewer splits.

    Text cleaning is CPU-bound, and a source stored as one large row group reads as a single
    task. A large source already has many splits and is left alone, so at scale this adds no
    shuffle. Rows are hash-partitioned on their row id (scan partition and position), which
    spreads them evenly even when many rows are identical, needs no sort (unlike a round-robin
    repartition), and sends every row to the same place again if a scan task is re-run. Call it on
    plain scans only: behind a shuffle, counting the partitions would run that shuffle.

    ``tasks_per_core`` is for jobs that pass over the rows many times. Row groups make the splits of a
    scan uneven, and every pass waits for the fullest one. So a source with a split for every core is
    spread as well, until each core has this many tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    target = min_partitions or (cores if splits < cores else cores * tasks_per_core)
    if splits < target:
        return df.repartition(target, F.monotonically_increasing_id())
    return df
