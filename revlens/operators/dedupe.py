"""Repeated rows and review versions.

Both operators are single aggregations with partial aggregation inside every map task, so a
row repeated millions of times, or a review id edited very often, collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_copies(df: DataFrame, keep: Sequence[str], out: str = "copies") -> DataFrame:
    """One row per distinct full row (NULL equals NULL), with how many times it appears."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))
    return grouped.select(*keep, out)


def latest_versions(
    df: DataFrame,
    key: str = "review_id",
    order: Sequence[str] = ("at", "ingested_at"),
    versions: str | None = None,
) -> DataFrame:
    """Keep, per ``key``, the row that is greatest by ``order``.

    Rows still tied on ``order`` are exact repeats; every remaining column is appended to the
    ordering so the choice is deterministic regardless. ``versions`` (when named) counts the
    distinct values of the first ``order`` column per key.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    latest = df.groupBy(key).agg(F.max(rank).alias("_row"))
    latest = latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key])
    if not versions:
        return latest
    # Counted over (key, first order column) only, so the wide rows are shuffled once; both
    # sides come out hash-partitioned by key and join without another exchange.
    counted = df.select(key, order[0]).groupBy(key).agg(F.count_distinct(order[0]).alias(versions))
    return latest.join(counted, key)
