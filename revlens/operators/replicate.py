"""Growing a corpus to a target size, and giving every row its own id.

Replication repeats every row ``floor(target / n) + 1`` times, so the result always passes the
target (``n == target`` gives two copies). Copies are generated inside each task with
``explode(sequence(1, factor))``: no shuffle, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replication_factor(n: int, target_rows: int) -> int:
    """Copies per row: ``floor(target / n) + 1``; 0 when there are no rows."""
    if n <= 0:
        return 0
    return target_rows // n + 1


def replicate_to(df: DataFrame, target_rows: int, copy: str | None = "copy", n: int | None = None) -> DataFrame:
    """Repeat every row the same number of times so the total passes ``target_rows``.

    ``n`` is the input row count when already known (saves one pass); ``copy`` names a column
    numbering the copies 1..factor (None to leave it out).
    """
    rows = df.count() if n is None else n
    factor = replication_factor(rows, target_rows)
    if factor == 0:
        empty = df.where(F.lit(False))
        return empty.withColumn(copy, F.lit(1)) if copy else empty
    copies = F.explode(F.sequence(F.lit(1), F.lit(factor))).alias(copy or "_copy")
    out = df.select("*", copies)
    return out if copy else out.drop("_copy")


def with_unique_id(df: DataFrame, out: str = "unique_id") -> DataFrame:
    """A distinct 64-bit id per row (partition index and record number; not consecutive)."""
    return df.withColumn(out, F.monotonically_increasing_id())
