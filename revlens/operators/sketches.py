"""Approximate summaries of phrase counts.

* Distinct phrases per group: HyperLogLog++ (``approx_count_distinct``).
* Count quantiles per group: Greenwald-Khanna (``percentile_approx``).
* Heavy hitters in bounded memory: Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct estimate.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(occurrences: DataFrame, by: Sequence[str], phrase: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return occurrences.groupBy(*by).agg(F.approx_count_distinct(phrase, rsd).alias("est_distinct"))


def count_quantiles(
    counts: DataFrame, by: Sequence[str], qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Group size and approximate quantiles of ``count`` per group (``q50``, ``q90``, ...)."""
    agg = counts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("groups"),
        F.percentile_approx("count", list(qs), accuracy).alias("_q"),
    )
    names = [f"q{round(q * 100)}" for q in qs]
    return agg.select(*by, "groups", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(occurrences: DataFrame, phrase: str = "bigram", k: int = 1000, error: float = 0.0002) -> DataFrame:
    """The ``k`` (rating, phrase) pairs with the largest estimated counts.

    ``est_count`` is never below the true count and exceeds it by at most ``error`` times the number
    of occurrences. A sketch follows about 3.5 / ``error`` pairs at once, whatever the input.
    """
    tracked = max(k, math.ceil(3.5 / error))
    key = F.concat(F.coalesce(F.col("rating").cast("string"), F.lit("")), F.lit(" "), F.col(phrase))
    top = occurrences.select(key.alias("key")).agg(F.call_function("approx_top_k", F.col("key"), F.lit(k), F.lit(tracked)).alias("top"))
    found = top.select(F.inline("top"))
    return found.select(
        F.substring_index("item", " ", 1).try_cast("int").alias("rating"),
        F.expr("substr(item, instr(item, ' ') + 1)").alias(phrase),
        F.col("count").cast("bigint").alias("est_count"),
    )
