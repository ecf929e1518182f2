"""Cosine similarity of all pairs of sparse profiles, through an inverted index.

A profile is a set of (feature, weight) rows. Items meet only at features that both hold, and the
products are summed per pair, partly inside each task. The items that hold one feature are cut into
blocks, and every pair of blocks is a join key of its own, so a feature that all items share is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512  # items of one feature that meet under one join key, on either side


def cosine_pairs(weights: DataFrame, item: str, feature: str, weight: str, block: int = BLOCK) -> DataFrame:
    """``a``, ``b``, ``shared`` and ``similarity`` of every two items, ``a`` before ``b``.

    ``weights`` has one row per item and feature, with a weight above 0. ``shared`` counts the
    features that both hold. Pairs without any are included, with similarity 0.
    """
    squares = F.sum(F.col(weight).cast("double") * F.col(weight))
    # Every item also holds one empty feature: it makes all pairs meet and carries the profile's length.
    every = weights.groupBy(F.col(item).alias("item")).agg(squares.alias("length")).select("item", F.lit("").alias("feature"), F.lit(0.0).alias("weight"), "length")
    own = weights.select(
        F.col(item).alias("item"), F.concat(F.lit("="), F.col(feature)).alias("feature"), F.col(weight).cast("double").alias("weight"), F.lit(0.0).alias("length")
    )
    postings = own.union(every)
    blocks = F.ceil(F.col("count") / block).cast("int")
    shared = postings.groupBy("feature").count().where("count > 1").select("feature", blocks.alias("blocks"))
    placed = postings.join(shared, "feature").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = placed.select("feature", F.col("own").alias("x"), other.alias("y"), F.struct("item", "weight", "length").alias("p"))
    b = placed.select("feature", other.alias("x"), F.col("own").alias("y"), F.struct("item", "weight", "length").alias("q"))
    met = a.join(b, ["feature", "x", "y"]).where("p.item < q.item")
    product = F.col("p.weight") * F.col("q.weight")
    pairs = met.groupBy(F.col("p.item").alias("a"), F.col("q.item").alias("b")).agg(
        F.count_if(product > 0).alias("shared"), F.sum(product).alias("dot"), F.max("p.length").alias("la"), F.max("q.length").alias("lb")
    )
    return pairs.select("a", "b", "shared", (F.col("dot") / F.sqrt(F.col("la") * F.col("lb"))).alias("similarity"))
