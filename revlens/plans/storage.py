"""Storing the review table: Parquet datasets, per-app partitions, replication and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.replicate import replicate_to, with_unique_id
from revlens.plans.common import REVIEWS
from revlens.session import work_path
from revlens.sources.tables import read_dataset, read_table, write_dataset

# Default size the corpus is replicated past.
DEFAULT_TARGET_ROWS = 20_000_000

REPLICATED_COLUMNS = ["review_id", "app_name", "content", "score", "at"]


def write_reviews_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store all reviews as a Parquet dataset at ``out`` (replacing it) and read them back."""
    out = out or work_path(spark, "reviews")
    rows = read_table(spark, root, REVIEWS)
    write_dataset(rows, out)
    return read_dataset(spark, out).select(*rows.columns)


def write_reviews_by_app(
    spark: SparkSession, root: str, app: str | None = "Pixel%20Farm%20Saga", out: str | None = None
) -> DataFrame:
    """Store reviews partitioned by app, then read back one app with partition pruning.

    Reading with the stored schema keeps ``app_name`` a string (no type inference on folder
    names) and gives it back exactly as stored, not in its folder-escaped form. NULL and empty
    apps share Spark's default partition, so the exact value is also kept as a data column
    (``stored_app``). Small apps get one file each, large ones several of about equal size.
    """
    out = out or work_path(spark, "reviews-by-app")
    rows = read_table(spark, root, REVIEWS, ["review_id", "app_name", "content", "score", "at", "ingested_at"])
    kept = rows.withColumn("stored_app", F.col("app_name")).hint("rebalance", F.col("app_name"))
    write_dataset(kept, out, partition_by=["app_name"])
    stored = spark.read.schema(kept.schema).parquet(out)
    folder = F.col("app_name") == F.lit(app) if app else F.col("app_name").isNull()
    found = stored.where(folder & F.col("stored_app").eqNullSafe(F.lit(app)))
    return found.withColumn("app_name", F.col("stored_app")).select(*rows.columns)


def replicate_reviews(spark: SparkSession, root: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Every review row repeated ``floor(target / n) + 1`` times, copies numbered 1..factor."""
    rows = read_table(spark, root, REVIEWS, REPLICATED_COLUMNS)
    return replicate_to(rows, target_rows, "copy").withColumn("copy", F.col("copy").cast("int"))


def assign_unique_ids(spark: SparkSession, root: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The replicated corpus with a distinct 64-bit id per row."""
    return with_unique_id(replicate_reviews(spark, root, target_rows))
