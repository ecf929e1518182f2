"""Parquet tables: column-pruned reads and overwriting writes.

A folder of tables holds one ``<name>.parquet`` per table. Reads always select the columns a job
needs, so the Parquet scan's ``ReadSchema`` carries only those and filters reach the scan as
``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root``, keeping only ``cols`` (all when None)."""
    return read_dataset(spark, table_path(root, name), cols)


def read_dataset(spark: SparkSession, path: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Column-pruned Parquet scan of a stored dataset."""
    df = spark.read.parquet(path)
    return df.select(*cols) if cols else df


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as a Parquet dataset at ``path``, replacing whatever was there.

    Spark's commit protocol publishes the files only when the job commits, and overwrite mode
    clears the target first, so a rerun after a failure leaves exactly one complete copy.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
