"""A stored table that is kept current by adding small batches of changes.

Every run writes what it adds as one more partition, ``batch=<n>``, so it writes as much as it was given,
however large the table is. Readers merge the batches. A batch counts once its number is listed in
``batches``, which is written last. A run that stopped before that left remains that the next run
replaces, because it writes the same partition again. A batch marked as whole holds the merged table
and stands for all earlier ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTED = "batch int, whole boolean"


class BatchedTable:
    """``parts`` names the datasets of a batch, each with its schema."""

    def __init__(self, spark: SparkSession, root: str, parts: Mapping[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = dict(parts)

    def listed(self) -> list[tuple[int, bool]]:
        """Number of every complete batch, and whether it is whole."""
        try:
            rows = self.spark.read.schema(LISTED).parquet(f"{self.root}/batches").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((r["batch"], r["whole"]) for r in rows)

    def read(self, part: str, batches: list[int]) -> DataFrame:
        """Rows that the given batches hold."""
        schema = f"{self.parts[part]}, batch int"
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{part}")
        return rows.where(F.col("batch").isin(batches)).drop("batch")

    def current(self, part: str) -> tuple[DataFrame, DataFrame]:
        """Rows of the last whole batch, and those of the changes since."""
        listed = self.listed()
        last = max(number for number, whole in listed if whole)
        return self.read(part, [last]), self.read(part, [number for number, _ in listed if number > last])

    def changes(self) -> int:
        """How many batches have been added since the last whole one."""
        return next(i for i, (_, whole) in enumerate(reversed(self.listed())) if whole)

    def add(self, whole: bool = False, **parts: DataFrame) -> None:
        """Write one more batch."""
        number = max((n for n, _ in self.listed()), default=-1) + 1
        for name, rows in parts.items():
            writer = rows.withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("batch").parquet(f"{self.root}/{name}")
        self.spark.createDataFrame([(number, whole)], LISTED).coalesce(1).write.mode("append").parquet(f"{self.root}/batches")
