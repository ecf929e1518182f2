"""The run log: wall time of every stage of every logged run, as one growing Parquet table.

The log feeds the scaling reports, so its columns and stage names are those of ``run_metrics``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from revlens.session import shared_path

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("job", StringType(), False),
        StructField("stage", StringType(), False),
        StructField("seconds", DoubleType()),
        StructField("format", StringType(), False),
        StructField("nodes", IntegerType()),
        StructField("started_at", TimestampType(), False),
    ]
)
LOAD, PLAN, COMPUTE, TOTAL = "1_Load_IO", "2_NLP_Definition", "3_MapReduce_Calc", "Total_Execution"


def default_run_log(spark: SparkSession) -> str:
    """The log that runs append to when none is named: one per work folder."""
    return shared_path(spark, "run-log")


@dataclass
class StageTimes:
    """Seconds of each stage of one run."""

    seconds: dict = field(default_factory=dict)
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        begin = time.perf_counter()
        yield
        self.seconds[name] = time.perf_counter() - begin

    def append_to(self, spark: SparkSession, run_log: str, job: str, fmt: str = "parquet", nodes: int | None = None) -> None:
        """Add one row per stage and one for the total."""
        self.seconds[TOTAL] = sum(self.seconds.values())
        run_id = uuid.uuid4().int >> 65
        rows = [(run_id, job, stage, float(s), fmt, nodes, self.started_at) for stage, s in self.seconds.items()]
        spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(run_log)
