"""Global row numbers without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single task. Instead the
rows are range-sorted across many partitions and written once to the checkpoint folder, which
pins both the order and the partition boundaries. Each row's place inside its partition comes
from ``monotonically_increasing_id`` (partition index in the upper bits, record number in the
lower 33 bits), and each partition's starting offset from a per-partition count: one small row
per partition, broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir

RECORD_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_no") -> DataFrame:
    """Add ``out`` = 1, 2, ... following ``order``, which must be a total order of the rows."""
    ensure_checkpoint_dir(df.sparkSession)
    pinned = df.orderBy(*order).checkpoint(eager=True)
    staged = pinned.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), RECORD_BITS)
    numbered = staged.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_offset") + local + 1)
    return numbered.drop("_pid", "_mid", "_offset")
