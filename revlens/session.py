"""Session helpers: a sensible local session, and the shared work folder for written tables.

Jobs that cut lineage or hand results between steps write them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage (HDFS, S3,
...); it is read from the session and never replaced. Only a local session with the setting
unset gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: str = "*", shuffle_partitions: int = 8, app_name: str = "revlens", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with UTC time, adaptive execution on and the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only for a local session."""
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; on a cluster it must name a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="revlens-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one written table or report."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/revlens-work/{name}-{uuid.uuid4().hex[:12]}"


def shared_path(spark: SparkSession, name: str) -> str:
    """The path of a table in the shared checkpoint folder that all jobs of the session know by ``name``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/revlens-work/{name}"


class WorkTables:
    """Intermediate tables of one job, written to the work folder and deleted once they are read.

    Writing a table cuts its lineage: later steps, and tasks that run again after an executor was
    lost, read the files instead of computing them anew.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` as a new table and return it as read back."""
        path = work_path(self.spark, name)
        rows.write.parquet(path)
        table = self.spark.read.schema(rows.schema).parquet(path)
        self._made[id(table)] = (table, path)
        return table

    def delete(self, *tables: DataFrame) -> None:
        """Delete tables that ``write`` returned; nothing lazy may still need them."""
        for table in tables:
            _, name = self._made.pop(id(table))
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
