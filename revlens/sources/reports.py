"""Report files: one ordered CSV with a header, and reading it back with its schema.

Reports are bounded results (a top-k table, a per-group top-k table), so they are written as a
single CSV file: the rows are sorted across partitions and then coalesced into one, which keeps
the sorted order. NULL values are written as empty fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from revlens.functions.rating import parse_rating


# Values keep their edge blanks; quotes are doubled. NULL is an empty field, an empty string "".
LAYOUT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EMPTY = "\ue000"  # stands for a quoted empty string while a report is read


class ReportNotFoundError(FileNotFoundError):
    """Raised when a report that should have been written is missing."""


def write_report(df: DataFrame, path: str, order: Sequence[Column] | None = None) -> str:
    """Write ``df`` as exactly one CSV file with a header line under folder ``path``."""
    out = df.orderBy(*order) if order else df
    out.coalesce(1).write.mode("overwrite").options(**LAYOUT).csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report back with ``schema``.

    Integer columns are read leniently, so a rating written as ``5.0`` reads as 5 and an empty
    field as NULL. A missing report raises ``ReportNotFoundError``.
    """
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
    try:
        raw = spark.read.schema(text_schema).options(**LAYOUT, emptyValue=EMPTY, multiLine=True).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise ReportNotFoundError(f"report not found at {path}; run the job that writes it first") from exc
        raise
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, IntegerType):
            cols.append(parse_rating(c).alias(f.name))
        else:
            cols.append(F.when(c == EMPTY, "").otherwise(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
