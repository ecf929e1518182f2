"""CSV exports of any layout: one table with every column that a header names.

Each file starts with a header line. Columns are matched by name (ignoring case), so files may name
them in any order, and one that a file lacks is NULL there. Spark's CSV reader splits the records; it
maps fields by position, so the position of every column in each file is looked up from its header.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir
from revlens.sources.tables import read_dataset, write_dataset

ALL_CSV = "*.csv"


def header_fields(line: str, separator: str) -> list[str]:
    """Column names of a header line; one without a name is called after its position."""
    fields = next(csv.reader([line.removeprefix("\ufeff")], delimiter=separator), [])
    return [name.strip() or f"column_{i}" for i, name in enumerate(fields, start=1)]


def _headers(spark: SparkSession, path: str, found: dict) -> DataFrame:
    """The first line of every file: one row per file."""
    lines = spark.read.format("text").options(**found).load(path)
    starts = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"), "value"
    )
    return starts.groupBy("file").agg(F.min_by("value", "line").alias("header"))


def typed_field(text: Column, kind: str) -> Column:
    """``text`` as a value of type ``kind``; unreadable text is NULL. Times without a zone are UTC."""
    if kind == "timestamp":
        return F.coalesce(F.concat(text, F.lit("Z")).try_cast(kind), text.try_cast(kind))
    return text if kind == "string" else text.try_cast(kind)


def read_csv_tables(
    spark: SparkSession, path: str, separator: str = ",", types: Mapping[str, str] | None = None, files: str = ALL_CSV
) -> DataFrame:
    """Every record of the files under ``path`` whose names match ``files``, with all columns that any header names.

    ``types`` gives the Spark types of columns by name; all others stay text, exactly as typed. Fields
    may be quoted and then hold separators, line breaks and doubled quotes. An empty field is NULL. A
    record shorter than its header ends in NULLs; fields beyond the header are left out. Only a
    header itself must stand on one line.
    """
    ensure_checkpoint_dir(spark)
    found = {"recursiveFileLookup": True, "pathGlobFilter": files}
    headers = _headers(spark, path, found).checkpoint()
    layouts = {r["header"]: header_fields(r["header"], separator) for r in headers.select("header").distinct().collect()}
    names: dict[str, str] = {}
    for header, fields in sorted(layouts.items()):
        if len({f.lower() for f in fields}) < len(fields):
            raise ValueError(f"a header names a column twice: {header}")
        for field in fields:
            names.setdefault(field.lower(), field)
    types = {name.lower(): kind for name, kind in (types or {}).items()}
    if unknown := types.keys() - names.keys():
        raise ValueError(f"no header names {sorted(unknown)}")
    if not names:
        return spark.createDataFrame([], "record string").drop("record")

    places = [(header, [next((i for i, f in enumerate(fields) if f.lower() == name), None) for name in names]) for header, fields in layouts.items()]
    by_file = headers.join(spark.createDataFrame(places, "header string, places array<int>"), "header").select("file", "places")
    width = max(map(len, layouts.values()))
    layout = {"header": True, "sep": separator, "quote": '"', "escape": '"', "multiLine": True, "emptyValue": ""}
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    records = spark.read.schema(", ".join(f"f{i} string" for i in range(width))).options(**layout, **blanks, **found).csv(path)
    fields = F.array(*[F.col(f"f{i}") for i in range(width)])
    rows = records.select(F.col("_metadata.file_path").alias("file"), fields.alias("fields")).join(by_file, "file")
    return rows.select(
        *[typed_field(F.nullif(F.get("fields", F.get("places", F.lit(i))), F.lit("")), types.get(key, "string")).alias(name) for i, (key, name) in enumerate(names.items())]
    )


def load_csv_tables(
    spark: SparkSession, path: str, out: str, separator: str = ",", types: Mapping[str, str] | None = None, files: str = ALL_CSV
) -> DataFrame:
    """Store the records of all CSV files under ``path`` as a Parquet dataset at ``out``, replacing it."""
    write_dataset(read_csv_tables(spark, path, separator, types, files), out)
    return read_dataset(spark, out)
