"""Per-app CSV exports: files (or a table of file texts) to one typed review table.

An export is one CSV file per app: a header line, then one record per review. Records end at a
line break (LF or CRLF) outside quotes; a field that starts with a double quote runs to the
matching quote and may hold commas, line breaks and doubled quotes. Exports come in more than
one header layout, so columns are mapped by header name; columns a file lacks are NULL, and an
empty field is NULL.

Spark's CSV reader maps columns by position, cannot report a record's number or raw text, and
cannot tell a record cut short from one with empty trailing fields. So each export is split
into records by a small helper inside ``mapInArrow``: Spark spreads the files over tasks, one file per
input row, and everything after the split (typing, tagging, validation, counting) is Spark
expressions. The helper keeps, per record, its 1-based number, its field count, its header's
field count and its raw text. It hands records on in batches of bounded size, so a task's memory
does not grow with the number of exports it reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from revlens.functions.names import tag_from_file_name, tag_from_path
from revlens.operators.time import parse_utc

# Export columns, in the current header's order.
EXPORT_COLUMNS = [
    "reviewId",
    "userName",
    "content",
    "score",
    "thumbsUpCount",
    "reviewCreatedVersion",
    "at",
    "replyContent",
    "repliedAt",
    "appVersion",
]
TIME_COLUMNS = ("at", "repliedAt")
# Layout of the export time fields.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

RECORD_META = [
    StructField("record_no", IntegerType()),
    StructField("n_fields", IntegerType()),
    StructField("header_fields", IntegerType()),
    StructField("raw", StringType()),
]

# A batch of parsed records is handed on once their raw texts have this many characters.
BATCH_CHARS = 2_000_000

# One field and what ends it. Only a quote at the start of a field opens a quoted part; without a
# closing quote it is an ordinary character.
_FIELD = re.compile(r'("[^"]*+(?:""[^"]*+)*+")?([^,\n]*+)(,|\n|\Z)')


def split_rows(text: str) -> Iterator[tuple[str, list[str]]]:
    """Raw text and fields of every record (header first); blank lines are skipped.

    Any text gives records: stray quotes, lone carriage returns and fields of any length are kept
    as they are. Quoted fields lose their quotes, and doubled quotes in them become one.
    """
    begin = at = 0
    fields: list[str] = []
    while at <= len(text):
        quoted, plain, stop = (found := _FIELD.match(text, at)).groups()
        if stop != ",":
            plain = plain.removesuffix("\r")
        fields.append((quoted[1:-1].replace('""', '"') if quoted else "") + plain)
        at = found.end()
        if stop != ",":
            raw = text[begin : found.start(3)].removesuffix("\r")
            if raw:
                yield raw, fields
            begin, fields = at, []
            if not stop:
                return


def split_records(text: str) -> list[str]:
    """Raw records of a CSV text (header first), without line breaks."""
    return [raw for raw, _ in split_rows(text or "")]


def split_fields(record: str) -> list[str]:
    """Fields of one raw record."""
    return next((fields for _, fields in split_rows(record)), [])


def parse_export(text: str) -> Iterator[tuple]:
    """Yield ``(record_no, n_fields, header_fields, raw, *EXPORT_COLUMNS)`` per data record."""
    records = split_rows(text or "")
    _, header = next(records, ("", []))
    where = [header.index(c) if c in header else None for c in EXPORT_COLUMNS]
    for number, (raw, fields) in enumerate(records, start=1):
        values = []
        for i in where:
            v = fields[i] if i is not None and i < len(fields) else None
            values.append(v if v else None)
        yield (number, len(fields), len(header), raw, *values)


def _parsed_schema(keep: StructType) -> StructType:
    return StructType(
        list(keep.fields) + RECORD_META + [StructField(c, StringType()) for c in EXPORT_COLUMNS]
    )


def record_batches(batches: Iterator[pa.RecordBatch], names: Sequence[str], limit: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """The records of export texts (last column of ``batches``), with the other columns before them.

    A batch ends with the record that brings its raw texts to ``limit`` characters.
    """
    types = [pa.int32()] * 3 + [pa.string()] * (1 + len(EXPORT_COLUMNS))
    for batch in batches:
        kept, texts = batch.columns[:-1], batch.columns[-1]

        def handed_on() -> pa.RecordBatch:
            parsed = [pa.array(values, kind) for values, kind in zip(zip(*records), types)]
            return pa.RecordBatch.from_arrays([*[c.take(pa.array(sources)) for c in kept], *parsed], names)

        records, sources, chars = [], [], 0
        for source, export in enumerate(texts):  # one text at a time becomes a Python string
            for record in parse_export(export.as_py()):
                records.append(record)
                sources.append(source)
                chars += len(record[3])
                if chars >= limit:
                    yield handed_on()
                    records, sources, chars = [], [], 0
        if records:
            yield handed_on()


def parse_exports(df: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """One row per data record of every export text in column ``text``, with ``keep`` columns.

    Values stay text here; see ``typed``.
    """
    out_schema = _parsed_schema(StructType([df.schema[c] for c in keep]))
    names = out_schema.fieldNames()
    return df.select(*keep, text).mapInArrow(lambda batches: record_batches(batches, names), out_schema)


def typed(records: DataFrame) -> DataFrame:
    """Cast export text fields: thumbsUpCount to bigint, times read as UTC (bad text gives NULL)."""
    cols: list[Column] = []
    for c in records.columns:
        if c == "thumbsUpCount":
            cols.append(F.col(c).try_cast("bigint").alias(c))
        elif c in TIME_COLUMNS:
            cols.append(parse_utc(c, TIME_PATTERN).alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols)


def is_cut_off(records: DataFrame | None = None) -> Column:
    """True for a record with fewer fields than its header."""
    return F.col("n_fields") < F.col("header_fields")


def _hidden_exports(spark: SparkSession, path: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    names = []
    while found.hasNext():
        name = found.next().getPath().getName()
        if name.endswith(".csv") and name[0] in "_.":
            names.append(name)
    return names


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Every export file under ``path`` (searched recursively for ``*.csv``) as parsed records.

    Columns: ``file_path`` (as a URI), ``app_name`` (tag of the file name), record metadata and
    the export columns as text. Spark skips files whose names start with ``_`` or ``.``, so such an
    export is an error here rather than a silent gap.
    """
    skipped = _hidden_exports(spark, path)
    if skipped:
        raise ValueError(f"exports whose names start with '_' or '.' cannot be read, rename them: {skipped}")
    files = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
    )
    parsed = parse_exports(files, "value", ["file_path"])
    return parsed.withColumn("app_name", tag_from_path("file_path"))


def read_export_table(drops: DataFrame, keep: Sequence[str] = ("drop_id", "file_name", "landed_at")) -> DataFrame:
    """Parsed records of a table of delivered exports (``file_name``, ``csv_text``, ...)."""
    parsed = parse_exports(drops, "csv_text", keep)
    return parsed.withColumn("app_name", tag_from_file_name("file_name"))


def time_is_valid(c: str) -> Column:
    """True when the text is a real time in the export layout."""
    return F.col(c).rlike(TIME_REGEX) & parse_utc(c, TIME_PATTERN).isNotNull()
