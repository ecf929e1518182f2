"""Ingest of per-app CSV exports: read, tag, validate, replicate, store, and merge new drops.

Exports either sit as files under a folder (one app per file, named ``<App Name>.csv``) or
arrive as rows of a delivery table (``review_drops``: ``drop_id``, ``file_name``,
``landed_at``, ``csv_text``). Both go through the same record parser
(``sources.csv_exports``), and the jobs below take the parsed records of either.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.counts import phrase_counts
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.replicate import replicate_to, with_unique_id
from revlens.operators.reviews import drop_incomplete, to_reviews
from revlens.plans.common import REVIEWS, load_stop_set, occurrences
from revlens.session import ensure_checkpoint_dir, work_path
from revlens.sources.batches import BatchedTable
from revlens.sources.csv_exports import (
    EXPORT_COLUMNS,
    is_cut_off,
    read_export_table,
    time_is_valid,
    typed,
)
from revlens.sources.tables import read_dataset, read_table, write_dataset

log = logging.getLogger(__name__)

DROPS = "review_drops"
DEFAULT_TARGET_ROWS = 20_000_000
FOLD_AFTER = 24  # batches of changes that readers merge before they are folded into a whole one

# Stored review columns and the export fields they take their values from.
STORED_FROM_EXPORT = {
    "review_id": "reviewId",
    "user_name": "userName",
    "content": "content",
    "score": "score",
    "thumbs_up_count": "thumbsUpCount",
    "review_created_version": "reviewCreatedVersion",
    "at": "at",
    "reply_content": "replyContent",
    "replied_at": "repliedAt",
    "app_version": "appVersion",
}
STORED_COLUMNS = ["review_id", "app_name", *[c for c in STORED_FROM_EXPORT if c != "review_id"]]


def delivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records of every export in the delivery table."""
    return read_export_table(read_table(spark, root, DROPS, ["drop_id", "file_name", "landed_at", "csv_text"]))


def read_review_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every delivered export as one typed table (header names kept)."""
    return typed(delivered_records(spark, root)).select(*EXPORT_COLUMNS)


def tag_app_from_file(spark: SparkSession, root: str) -> DataFrame:
    """reviewId of every delivered record with the app tag of its file."""
    return delivered_records(spark, root).select("reviewId", "app_name")


@dataclass
class PrepareSummary:
    records: int
    factor: int
    apps_preview: list
    path: str


def prepare_reviews(
    exports: DataFrame,
    out: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
    preview: int = 5,
) -> tuple[DataFrame, PrepareSummary]:
    """Take the parsed records of exports, replicate them past ``target_rows`` and store as Parquet.

    Cut-off records are kept with their missing fields NULL. Every record appears
    ``floor(target / n) + 1`` times with its own ``unique_id``. The dataset at ``out`` is
    replaced as a whole. Returns the stored dataset and a summary (record count, factor and a
    preview of distinct apps).
    """
    records = typed(exports).select(*EXPORT_COLUMNS, "app_name")
    records = records.checkpoint(eager=True)
    n = records.count()
    apps = [r["app_name"] for r in records.select("app_name").distinct().orderBy("app_name").limit(preview).collect()]
    log.info("ingested %d records; apps include %s", n, apps)
    replicated = replicate_to(records, target_rows, copy=None, n=n)
    stored = with_unique_id(replicated)
    write_dataset(stored, out)
    factor = target_rows // n + 1 if n else 0
    return read_dataset(exports.sparkSession, out), PrepareSummary(n, factor, apps, out)


def prepare_review_dataset(
    spark: SparkSession, root: str, out: str | None = None, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """The delivered exports as a stored dataset of more than ``target_rows`` rows with unique ids."""
    return prepare_reviews(delivered_records(spark, root), out or work_path(spark, "prepared"), target_rows)[0]


def quarantine_reason():
    """First failed check of a parsed record, or NULL when it is a whole review."""
    return (
        F.when(F.col("n_fields") < F.col("header_fields"), F.lit("short_record"))
        .when(F.col("n_fields") > F.col("header_fields"), F.lit("long_record"))
        .when(F.col("at").isNotNull() & ~time_is_valid("at"), F.lit("bad_time"))
        .when(F.col("reviewId").isNull(), F.lit("no_id"))
    )


def split_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed drop records into (whole records, failing records with a reason)."""
    marked = parsed.withColumn("reason", quarantine_reason())
    good = marked.where(F.col("reason").isNull()).drop("reason")
    bad = marked.where(F.col("reason").isNotNull()).select("drop_id", "file_name", "record_no", "reason", "raw")
    return good, bad


def drop_record_quarantine(
    spark: SparkSession, root: str, quarantine: str | None = None, accepted: str | None = None
) -> DataFrame:
    """Records of the delivered drops that cannot be read as whole reviews, with the reason.

    The failing records are written to the quarantine table at ``quarantine``, all others, as they
    stand, to the table at ``accepted``. The exports are parsed once.
    """
    ensure_checkpoint_dir(spark)
    parsed = delivered_records(spark, root).checkpoint()
    good, bad = split_quarantine(parsed)
    quarantine = quarantine or work_path(spark, "quarantine")
    write_dataset(good, accepted or work_path(spark, "accepted"))
    write_dataset(bad, quarantine)
    return read_dataset(spark, quarantine)


def first_deliveries(pending: DataFrame, applied: DataFrame) -> DataFrame:
    """Ids of pending drops whose file name and text (``digest``) come for the first time.

    A drop that repeats an applied one is left out even if its own landing time is earlier.
    """
    first = pending.groupBy("file_name", "digest").agg(F.min_by("drop_id", F.struct("landed_at", "drop_id")).alias("drop_id"))
    a, b = first.alias("a"), applied.alias("b")
    same = F.col("a.file_name").eqNullSafe(F.col("b.file_name")) & F.col("a.digest").eqNullSafe(F.col("b.digest"))
    return a.join(b, same, "left_anti").select("drop_id")


RANK = ["at", "_from_drop", "_landed_at", "_drop_id", "_record_no", "_ingested_at"]  # the greatest version wins


def drop_versions(records: DataFrame) -> DataFrame:
    """Parsed export records as versions of stored reviews, with the fields that rank them."""
    cols = {stored: F.col(field) for stored, field in STORED_FROM_EXPORT.items()}
    return typed(records).select(
        *[cols.get(c, F.col(c)).alias(c) for c in STORED_COLUMNS],
        F.lit(1).alias("_from_drop"),
        F.col("landed_at").alias("_landed_at"),
        F.col("drop_id").alias("_drop_id"),
        F.col("record_no").alias("_record_no"),
        F.lit(None).cast("timestamp").alias("_ingested_at"),
    )


def stored_versions(reviews: DataFrame) -> DataFrame:
    """Stored reviews as versions."""
    return reviews.select(
        *STORED_COLUMNS,
        F.lit(0).alias("_from_drop"),
        F.lit(None).cast("timestamp").alias("_landed_at"),
        F.lit(None).cast("bigint").alias("_drop_id"),
        F.lit(None).cast("int").alias("_record_no"),
        F.col("ingested_at").alias("_ingested_at"),
    )


def newest(versions: DataFrame) -> DataFrame:
    """The latest version of every review.

    On equal times a version from a drop beats a stored one, then the later drop and the later record
    win; among stored ones, the later arrival, then the greater remaining columns. A missing time is
    earlier than any other.
    """
    rest = [c for c in versions.columns if c not in ("review_id", *RANK)]
    latest = versions.groupBy("review_id").agg(F.max(F.struct(*RANK, *rest)).alias("_v"))
    return latest.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in versions.columns if c != "review_id"])


def merge_changed(current: DataFrame, incoming: DataFrame, keys: list, merge) -> DataFrame:
    """Merge ``incoming`` into ``current`` touching only the keys that ``incoming`` holds.

    Rows of untouched keys pass through unchanged (an anti-join), and only the rows of touched
    keys (a semi-join) are merged with ``incoming``. The key side of both joins is the small
    set of incoming keys, which Spark broadcasts when its measured size allows, so the stored
    table is scanned and filtered but not shuffled. Keys match NULL to NULL.
    """
    touched = incoming.select(*keys).distinct().alias("t")
    stored = current.alias("c")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    unchanged = stored.join(touched, same, "left_anti")
    changed = merge(stored.join(touched, same, "left_semi").unionByName(incoming))
    return unchanged.unionByName(changed)


VERSION_PARTS = {
    "versions": (
        "review_id string, app_name string, user_name string, content string, score string, thumbs_up_count bigint, "
        "review_created_version string, at timestamp, reply_content string, replied_at timestamp, app_version string, "
        "_from_drop int, _landed_at timestamp, _drop_id bigint, _record_no int, _ingested_at timestamp"
    ),
    "drops": "drop_id bigint",
}


def _pending(table: BatchedTable, drops: DataFrame) -> DataFrame:
    """Drops that no complete batch of ``table`` has taken in."""
    applied = table.read("drops", [number for number, _ in table.listed()])
    return drops.join(applied, "drop_id", "left_anti").checkpoint()


def merge_drops(spark: SparkSession, root: str, store: str, accept: Column) -> DataFrame:
    """Merge the records of every drop not applied yet into the stored table at ``store``; return its rows.

    ``accept`` picks the parsed records that count. A run adds the newest versions of its drops as one
    batch, together with the ids of the drops, so a rerun, or a re-delivered file, changes nothing.
    """
    table = BatchedTable(spark, store, VERSION_PARTS)
    if not table.listed():
        base = read_table(spark, root, REVIEWS, [*STORED_COLUMNS, "ingested_at"])
        table.add(whole=True, versions=newest(stored_versions(base)), drops=spark.createDataFrame([], VERSION_PARTS["drops"]))
    pending = _pending(table, read_table(spark, root, DROPS, ["drop_id", "file_name", "landed_at", "csv_text"]))
    if not pending.isEmpty():
        table.add(versions=newest(drop_versions(read_export_table(pending).where(accept))), drops=pending.select("drop_id"))
    merged = merge_changed(*table.current("versions"), ["review_id"], newest)
    if table.changes() >= FOLD_AFTER:
        table.add(whole=True, versions=merged)
        merged, _ = table.current("versions")
    return merged.select(*STORED_COLUMNS)


def incremental_review_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply every not-yet-applied drop to the stored review table and return the result.

    Cut-off records and those without an id are left out.
    """
    return merge_drops(spark, root, store or work_path(spark, "reviews-upsert"), ~is_cut_off() & F.col("reviewId").isNotNull())


COUNT_PARTS = {
    "counts": "rating int, bigram string, count bigint",
    "drops": "drop_id bigint, file_name string, digest string",
}


def incremental_bigram_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-rating bigram counts kept current by adding each new drop's occurrences.

    Starts from the counts over the stored reviews; each drop not applied yet adds the valid
    bigram occurrences of its whole records. Cut-off records and re-delivered files add nothing;
    digests of applied files are kept to know them. A run adds its counts and the ids of its drops as
    one batch, so reruns add nothing twice.
    """
    table = BatchedTable(spark, store or work_path(spark, "bigram-counts"), COUNT_PARTS)
    if not table.listed():
        counts = phrase_counts(occurrences(spark, root, "global"), ["rating"], "bigram")
        table.add(whole=True, counts=counts, drops=spark.createDataFrame([], COUNT_PARTS["drops"]))
    drops = read_table(spark, root, DROPS, ["drop_id", "file_name", "landed_at", "csv_text"])
    pending = _pending(table, drops.withColumn("digest", F.sha2("csv_text", 256)))
    if not pending.isEmpty():
        applied = table.read("drops", [number for number, _ in table.listed()])
        originals = pending.join(first_deliveries(pending.drop("csv_text"), applied), "drop_id", "left_semi")
        records = read_export_table(originals).where(~is_cut_off()).select("content", "score")
        reviews = drop_incomplete(to_reviews(records, keep=[]), "global")
        added = phrase_counts(phrase_occurrences(reviews, load_stop_set(spark, root, "global")), ["rating"], "bigram")
        table.add(counts=added, drops=pending.select("drop_id", "file_name", "digest"))

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("rating", "bigram").agg(F.sum("count").cast("bigint").alias("count"))

    merged = merge_changed(*table.current("counts"), ["rating", "bigram"], add_up)
    if table.changes() >= FOLD_AFTER:
        table.add(whole=True, counts=merged)
        merged, _ = table.current("counts")
    return merged
