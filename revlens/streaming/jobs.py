"""Structured Streaming versions of the counting, dedupe and ingest jobs.

Sources are Parquet file streams (the review table, the drop table). Every query keeps its
progress and its state in a checkpoint folder, so a stop and a restart neither lose nor repeat
input. Sinks are idempotent per micro-batch: a batch writes into its own ``batch=<id>`` folder
in overwrite mode, so a batch replayed after a failure replaces its earlier, partial output.

Running counts use update mode: each batch writes only the keys whose counts changed, with
their new totals, under ``updates/batch=<id>``. Counts never decrease, so the current table is
the largest count per key across batches (no rewrite of the whole table per batch).
``compact_counts`` folds everything published so far into ``base/upto=<id>``; later reads
take the newest base and only the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revlens.operators.counts import top_k_per_group
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.reviews import drop_incomplete, to_reviews
from revlens.plans.common import REVIEWS, load_stop_set
from revlens.session import work_path
from revlens.sources.csv_exports import is_cut_off, read_export_table
from revlens.operators.time import parse_utc, utc_date
from revlens.plans.ingest import split_quarantine

DROPS = "review_drops"
MARKER = "_COMMITTED"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILES_PER_BATCH = 1000  # new files that one micro-batch takes at most
# Timestamp layout used when rows are serialised for comparison (keeps microseconds).
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root``.

    The table is either a folder of files (new files join the stream as they land) or a single
    file, which is then picked out of ``root`` by name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query that works off what has landed, with its state in RocksDB on disk.

    A store that the session names itself is kept.
    """
    named = spark.conf.get(STATE_STORE, None)
    if named and not named.endswith("HDFSBackedStateStoreProvider"):
        return writer.trigger(availableNow=True).start()
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.unset(STATE_STORE)


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest_base(spark: SparkSession, out: str) -> int | None:
    """Batch id up to which the newest committed base folds the updates, if any."""
    folder, fs = _fs(spark, f"{out}/base")
    if not fs.exists(folder):
        return None
    jvm = spark.sparkContext._jvm
    done = [
        int(s.getPath().getName()[len("upto="):])
        for s in fs.listStatus(folder)
        if s.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out}/base/{s.getPath().getName()}/{MARKER}"))
    ]
    return max(done) if done else None


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has consumed everything, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_bigram_counts(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    keys: Sequence[str] = ("rating",),
    scope: str = "global",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the running (keys..., bigram) count query; updated counts land under ``out``."""
    stream = table_stream(spark, root, REVIEWS, files_per_batch)
    keep = [k for k in keys if k != "rating"]
    reviews = drop_incomplete(to_reviews(stream, keep=keep), "app" if "app_name" in keys else "global")
    occ = phrase_occurrences(reviews, load_stop_set(spark, root, scope), keep=list(keys))
    counts = occ.groupBy(*keys, "bigram").agg(F.count(F.lit(1)).alias("count"))
    return _start(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(out)),
        spark,
    )


def current_counts(spark: SparkSession, out: str, keys: Sequence[str] = ("rating",)) -> DataFrame:
    """The latest published count of every key: counts only grow, so the largest one.

    Reads the newest compacted base and only the update batches published after it (the batch
    number is a partition column, so older batch folders are pruned, not scanned).
    """
    cols = [*keys, "bigram", "count"]
    upto = _latest_base(spark, out)
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{out}/base/upto={upto}").select(*cols))
    updates_path, fs = _fs(spark, f"{out}/updates")
    if fs.exists(updates_path):
        updates = spark.read.parquet(f"{out}/updates")
        if upto is not None:
            updates = updates.where(F.col("batch") > upto)
        parts.append(updates.select(*cols))
    if not parts:
        raise FileNotFoundError(f"no counts published under {out}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*keys, "bigram").agg(F.max("count").alias("count"))


def compact_counts(spark: SparkSession, out: str, keys: Sequence[str] = ("rating",)) -> int | None:
    """Fold every published update into a new base; returns the last batch id folded.

    Safe to run while the stream keeps publishing: batches after the folded one stay visible
    as updates. The base is committed by an empty marker written last.
    """
    updates_path, fs = _fs(spark, f"{out}/updates")
    if not fs.exists(updates_path):
        return None
    last = spark.read.parquet(f"{out}/updates").agg(F.max("batch")).first()[0]
    if last is None or last == _latest_base(spark, out):
        return _latest_base(spark, out)
    upto = _latest_base(spark, out)
    cols = [*keys, "bigram", "count"]
    parts = [spark.read.parquet(f"{out}/updates").where(F.col("batch") <= last).select(*cols)]
    if upto is not None:
        parts.append(spark.read.parquet(f"{out}/base/upto={upto}").select(*cols))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    folded = rows.groupBy(*keys, "bigram").agg(F.max("count").alias("count"))
    folded.write.mode("overwrite").parquet(f"{out}/base/upto={last}")
    marker, fs = _fs(spark, f"{out}/base/upto={last}/{MARKER}")
    fs.create(marker, True).close()
    return last


def streaming_bigram_counts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per-rating bigram counts kept by a streaming aggregation, read after the stream ends."""
    out = out or work_path(spark, "stream-counts")
    checkpoint = checkpoint or work_path(spark, "stream-counts-ckpt")
    run_to_end(start_bigram_counts(spark, root, out, checkpoint, files_per_batch=files_per_batch))
    return current_counts(spark, out)


def streaming_app_top10(
    spark: SparkSession,
    root: str,
    k: int = 10,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per-app top ``k`` bigrams from full per-app counts kept in streaming state."""
    out = out or work_path(spark, "stream-app-counts")
    checkpoint = checkpoint or work_path(spark, "stream-app-counts-ckpt")
    keys = ("app_name", "rating")
    run_to_end(start_bigram_counts(spark, root, out, checkpoint, keys, "app", files_per_batch))
    ranked = top_k_per_group(current_counts(spark, out, keys), list(keys), k, "bigram")
    return ranked.select("app_name", "rating", "rank", "bigram", "count")


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row serialised with every column (NULLs kept, times to the microsecond)."""
    payload = F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"ignoreNullFields": "false", "timestampFormat": EXACT_TIME_FORMAT},
    )
    return F.sha2(payload, 256)


def start_dedupe(
    spark: SparkSession, root: str, out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Pass each distinct full row once; seen rows are remembered in checkpointed state.

    The state keeps a 256-bit digest per distinct row instead of the whole row.
    """
    stream = table_stream(spark, root, REVIEWS, files_per_batch)
    keyed = stream.withColumn("_digest", row_digest(stream))
    first = keyed.dropDuplicates(["_digest"]).select("review_id", "app_name", "at", "ingested_at")
    return _start(
        first.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out),
        spark,
    )


def streaming_dedupe_reviews(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The review stream without exact repeated rows, read after the stream ends."""
    out = out or work_path(spark, "stream-dedupe")
    checkpoint = checkpoint or work_path(spark, "stream-dedupe-ckpt")
    run_to_end(start_dedupe(spark, root, out, checkpoint, files_per_batch))
    return spark.read.parquet(out)


def start_drop_ingest(
    spark: SparkSession, root: str, out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Append the records of each landed drop to ``out/records``; quarantine failing ones.

    Cut-off records go only to ``out/quarantine``. Each batch writes its own folders, so the
    append is exactly once across stops, restarts and replays.
    """
    stream = table_stream(spark, root, DROPS, files_per_batch)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = read_export_table(batch).persist()
        _, bad = split_quarantine(parsed)
        records = parsed.where(~is_cut_off()).select(
            "drop_id",
            "record_no",
            "app_name",
            F.col("reviewId").alias("review_id"),
            "content",
            "score",
            F.col("at").alias("_at_text"),
        )
        records = records.withColumn("at", parse_utc("_at_text")).drop("_at_text")
        records.write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    return _start(
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batch),
        spark,
    )


def streaming_drop_ingest(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The append-only record table built by the drop stream, read after the stream ends."""
    out = out or work_path(spark, "stream-drops")
    checkpoint = checkpoint or work_path(spark, "stream-drops-ckpt")
    run_to_end(start_drop_ingest(spark, root, out, checkpoint, files_per_batch))
    return spark.read.parquet(f"{out}/records").select("drop_id", "record_no", "app_name", "review_id", "content", "score", "at")


def start_daily_windows(
    spark: SparkSession, root: str, out: str, checkpoint: str, lateness: str = "2 days", files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Daily event-time windows of per-rating bigram counts, emitted once each day closes.

    A day closes when the watermark (latest review time seen minus ``lateness``) passes its
    end; reviews arriving later than that are left out of the closed day.
    """
    stream = table_stream(spark, root, REVIEWS, files_per_batch).withWatermark("at", lateness)
    reviews = drop_incomplete(to_reviews(stream, keep=["at"]), "global")
    occ = phrase_occurrences(reviews, load_stop_set(spark, root, "global"), keep=["at", "rating"])
    daily = occ.groupBy(F.window("at", "1 day").alias("day"), "rating", "bigram").agg(F.count(F.lit(1)).alias("count"))
    rows = daily.select(
        utc_date(F.col("day.start")).alias("day"), "rating", "bigram", "count"
    )
    return _start(
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out),
        spark,
    )


def streaming_daily_bigram_windows(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    lateness: str = "2 days",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Closed daily windows of bigram counts per rating, read after the stream ends."""
    out = out or work_path(spark, "stream-daily")
    checkpoint = checkpoint or work_path(spark, "stream-daily-ckpt")
    run_to_end(start_daily_windows(spark, root, out, checkpoint, lateness, files_per_batch))
    return spark.read.parquet(out)
