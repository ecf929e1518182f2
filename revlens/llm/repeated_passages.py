"""Remove passages that occur more than once in a corpus, byte by byte.

A passage is any string of ``length`` bytes that also starts somewhere else, in the same text or
another. Looking at every such window of a large corpus is too much, so repeated intervals are
refined in rounds, and only what is still open goes on:

1. Every window has an anchor: of the shorter grams inside it, the one with the smallest hash. Equal
   windows have equal anchors, and neighbouring windows mostly share theirs, so a text falls into
   few runs of windows with one anchor.
2. A run whose anchor occurs nowhere else is unique. A run that occurs twice as a whole is repeated.
3. What is left are runs that agree in part. One copy of each is cut out, and the next round looks
   at these pieces with longer grams, up to the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from revlens.llm.word_arrays import mix, text_bytes
from revlens.session import WorkTables
from revlens.sources.tables import read_table

SLICE = 1 << 20  # window starts worked on at once
GRAMS = (0.625, 0.96, 1.0)  # length of the grams of each round, as a share of the window
BROADCAST_BYTES = 1 << 26  # tables up to this size are sent to every executor; larger ones are joined by shuffle

_BYTE = np.random.default_rng(161803).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest of ``width`` values from each position."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


@dataclass
class Runs:
    """Neighbouring windows with one anchor: text index, first start, number of windows, hashes.

    ``loops`` marks anchors that occur twice in a row, so that windows of one run may be equal.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    run: np.ndarray
    loops: np.ndarray


def window_runs(texts: pa.Array, length: int, gram: int) -> Iterator[Runs]:
    """The runs of windows of ``length`` bytes of every text, group by group."""
    data, offsets = text_bytes(texts)
    group: list[tuple[int, int, int, int]] = []
    size = 0
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for begin in range(a, b - length + 1, SLICE):
            end = min(begin + SLICE + length - 1, b)
            group.append((i, begin - a, begin, end))
            size += end - begin
            if size >= SLICE:
                yield _scan(data, group, length, gram)
                group, size = [], 0
    if group:
        yield _scan(data, group, length, gram)


def _scan(data: np.ndarray, group: list, length: int, gram: int) -> Runs:
    choices = length - gram + 1
    sizes = np.array([end - begin for _, _, begin, end in group])
    ends = np.cumsum(sizes)
    joined = np.concatenate([data[begin:end] for _, _, begin, end in group])
    n = 2 * SLICE + 2 * length
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE[joined] * _powers(_BASE, n)[: len(joined)], out=sums[1:])
    inverse = _powers(_INVERSE, n)
    grams = mix((sums[gram:] - sums[:-gram]) * inverse[: len(sums) - gram]) | np.uint64(1)
    anchor = _sliding(grams, choices, np.minimum)
    part = np.repeat(np.arange(len(group)), sizes)
    inside = np.arange(len(anchor)) + length <= ends[part[: len(anchor)]]
    # A gram is an anchor if it is the smallest of some window that holds it.
    edge = np.zeros(choices - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, np.where(inside, anchor, 0), edge]), choices, np.maximum) == grams)
    again = (grams[chosen][1:] == grams[chosen][:-1]) & (part[chosen][1:] == part[chosen][:-1])

    at = np.flatnonzero(inside)
    opens = np.ones(len(at), bool)
    if choices > 1:
        opens[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (part[at[1:]] != part[at[:-1]])
    cuts = np.flatnonzero(opens)
    first, last = at[cuts], at[np.append(cuts[1:], len(at)) - 1]
    numbers, starts = np.array([g[0] for g in group]), np.array([g[1] for g in group]) - (ends - sizes)
    return Runs(
        text=numbers[part[first]],
        start=first + starts[part[first]],
        size=last - first + 1,
        anchor=anchor[first],
        run=mix((sums[last + length] - sums[first]) * inverse[first]),
        loops=np.isin(anchor[first], grams[chosen][1:][again]),
    )


def _list_runs(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of every piece (``number`` of its text, ``base`` where it starts there, ``text``)."""

    def scan(batches):
        for batch in batches:
            number, base = batch.column("number").to_numpy(), batch.column("base").to_numpy()
            for r in window_runs(batch.column("text"), length, gram):
                columns = {"number": number[r.text], "base": base[r.text], "start": base[r.text] + r.start, "size": r.size}
                columns |= {"anchor": r.anchor.view(np.int64), "run": r.run.view(np.int64), "loops": r.loops}
                yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})

    return pieces.select("number", "base", "text").mapInArrow(
        scan, "number long, base long, start long, size long, anchor long, run long, loops boolean"
    )


def _sent_if_small(rows: DataFrame, listed: str | None = None) -> DataFrame:
    """``rows``, marked for broadcast if they and the items of their list ``listed`` are small enough."""
    items = F.sum(F.size(listed)) if listed else F.lit(0)
    n, more = rows.agg(F.count(F.lit(1)), items).first()
    return F.broadcast(rows) if 32 * n + 16 * (more or 0) <= BROADCAST_BYTES else rows


def _cut_out(pieces: DataFrame, runs: DataFrame, length: int, tables: WorkTables) -> DataFrame:
    """The bytes of ``runs`` as pieces of their own, one for each place of a distinct text."""
    wanted = tables.write(runs.groupBy("number", "base").agg(F.collect_list(F.struct("start", "size")).alias("runs")), "wanted")

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = zip(batch.column("number").to_pylist(), batch.column("base").to_pylist(), offsets.tolist(), batch.column("runs"))
            for number, base, offset, found in rows:
                starts = found.values.field("start").to_pylist()
                begins = [offset + s - base for s in starts]
                texts = [data[b : b + n + length - 1].tobytes() for b, n in zip(begins, found.values.field("size").to_pylist())]
                yield pa.record_batch(
                    {"number": pa.array([number] * len(starts), pa.int64()), "base": pa.array(starts, pa.int64()), "text": pa.array(texts, pa.binary())}
                )

    found = pieces.join(_sent_if_small(wanted, "runs"), ["number", "base"]).select("number", "base", "text", "runs")
    return found.mapInArrow(cut, "number long, base long, text binary").dropDuplicates(["number", "base"])


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """``number`` and ``runs`` (``begin``, ``end``, apart from each other) of the bytes in repeated windows.

    ``texts`` has ``number``, the same for equal texts only, and ``text``. Texts without a repeated
    window have no row.
    """
    tables = WorkTables(texts.sparkSession)
    pieces = texts.where(F.octet_length("text") >= length).withColumn("base", F.lit(0).cast("long"))
    repeated, cut = [], None
    for share in GRAMS:
        runs = tables.write(_list_runs(pieces, length, round(length * share)), "runs")
        anchors = runs.groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), ((F.min("run") != F.max("run")) | F.max("loops")).alias("open")
        )
        anchors = tables.write(anchors.where("n > 1 OR open").select("anchor", "open"), "anchors")
        shared = tables.write(runs.drop("loops").join(_sent_if_small(anchors), "anchor"), "shared")
        tables.delete(runs, anchors)
        kinds = shared.groupBy("anchor", "run").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("number", "base", "start", "size")).alias("first"), F.max("open").alias("open")
        )
        kinds = tables.write(kinds, "kinds")
        twice = kinds.where("n > 1").select("anchor", "run")
        repeated.append(tables.write(shared.join(_sent_if_small(twice), ["anchor", "run"]).select("number", "start", "size"), "repeated"))
        tables.delete(shared)
        if share < 1:
            pieces = tables.write(_cut_out(pieces, kinds.where("open").select("first.*"), length, tables), "pieces")
        if cut is not None:
            tables.delete(cut)
        cut = pieces
        tables.delete(kinds)

    @F.arrow_udf(ArrayType(StructType([StructField("begin", LongType()), StructField("end", LongType())])))
    def joined(lists: pa.Array) -> pa.Array:
        return pa.array([_apart(found.values, length) for found in lists], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))

    found = reduce(DataFrame.union, repeated).groupBy("number").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    merged = tables.write(found.select("number", joined("runs").alias("runs")), "repeats")
    tables.delete(*repeated)
    return merged


def _apart(runs: pa.StructArray, length: int) -> list[dict]:
    """The bytes that runs of windows cover, as stretches apart from each other."""
    starts = runs.field("start").to_numpy()
    order = np.argsort(starts)
    begins = starts[order]
    ends = np.maximum.accumulate(begins + runs.field("size").to_numpy()[order] + length - 1)
    gaps = np.flatnonzero(begins[1:] > ends[:-1])
    return [{"begin": b, "end": e} for b, e in zip(begins[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, len(ends) - 1)].tolist())]


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """Add ``kept`` (the bytes left of each text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus is
    removed, from every place where it stands. ``n_spans`` counts the removed runs. Null texts count
    as empty, repeated rows as repeated texts. Other columns stay; columns of these names are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    body = F.coalesce(F.col(text), F.lit(""))
    others = F.struct(*[F.col(c) for c in documents.columns if c not in added])
    numbered = documents.select(others.alias("document"), body.alias("text"), F.xxhash64(body).alias("number"))
    repeats = find_repeats(numbered.select("number", "text"), length)

    @F.arrow_udf(BinaryType())
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for data, found in zip(texts, runs):
            if found.is_valid:
                begins, ends = (found.values.field(f).to_pylist() for f in ("begin", "end"))
                whole = memoryview(data.as_buffer())
                out.append(b"".join(whole[a:b] for a, b in zip([0, *ends], [*begins, len(whole)])))
            else:
                out.append(None)
        return pa.array(out, pa.binary())

    marked = numbered.join(_sent_if_small(repeats, "runs"), "number", "left")
    hit = F.col("runs").isNotNull()
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return marked.withColumn("cut", cut(F.when(hit, F.col("text")), "runs")).select(
        "document.*",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(hit, removed).otherwise(0).alias("n_removed"),
        F.when(hit, F.size("runs")).otherwise(0).cast("long").alias("n_spans"),
        F.coalesce("cut", F.encode("text", "UTF-8")).alias("kept"),
    )


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated passages, and a digest of the rest."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
