"""Documents that share most of their word n-grams: an exact Jaccard self-join in linear space.

The n-grams of a document form a set, and two documents are linked when the Jaccard similarity of
their sets reaches a threshold. Two global orders of all n-grams serve this: one by frequency, rare
ones first, to find candidates, and one by hash value, cut into vertical fragments of equal width, to
compare them:

1. Documents with equal sets are one class and take part once.
2. The head of each set (its rarest n-grams) must share a member with the head of any partner, so
   classes meet only where they share a head n-gram, and only if the members left behind that spot
   could still give the overlap needed.
3. Of the classes at one n-gram, the one with the fewest rarer n-grams before it is the hub. All
   others are compared with the hub first. Classes already connected need no further comparison,
   which keeps large groups of near copies linear; pairs across components follow, if their heads
   share enough n-grams for the overlap needed.
4. Candidate pairs are compared on one fragment first. Only pairs that could still reach the threshold
   are compared on the others; the partial overlaps are summed per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from revlens.llm.word_arrays import shingles, word_hashes
from revlens.operators.graph import connected_components
from revlens.session import WorkTables, ensure_checkpoint_dir
from revlens.sources.tables import read_table

FREQUENCY_CELLS = 2**22  # cells of the frequency table behind the global order (a fixed 16 MB)
BLOCK_CELLS = 2**14  # cells whose counts are packed and added up together
FRAGMENTS = 8
PIECE_ROWS = 500  # texts whose n-grams are held at once
BROADCAST_KEYS = 1_000_000  # keys of candidate documents sent to every executor; more are joined by shuffle


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Distinct n-grams of each text; one of fewer words counts as a single n-gram."""
    words, at = word_hashes(texts)
    grams = shingles(words, n)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        else:
            out.append(shingles(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in pieces of few rows, at least one piece."""
    return (texts.slice(begin, PIECE_ROWS) for begin in range(0, max(len(texts), 1), PIECE_ROWS))


def _piecewise(texts: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work(texts)``, done piece by piece."""
    return pa.concat_arrays([work(piece) for piece in _pieces(texts)])


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - FREQUENCY_CELLS.bit_length() + 1)).astype(np.int64)


def gram_frequencies(documents: DataFrame, text: str, n: int) -> np.ndarray:
    """How many document sets hold an n-gram of each cell, over all documents.

    N-grams fall into a fixed number of cells by hash. A frequent n-gram lifts its cell well above
    the rest; that is all the global order needs. Any such order gives exact results, but the more
    cells there are, the fewer frequent n-grams pass for rare ones and bring unlike texts together.
    """

    def count(batches):
        total = np.zeros(FREQUENCY_CELLS, np.uint32)
        for batch in batches:
            for piece in _pieces(batch.column(0)) if batch.num_rows else ():
                np.add.at(total, _cell(np.concatenate(_sets(piece, n))), np.uint32(1))
        blocks = total.reshape(-1, BLOCK_CELLS)
        used = np.flatnonzero(blocks.any(axis=1))
        packed = [pa.compress(blocks[b].tobytes(), "zstd", asbytes=True) for b in used]
        yield pa.record_batch({"block": pa.array(used, pa.int64()), "counts": pa.array(packed, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK_CELLS, np.uint32)
        for packed in table["counts"]:
            total += np.frombuffer(pa.decompress(packed.as_py(), total.nbytes, "zstd", asbytes=True), np.uint32)
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    layout = "block long, counts binary"
    table = documents.select(text).mapInArrow(count, layout).groupBy("block").applyInArrow(add_up, layout).toArrow()
    out = np.zeros((FREQUENCY_CELLS // BLOCK_CELLS, BLOCK_CELLS), np.uint32)
    for block, counts in zip(table["block"].to_pylist(), table["counts"]):
        out[block] = np.frombuffer(counts.as_py(), np.uint32)
    return out.ravel()


def _in_order(grams: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    return grams[np.lexsort((grams, frequency[_cell(grams)]))]


def head_length(size: int, threshold: float) -> int:
    """How many of a set's first n-grams any similar set must share at least one of."""
    return size - ceil(threshold * size - 1e-9) + 1 if size else 0


def _digest(grams: np.ndarray) -> bytes:
    """128-bit digest of a sorted set of n-grams."""
    return blake2b(grams.tobytes(), digest_size=16).digest()


def _grouped(documents: DataFrame, key: str, text: str, n: int, threshold: float) -> DataFrame:
    """Every row's ``_key``, ``_hash`` (of its text), set ``size`` and component ``label``."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    tables = WorkTables(spark)
    documents = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    frequency = spark.sparkContext.broadcast(gram_frequencies(documents, "_text", n))

    @F.arrow_udf(
        StructType([StructField("size", LongType()), StructField("cls", BinaryType()), StructField("head", ArrayType(LongType()))])
    )
    def describe(texts: pa.Array) -> pa.Array:
        return _piecewise(texts, described)

    def described(texts: pa.Array) -> pa.Array:
        sets = _sets(texts, n)
        heads = [_in_order(grams, frequency.value)[: head_length(len(grams), threshold)].view(np.int64) for grams in sets]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), pa.array(map(_digest, sets), pa.binary()), pa.array(heads, pa.list_(pa.int64()))],
            names=["size", "cls", "head"],
        )

    # Step 1: documents with equal sets are one class, known by the digest of its set, and then by a number.
    rows = tables.write(documents.select("_key", F.xxhash64("_text").alias("_hash"), describe("_text").alias("p")).select("_key", "_hash", "p.*"), "ngram-sets")
    classes = rows.where("size > 0").groupBy("cls").agg(F.min(F.struct("_key", "size", "head")).alias("first"))
    classes = tables.write(classes.select(F.monotonically_increasing_id().alias("id"), "cls", "first.*"), "ngram-classes")

    # Step 2: classes meet at shared head n-grams; ``spot`` counts the rarer n-grams before it. Most
    # n-grams belong to one class only and are left out.
    heads = classes.select("id", F.col("size").cast("int").alias("size"), F.posexplode("head").alias("spot", "gram"))
    same = Window.partitionBy("gram")
    hub = F.min(F.struct("spot", "id", "size")).over(same).alias("hub")
    met = heads.select("*", hub, F.count(F.lit(1)).over(same).alias("classes")).where("classes > 1").drop("classes")
    met = tables.write(met, "ngram-met")

    # Step 3: everyone against the hub, then what is left between different components.
    near_hub = met.alias("x").where((F.col("x.id") != F.col("hub.id")) & may_link("x", "hub", threshold))
    links = similar_pairs(documents, classes, near_hub.select(*_ends("x", "hub")).distinct(), n, threshold)
    labels = component_labels(links)

    placed = tables.write(label_with(label_with(met, labels, F.col("id"), "label"), labels, F.col("hub.id"), "hub_label"), "ngram-placed")
    tables.delete(met)
    across = tables.write(across_components(placed, threshold).distinct(), "ngram-across")
    left = with_close_heads(across, classes, threshold)
    more = similar_pairs(documents, classes, left, n, threshold)
    tables.delete(placed, across)
    if not more.isEmpty():
        labels = component_labels(links.union(more))

    numbered = rows.where("size > 0").select("_key", "_hash", "size", "cls").join(classes.select("cls", "id"), "cls")
    known = label_with(numbered, labels, F.col("id"), "label").select("_key", "_hash", "size", "label")
    return known.union(rows.where("size = 0").select("_key", "_hash", "size", F.lit(None).cast("long")))


def link_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 3, threshold: float = 0.9) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest key among the documents reachable by links, the row's own
    included. A text without words, or null, has an empty set and no links; its component is its own
    key. A text of fewer than ``n`` words is one n-gram. Repeated rows get equal results. Rows with
    a null key share links but never name a component. Other columns are left out.
    """
    rows = _grouped(documents, key, text, n, threshold)
    smallest = rows.where("size > 0").groupBy("label").agg(F.min("_key").alias("component_id"))
    return rows.join(smallest, "label", "left").select(
        F.col("_key").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("_key")).alias("component_id"),
    )


def drop_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of every group of similar ones: that of the smallest key, columns unchanged.

    Texts without words are similar to nothing and stay, apart from exact repeats of key and text,
    which leave one row. Rows without a key give way to rows with one. Of rows with equal key and text,
    a hash of all columns picks one, whatever their order.
    """
    tables = WorkTables(documents.sparkSession)
    rows = _grouped(documents, key, text, n, threshold).select(F.struct("_key", "_hash").alias("row"), "size", "label")
    rows = tables.write(rows, "ngram-components")
    first = F.min(F.struct(F.col("row._key").isNull().alias("unnamed"), "row")).alias("first")
    stay = rows.where("size > 0").groupBy("label").agg(first).select("first.row").union(rows.where("size = 0").select("row"))
    copies = rows.groupBy("row").count()
    stay = tables.write(stay.distinct().join(copies, "row"), "ngram-stay")

    here = F.struct(F.struct(*documents.columns).alias("document"), F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"))
    same = F.col("d._key").eqNullSafe(F.col("row._key")) & (F.col("d._hash") == F.col("row._hash"))
    single = documents.select(here.alias("d")).join(stay.where("count = 1"), same, "left_semi").select("d.document.*")
    repeated = stay.where("count > 1")
    if repeated.isEmpty():
        return single
    copies = documents.select(here.alias("d"), F.xxhash64(*documents.columns).alias("any")).join(repeated, same)
    picked = copies.groupBy("row").agg(F.min_by("d", "any").alias("d"))
    return single.union(picked.select("d.document.*"))


def _ends(x: str, y: str) -> list[Column]:
    """Numbers ``a`` and ``b`` of two classes and their sizes ``na`` and ``nb``, the smaller number first."""
    first = F.col(f"{x}.id") < F.col(f"{y}.id")

    def pick(field: str, when: Column) -> Column:
        return F.when(when, F.col(f"{x}.{field}")).otherwise(F.col(f"{y}.{field}"))

    return [pick("id", first).alias("a"), pick("id", ~first).alias("b"), pick("size", first).alias("na"), pick("size", ~first).alias("nb")]


def may_link(x: str, y: str, threshold: float) -> Column:
    """Enough n-grams stand from the shared one on, in both sets, for the overlap needed.

    It holds at the first n-gram that two similar sets share, so no link is lost.
    """
    needed = overlap_needed(F.col(f"{x}.size"), F.col(f"{y}.size"), threshold)
    return F.least(F.col(f"{x}.size") - F.col(f"{x}.spot"), F.col(f"{y}.size") - F.col(f"{y}.spot")) >= needed


def across_components(placed: DataFrame, threshold: float) -> DataFrame:
    """Classes of different components that meet at an n-gram and may be linked, but were not compared yet.

    Of two such classes, one at least is outside the hub's component.
    """
    return placed.where("label != hub_label").alias("x").join(
        placed.where("id != hub.id").alias("y"),
        (F.col("x.gram") == F.col("y.gram"))
        & (F.col("x.label") != F.col("y.label"))
        & ((F.col("y.label") == F.col("y.hub_label")) | (F.col("x.id") < F.col("y.id")))
        & may_link("x", "y", threshold),
    ).select(*_ends("x", "y"))


def with_close_heads(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The stored ``pairs`` whose heads share enough n-grams for the overlap needed.

    Of the two heads, one ends first in the global order. All common n-grams up to its end are in both
    heads; the others stand behind it, so there are at most as many as that set has outside its head.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    heads = WorkTables(pairs.sparkSession).write(classes.join(ends, "id", "left_semi").select("id", "head"), "ngram-heads")
    both = pairs.join(heads.select(F.col("id").alias("a"), F.col("head").alias("head_a")), "a")
    both = both.join(heads.select(F.col("id").alias("b"), F.col("head").alias("head_b")), "b")
    outside = F.ceil(F.greatest("na", "nb") * threshold - 1e-9) - 1
    close = F.size(F.array_intersect("head_a", "head_b")) + outside >= overlap_needed(F.col("na"), F.col("nb"), threshold)
    return both.where(close).select("a", "b", "na", "nb")


def overlap_needed(a: Column, b: Column, threshold: float) -> Column:
    """How many n-grams sets of these sizes must share to reach the threshold."""
    return F.ceil((a + b) * (threshold / (1 + threshold)) - 1e-9)


def component_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` of every class that has a link."""
    ends = links.select(F.col("a").alias("id")).union(links.select(F.col("b").alias("id"))).distinct()
    return WorkTables(links.sparkSession).write(connected_components(ends, links), "ngram-labels")


def label_with(rows: DataFrame, labels: DataFrame, cls: Column, out: str) -> DataFrame:
    """Add the component label of class ``cls``; a class without links is its own component."""
    known = labels.select(F.col("id").alias("_id"), F.col("label").alias("_label"))
    return rows.withColumn("_id", cls).join(known, "_id", "left").withColumn(out, F.coalesce("_label", "_id")).drop("_id", "_label")


def similar_pairs(documents: DataFrame, classes: DataFrame, pairs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Numbers ``a`` and ``b`` of the candidate ``pairs`` whose sets reach the threshold."""
    tables = WorkTables(documents.sparkSession)
    pairs = tables.write(pairs, "ngram-pairs")
    first = _overlaps(documents, classes, pairs, n, [0], tables)
    rest = F.least(F.col("na") - F.col("of_a"), F.col("nb") - F.col("of_b"))
    open_pairs = tables.write(first.where(F.col("both") + rest >= overlap_needed(F.col("na"), F.col("nb"), threshold)), "ngram-open")
    others = _overlaps(documents, classes, open_pairs.select("a", "b", "na", "nb"), n, range(1, FRAGMENTS), tables).select("a", "b", F.col("both").alias("more"))
    both = F.col("both") + F.col("more")
    reached = 1000 * both >= round(1000 * threshold) * (F.col("na") + F.col("nb") - both)
    found = open_pairs.join(others, ["a", "b"]).where(reached).select("a", "b").checkpoint()
    tables.delete(pairs, open_pairs)
    return found


def _overlaps(documents: DataFrame, classes: DataFrame, pairs: DataFrame, n: int, parts, tables: WorkTables) -> DataFrame:
    """Add to each pair how many n-grams of the fragments ``parts`` its sets hold (``of_a``, ``of_b``) and share (``both``).

    Only documents in a pair are read again.
    """
    parts = list(parts)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = tables.write(classes.join(ends, "id", "left_semi").select("id", F.col("_key").alias("_wanted"), F.col("cls").alias("_cls")), "ngram-wanted")

    @F.arrow_udf(StructType([StructField("cls", BinaryType()), StructField("parts", ArrayType(ArrayType(LongType())))]))
    def fragments(texts: pa.Array) -> pa.Array:
        return _piecewise(texts, fragmented)

    def fragmented(texts: pa.Array) -> pa.Array:
        width = np.uint64(2**64 // FRAGMENTS)
        sets = _sets(texts, n)
        cuts = [np.searchsorted(grams, np.arange(1, FRAGMENTS, dtype=np.uint64) * width) for grams in sets]
        cut = [np.split(grams.view(np.int64), at) for grams, at in zip(sets, cuts)]
        return pa.StructArray.from_arrays(
            [pa.array(map(_digest, sets), pa.binary()), pa.array([[own[p] for p in parts] for own in cut], pa.list_(pa.list_(pa.int64())))],
            names=["cls", "parts"],
        )

    fragments = fragments.asNondeterministic()  # else Spark runs it again for each filter on its result
    few = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted
    again = documents.join(few, F.col("_key").eqNullSafe(F.col("_wanted"))).select("id", "_cls", fragments("_text").alias("f"))
    cut = tables.write(again.where("f.cls = _cls").select("id", F.posexplode("f.parts").alias("part", "grams")), "ngram-fragments")
    left = cut.select(F.col("id").alias("a"), "part", F.col("grams").alias("left"))
    right = cut.select(F.col("id").alias("b"), "part", F.col("grams").alias("right"))
    partial = pairs.join(left, "a").join(right, ["b", "part"]).select(
        "a", "b", "na", "nb", "part", F.size("left").alias("of_a"), F.size("right").alias("of_b"), F.size(F.array_intersect("left", "right")).alias("both")
    )
    # Repeated rows of a document give the same part again.
    counted = ["of_a", "of_b", "both"]
    once = partial.dropDuplicates(["a", "b", "part"])
    summed = tables.write(once.groupBy("a", "b", "na", "nb").agg(*[F.sum(c).alias(c) for c in counted]), "ngram-overlaps")
    tables.delete(cut, wanted)
    return summed


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word n-grams agree to at least nine tenths."""
    return link_similar(read_table(spark, root, "documents", ["doc_id", "text"]))
