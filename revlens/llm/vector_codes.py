"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are scaled to integers and cut into equal parts. Every part position has a codebook of its
own, trained by moving each entry to the mean of the parts nearest to it. Spark spreads the vectors
over tasks; a task compares its parts with all entries by matrix products of integer limbs and
hands on only sums and counts per entry. All arithmetic is exact, so results don't depend on how the
vectors are spread.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from revlens.llm.vector_arrays import integers, is_whole, squared_distances
from revlens.session import WorkTables
from revlens.sources.tables import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64


@dataclass(frozen=True)
class Codebooks:
    """``entries``: integers by part, entry and place within the part."""

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        """Components of the vectors that the codebooks fit."""
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all integers in order, as decimal numbers joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry nearest to each part (the first one on ties), and the squared distances summed over the parts."""
    parts, _, size = books.shape
    codes, error = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
    for part, book in enumerate(books):
        apart = squared_distances(vectors[:, part * size : (part + 1) * size], book)
        codes[:, part] = apart.argmin(1)
        error += apart.min(1)
    return codes, error


def train_codebooks(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = 2,
    scale: int = SCALE,
) -> Codebooks:
    """Codebooks that start as the vectors of the smallest keys and learn from all vectors.

    Vectors that are null or hold null or non-finite components are left out. So are those whose length
    is not that of the first vector that can be cut into ``parts`` equal parts. With fewer vectors than
    ``entries``, each is an entry; without any, the codebooks are empty. Entries that no part is
    nearest to stay as they are.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    order = [F.col(key).asc_nulls_last(), F.col(vector).asc()]
    even = is_whole(vector) & (F.size(vector) % parts == 0)
    first = vectors.where(even).orderBy(*order).select(F.size(vector).alias("n")).first()
    if not first:
        return Codebooks(np.zeros((parts, 0, 1), np.int64), scale)
    width = first["n"]
    whole = vectors.where(is_whole(vector, width))
    start = whole.orderBy(*order).limit(entries).select(F.col(vector).cast("array<double>").alias("v")).toArrow()
    books = integers(start["v"].combine_chunks(), scale).reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _moved(whole, vector, books, scale)
    return Codebooks(books, scale)


def _moved(vectors: DataFrame, vector: str, books: np.ndarray, scale: int) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down."""
    parts, entries, size = books.shape

    def gather(batches):
        totals = np.zeros((parts, entries, size + 1), np.int64)  # sums, then the count
        for batch in batches:
            rows = integers(batch.column(0), scale)
            codes, _ = _nearest(rows, books)
            for part in range(parts):
                own = np.ones((len(rows), size + 1), np.int64)
                own[:, :size] = rows[:, part * size : (part + 1) * size]
                np.add.at(totals[part], codes[:, part], own)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": pa.array(cells, pa.int64()), "total": pa.array(totals.ravel()[cells], pa.int64())})

    found = vectors.select(vector).mapInArrow(gather, "cell long, total long")
    summed = found.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = np.zeros(parts * entries * (size + 1), object)
    for row in summed:
        totals[row["cell"]] = int(row["total"])
    totals = totals.reshape(parts, entries, size + 1)
    moved = books.copy()
    for part, entry in np.argwhere(totals[..., size] != 0):
        moved[part, entry] = [int(x) // int(totals[part, entry, size]) for x in totals[part, entry, :size]]
    return moved


def encode(vector: str, books: Codebooks) -> Column:
    """``code`` (one byte for each part) and ``error`` (squared distance to what the code stands for).

    Only for vectors that fit the codebooks; see ``encode_vectors``.
    """

    @F.arrow_udf(StructType([StructField("code", BinaryType()), StructField("error", LongType())]))
    def nearest(vectors: pa.Array) -> pa.Array:
        codes, error = _nearest(integers(vectors, books.scale), books.entries)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())], ["code", "error"])

    return nearest(vector)


def decode(code: str, books: Codebooks) -> Column:
    """The vectors that codes stand for, back in the original scale."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def look_up(codes: pa.Array) -> pa.Array:
        parts = np.arange(len(books.entries))
        found = [None if c is None else (books.entries[parts, list(c)].ravel() / books.scale).tolist() for c in codes.to_pylist()]
        return pa.array(found, pa.list_(pa.float64()))

    return look_up(code)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Add ``code`` and ``error`` to every row whose vector fits the codebooks; other rows are left out.

    Repeated rows stay. Columns that have one of these names are replaced.
    """
    whole = vectors.where(is_whole(vector, books.width) if books.entries.size else F.lit(False))
    kept = [F.col(c) for c in vectors.columns if c not in ("code", "error")]
    coded = whole.select(F.struct(*kept).alias("row"), encode(vector, books).alias("coded"))
    return coded.select("row.*", "coded.*")


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, and the errors summed by label."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"])
    books = train_codebooks(vectors)
    coded = encode_vectors(vectors, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    coded = WorkTables(spark).write(coded, "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    same = F.col("c.label").eqNullSafe(F.col("l.label"))
    return coded.alias("c").join(by_label.alias("l"), same).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
