"""Clusters of vectors around centroids, where only vectors that may have changed sides are looked at again.

For every vector, the distance to its own centroid bounds from above, and the distance to the next
best one from below. While centroids move, the gap between the two shrinks by at most the drift of the
cluster: its own move plus the largest move of any other. Each cluster keeps its vectors in a heap
ordered by gap, and all gaps of a cluster are measured against one running total of its drift, so
nothing has to be updated while a gap holds. After a round, only the vectors on top of the heap whose
gap is used up are popped and compared with all centroids.

Spark spreads blocks of vectors over tasks. A block carries its vectors and heaps and is written anew
in each round, so a lost executor repeats no more than one round; only changes of sums and counts
leave a task. Sums and distances are exact integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.vector_arrays import integers, is_whole, squared_distances
from revlens.session import WorkTables
from revlens.sources.tables import read_table

SCALE = 64
ROUNDING = 1e-12  # share by which a gap is cut, more than rounding can add to it
BLOCK = "vectors binary, cluster binary, gaps binary, members binary, sizes array<long>, change array<long>"


@dataclass(frozen=True)
class Clusters:
    """``centroids`` as scaled integers, and for each vector its key, ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame

    def digest(self, cluster: int) -> str:
        """SHA-256 of a centroid's integers as decimal numbers joined by commas."""
        return sha256(",".join(map(str, self.centroids[cluster].tolist())).encode()).hexdigest()


class Block:
    """Some vectors, the cluster of each (-1 at first), and a heap of gaps for each cluster."""

    def __init__(self, vectors: np.ndarray, clusters: int):
        self.vectors = vectors
        self.cluster = np.full(len(vectors), -1, np.int32)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Take the vectors off the heaps whose gap the drift of their cluster has used up."""
        popped = np.flatnonzero(self.cluster < 0).tolist()
        for heap, gone in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= gone:
                popped.append(heappop(heap)[1])
        return np.array(popped, np.int64)

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Put every expired vector on the side of its nearest centroid (the first one on ties).

        Returns how sums and counts of the clusters change.
        """
        rows = self.expired(drift)
        vectors, before = self.vectors[rows], self.cluster[rows]
        apart = squared_distances(vectors, centroids)
        nearest = apart.argmin(1)
        upper = np.sqrt(apart[np.arange(len(rows)), nearest])
        apart[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        lower = np.sqrt(apart.min(1))
        gaps = lower - upper + drift[nearest] - ROUNDING * (lower + upper + drift[nearest] + 1)
        fresh = [not heap for heap in self.heaps]
        for gap, row, cluster in zip(gaps.tolist(), rows.tolist(), nearest.tolist()):
            if fresh[cluster]:
                self.heaps[cluster].append((gap, row))
            else:
                heappush(self.heaps[cluster], (gap, row))
        for heap in (h for h, new in zip(self.heaps, fresh) if new):
            heapify(heap)
        self.cluster[rows] = nearest

        change = np.zeros((len(centroids), self.vectors.shape[1] + 1), np.int64)  # sums, then the count
        moved = before != nearest
        counted = np.append(vectors, np.ones((len(rows), 1), np.int64), 1)
        np.add.at(change, nearest[moved], counted[moved])
        left = moved & (before >= 0)
        np.subtract.at(change, before[left], counted[left])
        return change

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to its own centroid."""
        apart = self.vectors - centroids[self.cluster]
        return (apart * apart).sum(1)

    def pack(self, change: np.ndarray) -> dict:
        """The block as a row of Spark; see ``BLOCK``."""
        kind = next(k for k in (np.int8, np.int16, np.int32) if np.abs(self.vectors).max(initial=0) <= np.iinfo(k).max)
        flat = [item for heap in self.heaps for item in heap]
        return {
            "vectors": self.vectors.astype(kind).tobytes(),
            "cluster": self.cluster.tobytes(),
            "gaps": np.array([gap for gap, _ in flat]).tobytes(),
            "members": np.array([row for _, row in flat], np.int32).tobytes(),
            "sizes": [len(heap) for heap in self.heaps],
            "change": change.ravel().tolist(),
        }

    @classmethod
    def unpack(cls, row: dict) -> Block:
        cluster = np.frombuffer(row["cluster"], np.int32)
        width = len(row["change"]) // len(row["sizes"]) - 1
        kind = f"i{len(row['vectors']) // (len(cluster) * width)}"
        block = cls(np.frombuffer(row["vectors"], kind).reshape(-1, width).astype(np.int64), len(row["sizes"]))
        block.cluster = cluster.copy()
        items = list(zip(np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["members"], np.int32).tolist()))
        ends = np.cumsum(row["sizes"]).tolist()
        block.heaps = [items[end - size : end] for size, end in zip(row["sizes"], ends)]  # still in heap order
        return block


def _moves(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much the gaps of each cluster may have shrunk: its own move and the largest other one."""
    apart = (after - before).astype(np.float64)
    moves = np.sqrt((apart * apart).sum(1))
    others = [np.delete(moves, i).max(initial=0) for i in range(len(moves))]
    return (moves + others) * (1 + ROUNDING)


def cluster_vectors(
    vectors: DataFrame, start: Column, key: str = "vec_id", vector: str = "embedding", width: int = 64, clusters: int = 16, rounds: int = 3, scale: int = SCALE
) -> Clusters:
    """Assign every vector to the nearest of ``clusters`` centroids, after ``rounds`` in which they moved.

    The centroids start as the vectors with the smallest ``start``. In each round every vector goes to
    the nearest one (the first on ties), and each centroid moves to the mean of its vectors, rounded
    down; one without vectors stays. Components are integers, scaled by ``scale`` and rounded down.

    Vectors that are null, have another number of components than ``width``, or hold null or non-finite
    components are left out. Repeated rows count each time. With fewer vectors than ``clusters``, each
    is a centroid. Other columns are left out.
    """
    tables = WorkTables(vectors.sparkSession)
    kind = vectors.schema[key].dataType
    whole = vectors.where(is_whole(vector, width)).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), start.alias("start"))
    first = whole.orderBy(F.col("start").asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    if not first.num_rows:
        return Clusters(np.zeros((0, width), np.int64), vectors.sparkSession.createDataFrame([], f"`{key}` {kind.simpleString()}, cluster int, distance long"))
    centroids = integers(first["vector"].combine_chunks(), scale)
    drift, totals = np.zeros(len(centroids)), np.zeros((len(centroids), width + 1), object)
    keys = f"keys array<{kind.simpleString()}>"

    def pack(key_lists: list, packed: list) -> pa.RecordBatch:
        columns = {name: [row[name] for row in packed] for name in packed[0]}
        return pa.record_batch({"keys": pa.concat_arrays(key_lists), **{name: pa.array(values) for name, values in columns.items()}})

    def first_round(batches):
        for batch in batches:
            if batch.num_rows:
                block = Block(integers(batch.column(1), scale), len(centroids))
                own = pa.LargeListArray.from_arrays(pa.array([0, batch.num_rows], pa.int64()), batch.column(0)).cast(pa.list_(batch.column(0).type))
                yield pack([own], [block.pack(block.assign(centroids, drift))])

    def next_round(batches):
        for batch in batches:
            for i, row in enumerate(batch.drop_columns("keys").to_pylist()):
                block = Block.unpack(row)
                yield pack([batch.column("keys").slice(i, 1)], [block.pack(block.assign(centroids, drift))])

    def last_round(batches):
        for batch in batches:
            for i, row in enumerate(batch.drop_columns("keys").to_pylist()):
                block = Block.unpack(row)
                block.assign(centroids, drift)
                own = batch.column("keys").slice(i, 1).flatten()
                yield pa.record_batch({key: own, "cluster": pa.array(block.cluster), "distance": pa.array(block.distances(centroids))})

    blocks = None
    for _ in range(rounds):
        source, step = (whole.select("key", "vector"), first_round) if blocks is None else (blocks, next_round)
        moved = tables.write(source.mapInArrow(step, f"{keys}, {BLOCK}"), "cluster-blocks")
        if blocks is not None:
            tables.delete(blocks)
        blocks = moved
        changes = blocks.select(F.posexplode("change").alias("cell", "by")).where("by != 0")
        for row in changes.groupBy("cell").agg(F.sum(F.col("by").cast("decimal(38,0)")).alias("by")).collect():
            totals[divmod(row["cell"], width + 1)] += int(row["by"])
        before, centroids = centroids, centroids.copy()
        for i in np.flatnonzero(totals[:, width]):
            centroids[i] = [int(x) // int(totals[i, width]) for x in totals[i, :width]]
        drift = drift + _moves(before, centroids)
    return Clusters(centroids, blocks.mapInArrow(last_round, f"`{key}` {kind.simpleString()}, cluster int, distance long"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance, and the distances summed by cluster and over all."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    found = cluster_vectors(vectors, start=F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
    members = WorkTables(spark).write(found.members, "cluster-members")
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    numbers = range(len(found.centroids))
    by_cluster = F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in numbers]).cast("array<long>")
    digests = F.array(*[F.lit(found.digest(i)) for i in numbers]).cast("array<string>")
    return members.select(
        "vec_id", "cluster", "distance", F.get(by_cluster, "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(digests, "cluster").alias("centroid_sha256"),
    )
