"""Fixity audit of web archives: compare two replicas record by record without reading both in full.

Every record of a WARC file has a digest. Digests of the records in one offset range are hashed in
order into a node, nodes of neighbouring ranges into the next level, up to one root per file. Two
replicas with equal roots are equal. Where roots differ, only the children of differing nodes are
compared, level by level, down to the damaged records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = 1 << 16  # bytes of a file under one lowest node
FANOUT = 16
NODE = ["file", "place"]


def warc_record(url: Column, date: Column, record_id: Column, body: Column) -> Column:
    """A WARC/1.1 resource record as bytes; null fields are written empty."""
    payload = F.coalesce(body, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Date: "), F.coalesce(date.cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.encode(F.concat(head, payload, F.lit("\r\n\r\n")), "UTF-8")


@dataclass(frozen=True)
class HashTree:
    """Digests of one replica: its records, and the node levels from the lowest to the roots."""

    records: DataFrame  # file, place (offset), digest, length
    levels: list[DataFrame]  # file, place (number of the range), digest


def hash_tree(records: DataFrame, height: int) -> HashTree:
    """Hash records (``file``, ``offset``, ``record`` bytes) into a tree of ``height`` levels.

    Records without a file or offset cannot be placed and are left out; a null record counts as
    empty. Records at the same offset are ordered by digest.
    """
    body = F.coalesce("record", F.lit(b""))
    leaves = records.where(F.col("file").isNotNull() & F.col("offset").isNotNull()).select(
        "file", F.col("offset").cast("long").alias("place"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("length")
    ).checkpoint()
    levels, below, width = [], leaves, RANGE
    for _ in range(height):
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))
        listed = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"].cast("string"), c["digest"])), "\n")
        below = (
            below.groupBy("file", F.floor(F.col("place") / width).alias("range")).agg(F.sha2(listed, 256).alias("digest"))
            .select("file", F.col("range").alias("place"), "digest").checkpoint()
        )
        levels.append(below)
        width = FANOUT
    return HashTree(leaves, levels)


def tree_height(*replicas: DataFrame) -> int:
    """Levels needed for one root per file in every replica."""
    last = max((r.agg(F.max("offset")).first()[0] or 0) for r in replicas)
    height, reach = 1, RANGE
    while reach <= last:
        height, reach = height + 1, reach * FANOUT
    return height


def _differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Nodes that are missing on one side or have another digest."""
    right = b.select(*NODE, F.col("digest").alias("other"))
    return a.join(right, NODE, "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select(*NODE).distinct()


def audit(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Records of ``found`` that differ from ``expected``.

    Both have ``file``, ``offset`` and ``record``. The result has ``file``, ``offset``, ``status``
    (``changed``, ``missing`` or ``extra``), ``length`` (as expected, or as found for an extra one),
    and both digests. Equal replicas give no rows.
    """
    height = tree_height(expected, found)
    a, b = hash_tree(expected, height), hash_tree(found, height)
    suspects = _differences(a.levels[-1], b.levels[-1])
    for level in range(height - 2, -1, -1):
        suspects = _differences(*[_under(t.levels[level], suspects, FANOUT) for t in (a, b)]).checkpoint()
    left, right = (_under(t.records, suspects, RANGE) for t in (a, b))
    right = right.select(*NODE, F.col("digest").alias("found_sha256"), F.col("length").alias("found_length"))
    status = F.when(F.col("found_sha256").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return left.join(right, NODE, "full").where(~F.col("digest").eqNullSafe(F.col("found_sha256"))).select(
        "file", F.col("place").alias("offset"), status.alias("status"), F.coalesce("length", "found_length").cast("long").alias("length"),
        F.col("digest").alias("expected_sha256"), "found_sha256",
    )


def _under(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """The nodes below one of ``parents``."""
    above = parents.select("file", F.col("place").alias("_parent"))
    return nodes.withColumn("_parent", F.floor(F.col("place") / width)).join(above, ["file", "_parent"], "left_semi").drop("_parent")
