"""Shards of equal size that keep linked documents together.

Documents that share a link value (the digest of their text, a host, a cluster) are linked. Every
document starts in a shard that its row number decides. In each round it wants to be where most of the
documents linked with it are. Every shard has a quota. Where more documents want to be in a shard than
fit, those with the most linked documents there go first, and the others fill the room left elsewhere,
linked ones side by side. Rounds end when no more linked documents come together.

A round joins each link with the number of its documents in every shard, one row per link, so a link
that many documents share costs no more than its rows. Documents without links fill up the shards at
the end, so sizes are as even as they can be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ordering import number_rows
from revlens.session import WorkTables
from revlens.sources.tables import read_table


def _at(values: list[int], index: Column) -> Column:
    """Value number ``index`` of a short list."""
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def _fill(room: list[int], place: Column) -> tuple[Column, Column]:
    """Shard of the document at ``place`` (from 0) when shards are filled one after another, and its place there.

    Shards with the most room come first, so that documents side by side stay together.
    """
    order = sorted(range(len(room)), key=lambda s: (-room[s], s))
    begins = [sum(room[s] for s in order[:i]) for i in range(len(order))]
    turn = sum([(place >= F.lit(begin)).cast("int") for begin in begins[1:]], F.lit(0))
    return _at(order, turn).cast("int"), place - _at(begins, turn)


def _votes(members: DataFrame, counts: DataFrame, quota: list[int]) -> DataFrame:
    """For every linked row the shard it wants to be in, and how many documents linked with it are there."""
    sums = F.array(*[F.sum(F.get("votes", F.lit(s))) for s in range(len(quota))])
    tallied = members.join(counts, "link").groupBy("row").agg(F.min("link").alias("link"), F.min("shard").alias("shard"), sums.alias("votes"), F.count(F.lit(1)).alias("links"))
    # A document counts itself once, not once a link. A shard full of linked documents has no room for
    # another. Ties go the same way for all documents of a link.
    open_votes = F.transform(
        "votes",
        lambda n, s: F.struct(
            F.when(s == F.col("shard"), n - F.col("links") + 1).when(n < _at(quota, s), n).otherwise(0).alias("n"),
            F.xxhash64("link", s).alias("tie"),
            s.alias("shard"),
        ),
    )
    return tallied.select("row", "link", F.array_max(open_votes).alias("best")).select("row", "link", F.col("best.shard").alias("shard"), F.col("best.n").alias("votes"))


def _within_quota(wishes: DataFrame, quota: list[int]) -> DataFrame:
    """Rows with the shard they get: the one they want as long as its quota lasts, or else one with room."""
    wanted = [0] * len(quota)
    for row in wishes.groupBy("shard").count().collect():
        wanted[row["shard"]] = row["count"]
    crowded = [s for s, n in enumerate(wanted) if n > quota[s]]
    if not crowded:
        return wishes.select("row", "shard")
    ranked = number_rows(wishes.where(F.col("shard").isin(crowded)), [F.col("shard"), F.col("votes").desc(), F.col("link"), F.col("row")], "no")
    begins, excess, before, over = [0] * len(quota), [0] * len(quota), 0, 0
    for s in crowded:
        begins[s], excess[s] = before, over
        before, over = before + wanted[s], over + wanted[s] - quota[s]
    place = F.col("no") - 1 - _at(begins, F.col("shard"))
    late = place - _at(quota, F.col("shard"))
    elsewhere, _ = _fill([max(q - n, 0) for q, n in zip(quota, wanted)], _at(excess, F.col("shard")) + late)
    placed = ranked.select("row", F.when(late < 0, F.col("shard")).otherwise(elsewhere).alias("shard"))
    return placed.union(wishes.where(~F.col("shard").isin(crowded)).select("row", "shard"))


def balance(documents: DataFrame, links: Column, shards: int = 16, rounds: int = 12) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, from 0 without gaps) to every row.

    ``links`` is an array of values of each row; rows that share one are linked. A null array and null
    values link nothing. Shards hold equally many rows, or one more. Repeated rows are rows of their
    own. Columns named ``shard`` or ``slot`` are replaced, others stay. All columns are written to the
    work folder, so keep large ones out and join them later.
    """
    tables = WorkTables(documents.sparkSession)
    kept = F.struct(*[F.col(c) for c in documents.columns if c not in ("shard", "slot")])
    rows = tables.write(documents.select(kept.alias("document"), links.alias("links"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    every = rows.select("row", F.explode(F.array_distinct("links")).alias("link")).where("link IS NOT NULL")
    # Written before the join, so that Spark can split the rows of a very common link.
    shared = tables.write(every.groupBy("link").count().where("count > 1").select("link"), "shard-shared")
    members = tables.write(every.join(shared, "link"), "shard-links")
    start = members.select("row", F.lit(None).alias("link"), F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("votes"))
    placed = tables.write(_within_quota(start.distinct(), quota), "shard-round")
    best, most = None, -1
    for _ in range(rounds):
        sided = members.join(placed, "row")
        by_shard = F.array(*[F.count_if(F.col("shard") == s) for s in range(shards)])
        counts = tables.write(sided.groupBy("link").agg(by_shard.alias("votes")), "shard-votes")
        together = F.aggregate("votes", F.lit(0.0), lambda total, n: total + n.cast("double") * (n - 1))
        pairs = counts.agg(F.sum(together)).first()[0] or 0
        if pairs <= most:
            tables.delete(counts)
            break
        if best is not None:
            tables.delete(best)
        best, most = placed, pairs
        placed = tables.write(_within_quota(_votes(sided, counts, quota), quota), "shard-round")
        tables.delete(counts)
    tables.delete(placed, members, shared)
    return _seated(rows, best, quota)


def _seated(rows: DataFrame, linked: DataFrame, quota: list[int]) -> DataFrame:
    """All documents with shard and slot; those without links take the room that is left."""
    taken = [0] * len(quota)
    for row in linked.groupBy("shard").count().collect():
        taken[row["shard"]] = row["count"]
    begins = [sum(taken[:s]) for s in range(len(quota))]
    seated = number_rows(rows.select("row", "document").join(linked, "row", "left"), [F.col("shard").asc_nulls_last(), F.col("row")], "no")
    shard, slot = _fill([q - n for q, n in zip(quota, taken)], F.col("no") - 1 - sum(taken))
    alone = F.col("shard").isNull()
    return seated.select(
        "document.*",
        F.when(alone, shard).otherwise(F.col("shard")).alias("shard"),
        F.when(alone, slot + _at(taken, shard)).otherwise(F.col("no") - 1 - _at(begins, F.col("shard"))).alias("slot"),
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of sixteen with equally many rows; documents with equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, root, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")
    )
    return balance(documents, F.array("digest")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
