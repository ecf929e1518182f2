"""Groups of near-identical token sets: an exact Jaccard similarity join, then components.

Two sets are linked when |A and B| / |A or B| >= t. Candidates come from prefix filtering,
which is exact: order every token by how many sets hold it (rarest first); two sets with
Jaccard >= t must share one among the first ``|S| - ceil(t * |S|) + 1`` tokens of each, and two among
one token more. Short sets meet on such pairs of tokens, which are far rarer than single ones. A long
set would have too many pairs, and its rarest tokens are rare enough: long sets meet on single ones.

Where many sets meet, one is the hub and all others are compared with it first. Sets that this
connects need no further comparison, so large groups of near copies take linear time; only sets of
different groups are then compared with each other. A size filter (t * |A| <= |B| <= |A| / t) prunes
further, and every candidate is verified with the exact Jaccard value. Sets that are exactly equal
are merged first (one aggregation, no pairs), so repeated templates never produce pairs at all.
Linked sets form groups through connected components, so chains of near copies end up in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components
from revlens.session import WorkTables


LONG = 60  # tokens; two sets that are both longer meet on single tokens


def prefix_length(size: Column, threshold: float, shared: int) -> Column:
    """Tokens of a set of ``size`` that must include ``shared`` common ones when Jaccard >= threshold."""
    return (size - F.ceil(size * F.lit(threshold) - 1e-9) + shared).cast("int")


def meeting_keys(ordered: Column, size: Column, threshold: float) -> Column:
    """Hashes of which any two similar sets have one in common; ``ordered`` has the rarest tokens first."""
    head = F.slice(ordered, 1, prefix_length(size, threshold, 2))
    pairs = F.flatten(F.transform(head, lambda x, i: F.transform(F.slice(head, i + 2, F.size(head)), lambda y: F.xxhash64(x, y))))
    single = F.transform(F.slice(ordered, 1, prefix_length(size, threshold, 1)), lambda x: F.xxhash64(x))
    none = F.array().cast("array<bigint>")
    # The longer of two similar sets has at most 1 / threshold times the tokens of the shorter one.
    return F.concat(F.when(size * threshold <= LONG + 1e-9, pairs).otherwise(none), F.when(size > LONG, single).otherwise(none))


def similar_groups(items: DataFrame, threshold: float = 0.8, min_tokens: int = 3) -> DataFrame:
    """Groups of items whose token sets chain together by Jaccard >= ``threshold``.

    ``items`` has ``id`` (string, unique) and ``tokens`` (array of distinct strings). Items with
    fewer than ``min_tokens`` tokens take no part. Returns ``id``, ``group_id`` (smallest id of
    the group) and ``group_size`` for every item in a group of at least two.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    if threshold * min_tokens <= 1:
        raise ValueError("similar sets must share two tokens: raise threshold or min_tokens")
    sets = items.where(F.size("tokens") >= min_tokens).select("id", F.array_sort("tokens").alias("tokens"))
    tables = WorkTables(items.sparkSession)
    sets = tables.write(sets, "similar-sets")
    reps = sets.groupBy("tokens").agg(F.min("id").alias("rep")).select("rep", "tokens", F.size("tokens").alias("n"))
    reps = tables.write(reps, "similar-reps")
    member = sets.join(reps.select("tokens", "rep"), "tokens").select("id", "rep")

    tokens = reps.select("rep", "n", F.explode("tokens").alias("token"))
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ordered = tokens.join(freq, "token").groupBy("rep", "n").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("all"))
    keyed = ordered.select("rep", "n", F.explode(meeting_keys(F.col("all.token"), F.col("n"), threshold)).alias("key"))
    hubs = keyed.groupBy("key").agg(F.min(F.struct("n", "rep")).alias("hub"), F.count(F.lit(1)).alias("sets"))
    met = tables.write(keyed.join(hubs.where("sets > 1").drop("sets"), "key"), "similar-met")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the candidate ``pairs`` (two structs of size and set) that reach the threshold."""
        sized = pairs.where((F.col("y.n") >= F.col("x.n") * threshold - 1e-9) & (F.col("x.n") >= F.col("y.n") * threshold - 1e-9))
        ends = sized.select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct()
        both = ends.join(reps.select(F.col("rep").alias("a"), F.col("tokens").alias("ta")), "a")
        both = both.join(reps.select(F.col("rep").alias("b"), F.col("tokens").alias("tb")), "b")
        inter = F.size(F.array_intersect("ta", "tb"))
        union = F.size("ta") + F.size("tb") - inter
        return tables.write(both.where(inter >= F.lit(threshold) * union - 1e-9).select("a", "b"), "similar-links")

    vertices = reps.select(F.col("rep").alias("id"))
    others = met.where(F.col("rep") != F.col("hub.rep")).select("key", F.struct("n", "rep").alias("set"), "hub")
    links = linked(others.select(F.col("set").alias("x"), F.col("hub").alias("y")))
    labels = connected_components(vertices, links)
    own = labels.select(F.col("id").alias("_id"), "label")
    hub_own = labels.select(F.col("id").alias("_hub"), F.col("label").alias("hub_label"))
    placed = others.join(own, F.col("set.rep") == F.col("_id")).join(hub_own, F.col("hub.rep") == F.col("_hub"))
    placed = tables.write(placed.select("key", "set", "label", "hub_label"), "similar-placed")
    tables.delete(met, links)
    # Of two sets in different groups, one at least is not in the hub's.
    x, y = placed.where("label != hub_label").alias("l"), placed.alias("r")
    across = x.join(y, (F.col("l.key") == F.col("r.key")) & (F.col("l.label") != F.col("r.label")))
    more = linked(across.select(F.col("l.set").alias("x"), F.col("r.set").alias("y")))
    tables.delete(placed)
    if not more.isEmpty():  # groups found so far are joined, instead of searching all sets again
        known = labels.select("id", "label")
        ends = more.join(known.select(F.col("id").alias("a"), F.col("label").alias("la")), "a")
        ends = ends.join(known.select(F.col("id").alias("b"), F.col("label").alias("lb")), "b").select(F.col("la").alias("a"), F.col("lb").alias("b"))
        joined = connected_components(ends.select(F.col("a").alias("id")).distinct(), ends)
        joined = joined.select(F.col("id").alias("label"), F.col("label").alias("_first"))
        labels = labels.join(joined, "label", "left").select("id", F.coalesce("_first", "label").alias("label"))
    grouped = member.join(labels.withColumnRenamed("id", "rep"), "rep").select("id", F.col("label").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").where(F.col("group_size") >= 2).select("id", "group_id", "group_size")

