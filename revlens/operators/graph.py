"""Graph algorithms as iterated DataFrame joins and aggregations.

* Weighted PageRank over many independent graphs at once (one per value of ``graph``).
* Connected components by minimum-label propagation.

Each iteration is one join and one aggregation; the state is written to the work folder after every
round and read back, so the plan and lineage stay short however many rounds run. A checkpoint would not
do: it keeps Spark's size estimate, and as each round joins the state with itself, the digits of that
number multiply with every round until they fill the driver's memory. A stored table has its real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import WorkTables


def pagerank(edges: DataFrame, graph: str, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Weighted PageRank per graph.

    ``edges`` has ``graph``, ``src``, ``dst`` and ``weight``. Every vertex ends with ``score``;
    scores of one graph sum to 1. A vertex without out-edges spreads its score evenly.
    """
    tables = WorkTables(edges.sparkSession)
    out_weight = edges.groupBy(graph, "src").agg(F.sum("weight").alias("_out"))
    links = tables.write(
        edges.join(out_weight, [graph, "src"]).select(graph, "src", "dst", (F.col("weight") / F.col("_out")).alias("p")), "graph-links"
    )
    vertices = links.select(graph, F.col("src").alias("v")).union(links.select(graph, F.col("dst").alias("v"))).distinct()
    sizes = vertices.groupBy(graph).agg(F.count(F.lit(1)).alias("_n"))
    sinks = tables.write(vertices.join(links.select(graph, F.col("src").alias("v")), [graph, "v"], "left_anti"), "graph-sinks")
    ranks = tables.write(vertices.join(sizes, graph).select(graph, "v", (1.0 / F.col("_n")).alias("score"), "_n"), "graph-ranks")
    has_sinks = not sinks.isEmpty()
    for _ in range(rounds):
        flow = ranks.join(links.withColumnRenamed("src", "v"), [graph, "v"]).select(
            graph, F.col("dst").alias("v"), (F.col("score") * F.col("p")).alias("c")
        )
        inflow = flow.groupBy(graph, "v").agg(F.sum("c").alias("_in"))
        spread_mass = F.lit(0.0)
        nxt = ranks.select(graph, "v", "_n").join(inflow, [graph, "v"], "left")
        if has_sinks:
            dangling = ranks.join(sinks, [graph, "v"], "left_semi").groupBy(graph).agg(F.sum("score").alias("_sink"))
            nxt = nxt.join(dangling, graph, "left")
            spread_mass = F.coalesce("_sink", F.lit(0.0)) / F.col("_n")
        score = (1.0 - damping) / F.col("_n") + damping * (F.coalesce("_in", F.lit(0.0)) + spread_mass)
        before, ranks = ranks, tables.write(nxt.select(graph, "v", "_n", score.alias("score")), "graph-ranks")
        tables.delete(before)
    tables.delete(links, sinks)
    return ranks.select(graph, F.col("v").alias("vertex"), "score")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has ``id``; ``edges`` has ``a`` and ``b`` (undirected). Each round a vertex
    takes the smallest label among itself and its neighbours (hooking), then the label of its
    label (pointer jumping), which halves the length of label chains; rounds stop when nothing
    changes. Labels are always ids of the same component and never grow. Only vertices with an
    edge take part in the rounds; every other vertex is its own component.
    """
    tables = WorkTables(vertices.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = tables.write(both, "graph-edges")
    linked = both.select(F.col("a").alias("id")).distinct()
    labels = tables.write(linked.select("id", F.col("id").alias("label")), "graph-labels")
    changed = True
    while changed:
        known = labels.select("id", "label")
        offers = known.join(both.withColumnRenamed("a", "id"), "id").select(F.col("b").alias("id"), F.col("label").alias("offer"))
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        hooked = known.join(best, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        parents = hooked.select(F.col("id").alias("label"), F.col("label").alias("_grand"))
        jumped = hooked.join(parents, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label"), "_old"
        )
        before, labels = labels, tables.write(jumped, "graph-labels")
        tables.delete(before)
        changed = not labels.where(F.col("label") != F.col("_old")).isEmpty()
    alone = vertices.select("id").join(linked, "id", "left_anti").select("id", F.col("id").alias("label"))
    return labels.select("id", "label").unionByName(alone)
