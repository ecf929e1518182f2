"""Operators on small hand-made rows, checked against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators.counts import phrase_counts, top_k, top_k_per_group
from revlens.operators.graph import connected_components, pagerank
from revlens.operators.ordering import number_rows
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.replicate import replicate_to, replication_factor
from revlens.operators.similarity import similar_groups
from revlens.operators.sketches import heavy_hitters
from revlens.operators.stopwords import stop_set
from revlens.plans.reports import drilldown, resolve_candidates
from revlens.sources.reports import ReportNotFoundError, read_report
from revlens.plans.reports import GLOBAL_REPORT_SCHEMA
from tests.helpers import fresh_path, rows_of


# Review texts, scores and app names in this file are made up for the tests.


def reviews(spark, rows):
    return spark.createDataFrame(rows, "review_text string, rating int")


def test_counts_with_null_rating_and_repeats(spark):
    df = reviews(spark, [("good good good", 5), ("good good good", None), ("x y good", 1), (None, 5), ("", 3)])
    stop = stop_set(spark.createDataFrame([("the", "english", "all")], "word string, list_name string, used_by string"))
    got = rows_of(phrase_counts(phrase_occurrences(df, stop), ["rating"]).collect())
    assert got == rows_of([(5, "good good", 2), (None, "good good", 2), (1, "y good", 1)])


def test_replication_multiplies_counts(spark):
    df = reviews(spark, [("great sound quality", 5), ("bad sound", 1), ("great sound", 5)])
    stop = stop_set(spark.createDataFrame([], "word string, list_name string, used_by string"))
    base = {(r[0], r[1]): r[2] for r in phrase_counts(phrase_occurrences(df, stop), ["rating"]).collect()}
    tripled = replicate_to(df, 6, copy=None)
    assert tripled.count() == 9
    grown = {(r[0], r[1]): r[2] for r in phrase_counts(phrase_occurrences(tripled, stop), ["rating"]).collect()}
    assert grown == {k: 3 * v for k, v in base.items()}


def test_replication_factor_rule(spark):
    assert [replication_factor(3, t) for t in (10, 9, 2, 3)] == [4, 4, 1, 2]
    assert replication_factor(0, 10) == 0
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    assert [replicate_to(df, t).count() for t in (10, 9, 2)] == [12, 12, 3]
    assert replicate_to(df.where("v > 5"), 10).count() == 0


def test_top_k_breaks_ties_by_rating_then_phrase(spark):
    counts = spark.createDataFrame(
        [(5, "b b", 3), (None, "z z", 3), (1, "a a", 3), (1, "c c", 9)], "rating int, bigram string, count bigint"
    )
    got = [tuple(r) for r in top_k(counts, 3).collect()]
    assert got == [(1, "c c", 9), (None, "z z", 3), (1, "a a", 3)]


def test_top_k_per_group_keeps_first_ten_alphabetically_among_ties(spark):
    rows = [("app", 5, f"w{i:02d} x", 4) for i in range(11)]
    counts = spark.createDataFrame(rows, "app_name string, rating int, bigram string, count bigint")
    got = top_k_per_group(counts, ["app_name", "rating"], 10).orderBy("rank").collect()
    assert [r["bigram"] for r in got] == [f"w{i:02d} x" for i in range(10)]
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc(), F.col("i").asc()]
    got = [(r["row_no"], r["i"]) for r in number_rows(df, order).collect()]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    assert sorted(got) == [(n + 1, r[2]) for n, r in enumerate(want)]


def test_pagerank_matches_power_iteration(spark):
    edges = [("g1", "a", "b", 2.0), ("g1", "b", "c", 1.0), ("g1", "c", "a", 1.0), ("g1", "b", "a", 1.0), ("g1", "a", "d", 1.0),
             ("g2", "x", "y", 1.0), ("g2", "y", "x", 3.0)]
    df = spark.createDataFrame(edges, "g string, src string, dst string, weight double")
    got = {(r["g"], r["vertex"]): r["score"] for r in pagerank(df, "g", 0.85, 40).collect()}
    for g in ("g1", "g2"):
        es = [e for e in edges if e[0] == g]
        vs = sorted({e[1] for e in es} | {e[2] for e in es})
        idx = {v: i for i, v in enumerate(vs)}
        n = len(vs)
        m = np.zeros((n, n))
        for _, s, d, w in es:
            m[idx[d], idx[s]] += w
        out = m.sum(axis=0)
        r = np.full(n, 1.0 / n)
        for _ in range(40):
            sink = r[out == 0].sum()
            flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
            r = (1 - 0.85) / n + 0.85 * (flow + sink / n)
        for v in vs:
            assert got[(g, v)] == pytest.approx(r[idx[v]], abs=1e-9)


def test_connected_components_chains(spark):
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "id string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("e", "f")], "a string, b string")
    got = dict(connected_components(vertices, edges).collect())
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "e", "f": "e", "g": "g"}


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    def digits(df):
        return len(df._jdf.queryExecution().optimizedPlan().stats().simpleString())

    chain = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(100)], "a string, b string")
    labels = connected_components(chain.select(F.col("a").alias("id")), chain)
    assert digits(labels) < 30
    edges = chain.select(F.lit("g").alias("g"), F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1.0).alias("weight"))
    few, many = (digits(pagerank(edges, "g", rounds=n)) for n in (1, 8))
    assert many <= few + 2


@pytest.mark.parametrize("words,sizes", [(30, (3, 9)), (130, (50, 100))], ids=["short", "long"])
def test_similar_groups_match_all_pairs(spark, words, sizes):
    rng = random.Random(11)
    vocab = [f"t{i}" for i in range(words)]
    base = [set(rng.sample(vocab, rng.randint(*sizes))) for _ in range(25)]
    for i in range(0, 20, 2):  # chains of sets that grow by about a tenth, across the limit for long ones
        base[i + 1] = base[i] | set(rng.sample(vocab, max(1, len(base[i]) // 8)))
    items = []
    for i, s in enumerate(base):
        items.append((f"id{i:03d}", sorted(s)))
        if i % 3 == 0:
            near = set(s)
            near.add(rng.choice(vocab))
            items.append((f"id{i:03d}n", sorted(near)))
        if i % 5 == 0:
            items.append((f"id{i:03d}c", sorted(s)))
    items.append(("tiny", ["t1", "t2"]))
    df = spark.createDataFrame(items, "id string, tokens array<string>")
    got = {tuple(r) for r in similar_groups(df, 0.8, 3).collect()}
    sets = {i: set(t) for i, t in items if len(t) >= 3}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in sets:
        groups.setdefault(find(i), []).append(i)
    want = {(i, min(m), len(m)) for m in groups.values() if len(m) >= 2 for i in m}
    assert got == want and want


def test_heavy_hitter_bounds(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    weights = [1.0 / (i + 1) for i in range(400)]
    rows = [(rng.choice([1, 5, None]), rng.choices(words, weights)[0]) for _ in range(20000)]
    occ = spark.createDataFrame(rows, "rating int, bigram string").repartition(4)
    got = heavy_hitters(occ, "bigram", k=50, error=1 / 101).collect()
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    n = len(rows)
    c50 = sorted(exact.values(), reverse=True)[49]
    for r in got:
        true = exact.get((r["rating"], r["bigram"]), 0)
        assert true <= r["est_count"] <= true + n / 101
    keys = {(r["rating"], r["bigram"]) for r in got}
    assert all(k in keys for k, c in exact.items() if c > c50 + n / 101)


def test_resolve_candidates_first_match_in_report_order(spark):
    apps = spark.createDataFrame([("Chat%20Lite",), ("Chat",), ("Zed",)], "app_name string")
    got = [tuple(r) for r in resolve_candidates(apps, ["none", "chat", "lite", "ZED"], limit=2).collect()]
    assert got == [(1, "chat", "Chat", "Chat"), (2, "lite", "Chat Lite", "Chat%20Lite")]


def test_drilldown_gives_no_data_row(spark):
    report = spark.createDataFrame(
        [("A", 1, 1, "bad app", 9), ("A", 5, 1, "good app", 7)], "app_name string, rating int, rank int, bigram string, count bigint"
    )
    resolved = spark.createDataFrame(
        [(1, "a", "A", "A"), (2, "b", "B", "B")], "position int, candidate string, app_name string, app_tag string"
    )
    got = rows_of(drilldown(report, resolved, rating=1, k=5).collect())
    assert got == rows_of([("a", "A", 1, "bad app", 9), ("b", "B", None, None, None)])


def test_read_report_missing_and_lenient_ratings(spark):
    with pytest.raises(ReportNotFoundError):
        read_report(spark, fresh_path(spark, "missing"), GLOBAL_REPORT_SCHEMA)
    path = fresh_path(spark, "report")
    spark.createDataFrame([("5.0", "good game", "7"), ("", "x y", "2")], "rating string, bigram string, count string").coalesce(1).write.option(
        "header", True
    ).csv(path)
    assert rows_of(read_report(spark, path, GLOBAL_REPORT_SCHEMA).collect()) == rows_of([(5, "good game", 7), (None, "x y", 2)])
