"""Vector codes, vector clusters and balanced shards against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import balanced_shards, bounded_clusters, vector_arrays, vector_codes
from tests.helpers import rows_of

ODD_VECTORS = [None, [], [None] * 64, [0.5] * 63, [0.5] * 63 + [math.nan], [0.5] * 63 + [-math.inf], [0.5] * 63 + [None]]
NAMES = "code long, error string, cluster string, distance string, row string, keys string, shard string, slot string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors in three lumps, half of them equal, with odd ones between, from a fixed seed."""
    rnd = np.random.default_rng(11)
    whole = (rnd.normal(0, 0.2, (300, 64)) + rnd.integers(-1, 2, (300, 1))).round(3).tolist()
    whole[100:250] = [whole[100]] * 150
    rows = [(1000 - i, v, i % 3 or None) for i, v in enumerate(whole)] + [(i, v, 1) for i, v in enumerate(ODD_VECTORS)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)


def integers(vectors, scale):
    rows = {r["vec_id"]: r["embedding"] for r in vectors.collect() if r["embedding"] and len(r["embedding"]) == 64}
    return {i: [math.floor(scale * x) for x in v] for i, v in rows.items() if all(x is not None and math.isfinite(x) for x in v)}


def nearest(point, entries):
    """Smallest squared distance and the first entry that has it."""
    return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(entries))


def moved(points, entries):
    groups = collections.defaultdict(list)
    for p in points:
        groups[nearest(p, entries)[1]].append(p)
    return [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else e for i, e in enumerate(entries)]


def saved(spark, vectors, folder):
    vectors.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_products_of_large_integers_are_exact():
    rnd = np.random.default_rng(3)
    a, b = (rnd.integers(-vector_arrays.LIMIT, vector_arrays.LIMIT, (n, 64)) for n in (20, 7))
    assert vector_arrays.dot_products(a, b).tolist() == [[sum(x * y for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]


def test_codes_equal_plain_python(spark, vectors, tmp_path):
    whole = integers(vectors, 256)
    books, codes, errors = [], collections.defaultdict(str), collections.Counter()
    for part in range(16):
        points = {i: v[4 * part : 4 * part + 4] for i, v in sorted(whole.items())}
        book = list(points.values())[:64]
        for _ in range(2):
            book = moved(points.values(), book)
        for i, p in points.items():
            error, code = nearest(p, book)
            codes[i] += f"{code:02x}"
            errors[i] += error
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    label = {r["vec_id"]: r["label"] for r in vectors.collect()}
    by_label = collections.Counter()
    for i, e in errors.items():
        by_label[label[i]] += e
    found = vector_codes.coded_vectors(spark, saved(spark, vectors, tmp_path))
    assert found.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string")]
    assert rows_of(found.collect()) == rows_of((i, codes[i], errors[i], by_label[label[i]], digest) for i in whole)


def test_decoded_vectors_are_as_far_off_as_the_error_says(spark, vectors):
    named = vectors.selectExpr("*", *[f"CAST(7 AS {t.split()[1]}) AS {t.split()[0]}" for t in NAMES.split(", ")])
    books = vector_codes.train_codebooks(named, parts=8, entries=5, scale=1000)
    coded = vector_codes.encode_vectors(named.union(named), books)
    assert set(coded.columns) == set(named.columns) and coded.count() == 600
    for row in coded.withColumn("back", vector_codes.decode("code", books)).collect():
        assert sum((math.floor(1000 * x) - round(1000 * y)) ** 2 for x, y in zip(row["embedding"], row["back"])) == row["error"]


def test_clusters_equal_plain_python(spark, vectors, tmp_path):
    whole = integers(vectors, 64)
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [whole[i] for i in first]
    for _ in range(3):
        centroids = moved(whole.values(), centroids)
    placed = {i: nearest(v, centroids) for i, v in whole.items()}
    sums = collections.Counter()
    for distance, cluster in placed.values():
        sums[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, c, d, sums[c], sum(sums.values()), digest[c]) for i, (d, c) in placed.items()]
    assert rows_of(bounded_clusters.clustered_vectors(spark, saved(spark, vectors, tmp_path)).collect()) == rows_of(want)


def test_only_vectors_with_an_expired_gap_are_compared_again():
    rnd = np.random.default_rng(5)
    points = np.concatenate([rnd.integers(-9, 9, (500, 4)), rnd.integers(9991, 10009, (500, 4))])
    centroids, drift = np.array([[0] * 4, [10000] * 4]), np.zeros(2)
    block = bounded_clusters.Block(points, 2)
    assert block.assign(centroids, drift)[:, 4].tolist() == [500, 500]
    block = bounded_clusters.Block.unpack(block.pack(np.zeros((2, 5), np.int64)))
    assert len(block.expired(drift + 15000)) == 0 and len(block.expired(drift + 21000)) == 1000


def test_no_vectors_give_no_rows(spark, vectors, tmp_path):
    root = saved(spark, vectors.where("vec_id < 10"), tmp_path)
    for job in (vector_codes.coded_vectors, bounded_clusters.clustered_vectors):
        assert job(spark, root).collect() == []


def shards_of(rows):
    sizes = collections.defaultdict(list)
    for r in rows:
        sizes[r["shard"]].append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in sizes.values())
    return [len(sizes[s]) for s in range(max(sizes, default=-1) + 1)]


def test_shards_are_even_and_equal_texts_stay_together(spark, odd_texts, tmp_path):
    texts = odd_texts + [f"text {i // 3}" for i in range(120)] + ["a very common text"] * 90
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    rows = balanced_shards.sharded_documents(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = shards_of(rows)
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    places = collections.defaultdict(set)
    for r in rows:
        places[texts[r["doc_id"]] or ""].add(r["shard"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    # 90 copies need seven shards of at most 15; of the 40 small groups, few may be cut at a quota.
    assert len(places["a very common text"]) <= 8
    assert sum(len(places[f"text {i}"]) > 1 for i in range(40)) <= 6


def test_documents_with_several_links_gather(spark):
    """Eight communities of twenty documents with links among them; columns have names the operator uses."""
    rnd = np.random.default_rng(2)
    links = [[f"{i // 20}:{k}" for k in rnd.integers(0, 8, 3)] + [None] for i in range(160)]
    rows = [(i, own, "x") for i, own in enumerate(links)] + [(None, None, "x")] * 40
    documents = spark.createDataFrame(rows, "row long, links array<string>, shard string")
    found = balanced_shards.balance(documents, F.col("links"), shards=4, rounds=5)
    assert found.columns == ["row", "links", "shard", "slot"]
    found = found.collect()
    assert len(found) == 200 and shards_of(found) == [50] * 4
    where = {r["row"]: r["shard"] for r in found if r["row"] is not None}
    linked = [(a, b) for a in range(160) for b in range(a) if set(links[a]) & set(links[b]) - {None}]
    assert sum(where[a] != where[b] for a, b in linked) < 0.35 * len(linked)  # 0.75 when dealt at random
    assert balanced_shards.balance(documents.limit(0), F.col("links")).collect() == []
