"""Whole reports over stored tables, all columns and digests, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
import tiktoken

import corpus_pipeline
from revlens.llm import byte_bpe, decontaminate, html_text
from tests.helpers import rows_of
from tests.llm.test_texts_and_archives import PAGES

WORD = r"[^\x20\x09-\x0D]+"
QUESTION = "A farmer has 12 hens and 7 of them lay two eggs each morning. How many eggs does the farmer sell in a week?"


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def span_list(spans: list) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def groups(sets: dict, threshold: int) -> dict:
    """Smallest number reachable from each set over links of ``threshold`` percent."""
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_page_text_report(spark, tmp_path):
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate([*PAGES, None])]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = html_text.page_texts(spark, str(tmp_path))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert rows_of(found.collect()) == rows_of((i, url, PAGES.get(html, ""), len(PAGES.get(html, ""))) for i, url, html in rows)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict]:
    """Clean prose, a near copy, a benchmark question and made-up personal data, with a folder of their tables."""
    rnd = random.Random(9)
    words = "the river town of stone and a market by old bridge where people sell bread wool lamps to each other on days when it rains".split()
    prose = [" ".join(rnd.choice(words) for _ in range(90)) for _ in range(12)]
    near = prose[3].split()
    near[40] = "changed"
    texts = dict(enumerate([*prose, " ".join(near), prose[5], f"{prose[0][:200]} {QUESTION} {prose[1][:200]}", "too short", None, "#$% " * 40]))
    texts[2] += " write to ann@example.org"
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "web", i) for i, t in texts.items()], "doc_id long, text string, source string, body long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None), (3, "What is the name of the longest river that never meets a sea?")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


def test_benchmark_report(spark, corpus):
    found = decontaminate.benchmark_leaks(spark, corpus[0])
    assert found.columns == ["doc_id", "item_id", "n_found", "n_windows", "verbatim"]
    assert [(r["doc_id"], r["item_id"], r["n_found"] == r["n_windows"], r["verbatim"]) for r in found.collect()] == [(14, 1, True, True)]


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, corpus):
    folder, texts = corpus
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "source", "body", "token_ids"]
    rows = {r["doc_id"]: r for r in found.withColumn("back", byte_bpe.decoder(spark, byte_bpe.default_ranks())("token_ids")).collect()}
    assert sorted(rows) == list(range(12))  # of the rest, two are copies, one holds the question and three are no prose
    for i, row in rows.items():
        assert row["text"] == texts[i].replace("ann@example.org", "[email]") == bytes(row["back"]).decode()
        assert (row["source"], row["body"]) == ("web", i)
