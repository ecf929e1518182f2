"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty, blank, repeated, very long and near-copied texts, from a fixed seed."""
    rnd = random.Random(7)
    words = ["the", "of", "and", "red", "blue", "Stone", "river", "x", "höhe", "日本", "12", "tree,", "sun."]

    def text(n: int) -> str:
        return " ".join(rnd.choice(words) + str(rnd.randrange(40)) * (rnd.random() < 0.4) for _ in range(n))

    base = text(120)
    edited = base.split(" ")
    edited[60] = "changed"
    out = [None, "", "   \n\t ", "one", "two words", base, base, " ".join(edited), base + " " + text(5), text(30) + " " + base]
    return out + [text(n) for n in (3, 9, 10, 40, 200, 5000)] + ["a" * 1200, "ab" * 700, "line\nline\nline\n\nother line\n" * 4]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with repeated rows and columns whose names an operator might use itself."""
    rows = [(i, t, "s", i * 2) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, spans long").repartition(3)
