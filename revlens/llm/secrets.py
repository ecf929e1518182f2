"""Secrets in text: known shapes first, then strings that look random to a character model.

Two first-order Markov chains over characters are trained from labelled strings: one on random
strings (keys, tokens), one on ordinary identifiers. A candidate string is a secret when
the log-likelihood ratio of the two chains is high enough. The chains are a fixed table over pairs
of ASCII characters, so scoring is an array lookup inside the scan of the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.spans import apart_from, by_start, count_kind, describe, find_spans
from revlens.sources.tables import read_table

ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?+\x20*+[:=]\x20*+[\"']?+([A-Za-z0-9+/_.=-]++)"
)
ACCESS = r"AKIA[A-Z0-9]++"
# Whole runs only: the lookbehind, placed after the first character, rejects starts inside a run.
HEX = r"[0-9a-f](?<![0-9a-f][0-9a-f])[0-9a-f]{23,}+"
CANDIDATE = r"[A-Za-z0-9+/_=-](?<![A-Za-z0-9+/_=-][A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{19,}+"

KINDS = ["assign", "access", "hex", "random"]
ASCII = 128
CHARACTERS = 67  # size of the candidates' alphabet, for smoothing
MIN_RATIO = 5.0  # natural log: e^5 times likelier random than ordinary
ORDINARY_SHARE = 0.005  # of ordinary strings that may be taken for secrets


def known_secrets(text: Column) -> Column:
    """Spans of assigned credentials, access key ids and long hexadecimal strings, by start."""
    return by_start(
        F.concat(
            find_spans(text, ASSIGN, "assign", lambda v: F.length(v) >= 6, group=1),
            find_spans(text, ACCESS, "access", lambda v: F.length(v) >= 20, holds="AKIA"),
            find_spans(text, HEX, "hex", lambda v: F.lit(True)),
        ),
        KINDS,
    )


def labelled_strings(documents: DataFrame, text: str = "text", sample_rows: int = 500) -> DataFrame:
    """Strings to train on, ``value`` and ``random``, from a sample of at most ``sample_rows`` documents.

    Ordinary strings are identifiers as programs have them, put together from neighbouring words of the
    texts: camel case, snake case and the like, some with a number. Random ones are digests written in
    the alphabets of keys and tokens, as many as there are identifiers.
    """
    rows = documents.select(F.coalesce(F.col(text), F.lit("")).alias("t")).take(sample_rows)
    words = F.regexp_extract_all("t", F.lit(r"(?<![^\x20\n])[A-Za-z]{2,12}(?![^\x20\n.,])"), F.lit(0))
    starts = F.when(F.size("w") >= 4, F.sequence(F.lit(1), F.size("w") - 3, F.lit(4)))
    runs = documents.sparkSession.createDataFrame(rows, "t string").select(words.alias("w")).select(F.explode(F.transform(starts, lambda i: F.slice("w", i, 4))).alias("w"))
    capitals = F.array_join(F.transform("w", lambda w: F.initcap(F.lower(w))), "")
    number = (F.crc32(capitals) % 1000).cast("string")
    snake = F.lower(F.array_join("w", "_"))
    ordinary = [
        F.concat(F.lower(F.substr(capitals, F.lit(1), F.lit(1))), F.substr(capitals, F.lit(2))), F.concat(capitals, number),
        F.concat(snake, F.lit("_"), number), F.upper(snake), F.lower(F.array_join("w", "-")),
    ]
    digest = F.sha2(capitals, 256)
    letters = F.translate(F.base64(F.unhex(digest)), "+/=", "")
    random = [F.base64(F.unhex(digest)), F.substr(letters, F.lit(1), F.lit(32)), F.upper(letters), F.lower(letters), F.substr(digest, F.lit(1), F.lit(32))]
    return runs.select(F.inline(F.array(*[F.struct(v.alias("value"), F.lit(r).alias("random")) for r, all_of in ((False, ordinary), (True, random)) for v in all_of])))


@dataclass(frozen=True)
class CharacterModel:
    """Log-likelihood ratios of character pairs, and the summed ratio from which a string is a secret."""

    ratios: list[float]
    threshold: float


def train(samples: DataFrame) -> CharacterModel:
    """Learn the ratios from four fifths of the ``samples``; the rest sets the threshold.

    The threshold lets through ``ORDINARY_SHARE`` of the ordinary strings held out, and is never
    below ``MIN_RATIO``.
    """
    held_out = F.crc32("value") % 5 == 0
    ratios = train_ratios(samples.where(~held_out))
    highest = F.percentile_approx(log_ratio(F.col("value"), ratios), 1 - ORDINARY_SHARE, 10_000)
    found = samples.where(held_out & ~F.col("random")).agg(highest).first()[0]
    return CharacterModel(ratios, max(found or 0.0, MIN_RATIO))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of every pair of ASCII characters.

    ``samples`` has ``value`` and ``random``. The chance of a character is half that after the one
    before it, and half that of its kind (capital, small letter, digit, other) after the kind before
    it, so words of another language than the samples' are not taken for random. The table has a fixed
    128 x 128 cells.
    """
    pairs = samples.select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substr("value", i, F.lit(2)))).alias("pair")
    ).where((F.length("pair") == 2) & ~F.rlike("pair", F.lit(r"[^\x00-\x7F]")))
    letters = [chr(c) for c in range(ASCII)]
    kind = {c: "A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else "-" for c in letters}
    counts: Counter = Counter()
    for row in pairs.groupBy("random", "pair").count().collect():
        label, (x, y), n = row["random"], row["pair"], row["count"]
        for seen in ((label, x, y), (label, x), (label, "kinds", kind[x], kind[y]), (label, "kinds", kind[x])):
            counts[seen] += n
    size = Counter({"A": 26, "a": 26, "0": 10, "-": CHARACTERS - 62})

    def chance(label: bool, x: str, y: str) -> float:
        kinds = (counts[label, "kinds", kind[x], kind[y]] + 1) / (counts[label, "kinds", kind[x]] + len(size)) / size[kind[y]]
        after = counts[label, x]
        return (counts[label, x, y] / after + kinds) / 2 if after else kinds

    return [math.log(chance(True, x, y) / chance(False, x, y)) for x in letters for y in letters]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Summed log-likelihood ratio of an ASCII string under the two character chains."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")

    def at(i: Column) -> Column:
        return F.ascii(F.substr(value, i, F.lit(1)))

    return F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda acc, i: acc + F.get(table, at(i) * ASCII + at(i + 1))
    )


def find_secrets(documents: DataFrame, model: CharacterModel, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (known shapes) and ``spans`` (these and random-looking strings).

    Both are arrays of ``kind, start, end, value`` sorted by start, then kind. A random-looking
    string has at least 20 characters with letters and digits, a ratio at or above the
    model's threshold, and does not touch a known secret. Null and empty texts have no spans. Rows and other columns
    are kept; columns of these two names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumn("base_spans", known_secrets(body))

    def random(v: Column) -> Column:
        return F.rlike(v, F.lit("[0-9]")) & F.rlike(v, F.lit("[A-Za-z]")) & (log_ratio(v, model.ratios) >= model.threshold)

    more = apart_from(find_spans(body, CANDIDATE, "random", random), F.col("base_spans"))
    return found.withColumn("spans", by_start(F.concat("base_spans", more), KINDS))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many known secrets of each kind it holds, and where all secrets are."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    found = find_secrets(documents, train(labelled_strings(documents)))
    counts = [count_kind(F.col("base_spans"), k).alias(f"n_{k}") for k in KINDS[:3]]
    return found.select(
        "doc_id", *counts, F.sha2(describe(F.col("base_spans")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans")
    )
