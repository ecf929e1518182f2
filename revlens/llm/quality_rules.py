"""Quality rules as a short-circuit cascade, ordered by what each rule rejects for its cost.

Every rule is a Spark SQL condition over a document's text. On a small sample the rules are timed
and their verdicts counted; then the rule that rejects most of what is still left per second
comes first, and so on. Applied as one ``CASE WHEN``, a document stops at the first rule that
rejects it. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """Words separated by blanks, tabs and line breaks (the empty array for a null text)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def count_matches(text: Column, pattern: str) -> Column:
    return F.size(F.split(F.coalesce(text, F.lit("")), pattern, -1)) - 1


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(words: Column, width: int = 5) -> Column:
    """Words inside a window of ``width`` words that occurs at least twice in the text.

    Windows are compared by 64-bit hash. Most texts repeat no window and stop at the comparison
    of the distinct count; the others sort their windows and sum the words the repeated ones cover.
    """

    def covered(hashes: Column) -> Column:
        spots = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeated = F.element_at(
            F.transform(
                F.array(F.sort_array(spots)),
                lambda s: F.sort_array(
                    F.transform(
                        F.filter(
                            F.transform(s, lambda x, i: F.struct(x["i"].alias("i"), (
                                F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
                            ).alias("twice"))),
                            lambda x: x["twice"],
                        ),
                        lambda x: x["i"],
                    )
                ),
            ),
            1,
        )
        return F.aggregate(
            repeated,
            F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(width), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    )
    counted = F.transform(
        F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    )
    return F.when(F.size(words) > width, F.element_at(counted, 1)).otherwise(0)


@dataclass(frozen=True)
class Rule:
    """A named condition over a text and its words that is true for documents to reject."""

    name: str
    rejects: Callable[[Column, Column], Column]


RULES = [
    Rule("too_short", lambda text, words: F.size(words) < 10),
    Rule("repeated_phrases", lambda text, words: 100 * repeated_words(words) > 20 * F.size(words)),
    Rule("symbols", lambda text, words: 10 * count_matches(text, SYMBOLS) > 3 * F.size(words)),
    Rule("repeated_lines", lambda text, words: 10 * duplicate_lines(text) > 3 * F.size(F.split(text, "\n", -1))),
    Rule("capitals", lambda text, words: 2 * count_matches(text, "[A-Z]") > F.length(text)),
    Rule("shouting", lambda text, words: 10 * count_matches(text, "!!") > 3 * F.size(words)),
    Rule("few_letters", lambda text, words: 10 * F.size(F.filter(words, lambda w: F.rlike(w, F.lit(r"\p{L}")))) < 6 * F.size(words)),
]


def first_failed(rules: Sequence[Rule], text: Column) -> Column:
    """Name of the first rule that rejects a text, null if none does.

    The words are split once and bound to a name, so no rule splits them again.
    """
    text = F.coalesce(text, F.lit(""))

    def cascade(words: Column) -> Column:
        out = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in rules:
            out = out.when(rule.rejects(text, words), F.lit(rule.name))
        return out

    return F.element_at(F.transform(F.array(words_of(text)), cascade), 1)


def order_rules(documents: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """Rules in the order of rejection per cost, measured on at most ``sample_rows`` rows.

    Rejection is conditional: each next rule is judged on the sample rows that the rules before
    it let through. The sample steers the order only; no verdict depends on it.
    """
    rows = documents.select(F.coalesce(text, F.lit("")).alias("text")).take(sample_rows)
    sample = documents.sparkSession.createDataFrame(rows, "text string")
    sample = sample.withColumn("words", words_of(F.col("text"))).persist()
    try:
        if sample.isEmpty():
            return list(rules)
        flags = [rule.rejects(F.col("text"), F.col("words")).alias(rule.name) for rule in rules]
        left = [r.asDict() for r in sample.select(*flags).groupBy(*[r.name for r in rules]).count().collect()]
        cost = {}
        for rule, flag in zip(rules, flags):
            began = time.perf_counter()
            sample.agg(F.count_if(flag)).collect()
            cost[rule.name] = time.perf_counter() - began
    finally:
        sample.unpersist()
    ordered, rest = [], list(rules)
    while rest:
        best = max(rest, key=lambda r: sum(row["count"] for row in left if row[r.name]) / cost[r.name])
        ordered.append(best)
        rest.remove(best)
        left = [row for row in left if not row[best.name]]
    return ordered


def keep_good_documents(documents: DataFrame, text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged.

    A null or empty text has no words and is rejected. Repeated rows are judged alike.
    """
    return documents.where(first_failed(order_rules(documents, text, sample_rows=sample_rows), F.col(text)).isNull())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts behind the rules and whether the document is kept."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    base = {"too_short", "repeated_phrases"}
    ordered = [rule for rule in order_rules(documents) if rule.name not in base]
    counted = documents.withColumn("words", words_of(F.col("text"))).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_matches(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = first_failed(ordered, F.col("text"))
    return counted.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(verdict.isNull()).alias("kept"),
    )
