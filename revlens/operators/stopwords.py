"""Stop-word sets.

The stop list is a table (``word``, ``list_name``, ``used_by``). The whole-corpus jobs use
every word; the per-app jobs use only words marked ``used_by = 'all'``, so brand words that
name one app stay visible inside that app's ranking.

A stop set is inlined into the query plan as a literal hash set, which keeps token filtering inside
one projection with no join. Stop lists are dictionaries of a language and a domain; their size does
not depend on how many reviews there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPES = ("global", "app")


@dataclass(frozen=True)
class StopSet:
    """Distinct stop words in order."""

    words: tuple[str, ...]

    def with_words(self, own: Iterable[str]) -> StopSet:
        """This set and the caller's own words, which match ignoring case."""
        return from_words([*self.words, *(w.lower() for w in own)])


def scope_filter(stop_words: DataFrame, scope: str = "global", lists: tuple[str, ...] | None = None) -> DataFrame:
    """The distinct words of one scope: 'global' uses every row, 'app' only ``used_by = 'all'``.

    ``lists`` further keeps only the named lists (``list_name``), e.g. ``("english",)``.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    df = stop_words
    if scope == "app":
        df = df.where(F.col("used_by") == "all")
    if lists is not None:
        df = df.where(F.col("list_name").isin(list(lists)))
    return df.select(F.col("word")).where(F.col("word").isNotNull())


def stop_set(stop_words: DataFrame, scope: str = "global", lists: tuple[str, ...] | None = None) -> StopSet:
    """The stop set of one scope."""
    return from_words(r["word"] for r in scope_filter(stop_words, scope, lists).distinct().collect())


def from_words(words) -> StopSet:
    return StopSet(words=tuple(sorted(set(words))))
