"""Text functions: clean, tokenise, drop stop words, form n-grams.

Every function maps a Column to a Column built from Spark SQL expressions, so the work stays
in the JVM. Cleaning is ASCII-only on purpose: after Unicode lower-casing, every run of
characters outside ``a``-``z`` becomes one space, so digits, apostrophes, accented and
non-Latin letters all split words ("doesn't" gives "doesn t", "café" gives "caf").
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every maximal run of characters that are not ASCII lower-case letters.
NON_LETTER_RUN = "[^a-z]+"


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Lower-case ASCII words separated by single spaces, with no edge spaces."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), NON_LETTER_RUN, " "))


def tokenize(clean) -> Column:
    """Split cleaned text at spaces, in order; empty text gives an empty list.

    The cleaned text is referenced once, so its regex runs once per row even inside
    higher-order functions (which Spark evaluates without common-subexpression elimination).
    """
    return F.array_remove(F.split(_col(clean), " "), "")


def words(text) -> Column:
    """The tokens of ``tokenize(clean_text(text))`` in one regex pass.

    The words are exactly the maximal runs of ``a``-``z`` in the lower-cased text, so splitting
    the lower-cased text at runs of anything else (and dropping the empty edge pieces) gives
    the same list without building the cleaned string first.
    """
    return F.array_remove(F.split(F.lower(_col(text)), NON_LETTER_RUN), "")


def remove_stop_words(tokens, words: Iterable[str]) -> Column:
    """Drop every token equal to a stop word; the rest keep their order and repeats.

    ``words`` is a bounded list (see ``operators.stopwords``); Catalyst turns the membership
    test into a hash-set lookup. ``array_except`` is not used because it also drops repeats.
    """
    stop = sorted(set(words))
    t = _col(tokens)
    if not stop:
        return t
    return F.filter(t, lambda w: ~w.isin(stop))


def ngrams(tokens, n: int = 2) -> Column:
    """Space-joined runs of ``n`` adjacent tokens, in order; fewer than ``n`` tokens give none.

    Written with non-negative ``slice`` lengths only, so it is safe under ANSI mode.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    t = _col(tokens)
    if n == 1:
        return t
    if n == 2:
        m = F.greatest(F.size(t) - 1, F.lit(0))
        return F.zip_with(F.slice(t, 1, m), F.slice(t, 2, m), lambda a, b: F.concat(a, F.lit(" "), b))
    last_start = F.size(t) - (n - 1)
    return F.when(
        last_start > 0,
        F.transform(F.sequence(F.lit(1), last_start), lambda i: F.array_join(F.slice(t, i, n), " ")),
    ).otherwise(empty_strings())


def is_valid_ngram(phrase, min_len: int = 4) -> Column:
    """True for phrases of at least ``min_len`` characters (edges trimmed) and no double space.

    On cleaned text this only drops pairs of two single letters such as "x y".
    """
    p = _col(phrase)
    return (F.length(F.trim(p)) >= min_len) & ~p.contains("  ")
