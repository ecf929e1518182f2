"""From review text to phrase occurrences.

The text path is one projection chain: clean, tokenise, drop stop words, form n-grams. Every
step is a Spark SQL expression. The token array gets its own projection before n-grams are
formed, so the cleaning regex runs once per review even though the n-gram expression refers to
the tokens twice (Catalyst does not inline an expensive expression used more than once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import is_valid_ngram, ngrams, remove_stop_words, words
from revlens.operators.stopwords import StopSet


def with_tokens(df: DataFrame, text: str = "review_text", out: str = "tokens") -> DataFrame:
    """Add the review's words (lower-case ASCII runs), in order."""
    return df.withColumn(out, words(text))


def with_filtered(df: DataFrame, stop: StopSet, tokens: str = "tokens", out: str = "filtered") -> DataFrame:
    """Add ``out``: ``tokens`` without stop words, order and repeats kept."""
    return df.withColumn(out, remove_stop_words(tokens, stop.words))


def with_phrases(
    df: DataFrame,
    stop: StopSet,
    n: int = 2,
    text: str = "review_text",
    out: str = "phrases",
    keep_tokens: bool = False,
) -> DataFrame:
    """Add the review's n-gram list ``out``, formed after stop-word removal.

    Phrases therefore span removed words and sentence ends, but never two reviews.
    """
    staged = with_filtered(with_tokens(df, text, "_tokens"), stop, "_tokens", "_filtered")
    staged = staged.withColumn(out, ngrams("_filtered", n))
    drop = ["_tokens"] if keep_tokens else ["_tokens", "_filtered"]
    return staged.drop(*drop)


def explode_phrases(
    df: DataFrame,
    keep: Sequence[str],
    phrases: str = "phrases",
    out: str = "bigram",
    position: str | None = None,
) -> DataFrame:
    """One row per phrase occurrence; an empty list gives no row. ``position`` is 1-based.

    Written as an outer explode followed by a NULL filter: for a plain ``explode`` Catalyst
    infers a ``size(list) > 0`` filter and pushes it below the text projections, which would
    evaluate the whole cleaning and n-gram chain a second time for every review.
    """
    if position:
        exploded = df.select(*keep, F.posexplode_outer(phrases).alias("_pos", out)).select(
            *keep, (F.col("_pos") + 1).cast("int").alias(position), out
        )
    else:
        exploded = df.select(*keep, F.explode_outer(phrases).alias(out))
    return exploded.where(F.col(out).isNotNull())


def valid_only(df: DataFrame, phrase: str = "bigram", min_len: int = 4) -> DataFrame:
    """Keep occurrences at least ``min_len`` long with no double space (drops "x y")."""
    return df.where(is_valid_ngram(phrase, min_len))


def phrase_occurrences(
    reviews: DataFrame,
    stop: StopSet,
    keep: Sequence[str] = ("rating",),
    n: int = 2,
    out: str = "bigram",
    text: str = "review_text",
    position: str | None = None,
    valid: bool = True,
) -> DataFrame:
    """Valid phrase occurrences of every review, with the ``keep`` columns of its row."""
    with_lists = with_phrases(reviews, stop, n=n, text=text, out="_phrases")
    occ = explode_phrases(with_lists, keep, "_phrases", out, position)
    return valid_only(occ, out) if valid else occ
