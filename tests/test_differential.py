"""The native text path against Spark ML's Tokenizer, StopWordsRemover and NGram, and
properties of the text functions against plain Python versions of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from revlens.functions import clean_text, ngrams, parse_rating, remove_stop_words, tokenize

# Review-like texts, made up for the tests: apostrophes, accents, digits, mixed case, runs of
# punctuation and blanks.
TEXTS = [
    "It doesn't work!! Please fix it",
    "café 24/7 rocks, great great app",
    "not good. Great sound",
    "x y good game",
    "   ",
    "",
    "ÀÉÎ naïve résumé — déjà vu",
    "Wow!!!The BEST... game ever???",
    "one",
]


def test_native_path_equals_ml_stages(spark):
    stop = StopWordsRemover.loadDefaultStopWords("english")
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string").withColumn("clean", clean_text("text"))
    ml = Tokenizer(inputCol="clean", outputCol="words").transform(df.where(F.length("clean") > 1))
    ml = StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=stop).transform(ml)
    ml = NGram(n=2, inputCol="filtered", outputCol="ml").transform(ml)
    native = ml.withColumn("native", ngrams(remove_stop_words(tokenize("clean"), stop), 2))
    rows = native.select("ml", "native").collect()
    assert rows and all(r["ml"] == r["native"] for r in rows)


def py_clean(text: str) -> str:
    return re.sub(r"[^a-z]+", " ", text.lower()).strip(" ")


def py_rating(score):
    if score is None:
        return None
    s = score.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", s):
        return None
    sign = -1 if s.startswith("-") else 1
    digits = s.lstrip("+-").split(".")[0] or "0"
    value = sign * int(digits)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ '!.-7éİ\n\t")), max_size=30), min_size=1, max_size=20))
def test_clean_and_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(clean_text("t").alias("c"), tokenize(clean_text("t")).alias("k")).collect()
    for text, row in zip(texts, got):
        assert row["c"] == py_clean(text)
        assert row["k"] == [w for w in py_clean(text).split(" ") if w]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet=st.sampled_from(list("0123456789+-. e\t")), max_size=14),
            st.integers(min_value=-(2**40), max_value=2**40).map(str),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_rating_matches_python(spark, scores):
    df = spark.createDataFrame([(s,) for s in scores], "s string")
    got = [r[0] for r in df.select(parse_rating("s")).collect()]
    assert got == [py_rating(s) for s in scores]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ '!.-7éİK\n\t")), max_size=30), min_size=1, max_size=20))
def test_words_equal_tokens_of_cleaned_text(spark, texts):
    from revlens.functions import words

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(words("t").alias("w"), tokenize(clean_text("t")).alias("k")).collect()
    assert all(r["w"] == r["k"] for r in got)
