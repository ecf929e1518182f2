"""Text, rating and name functions on small hand-made rows, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from revlens.functions import (
    clean_text,
    decode_name,
    is_valid_ngram,
    ngrams,
    parse_rating,
    remove_stop_words,
    tag_from_file_name,
    thousands_label,
    tokenize,
)


# Review texts, scores and app names in this file are made up for the tests.


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_text_is_ascii_only(ansi):
    cases = {
        "It doesn't work!!": "it doesn t work",
        "café 24/7 rocks": "caf rocks",
        "Будь ласка": "",
        "  MIXED   Case\r\nlines ": "mixed case lines",
        "İstanbul": "i stanbul",
        "Kelvin": "kelvin",
        "123 456": "",
        "": "",
    }
    df = one_col(ansi, list(cases))
    got = dict(df.select("v", clean_text("v").alias("c")).collect())
    assert got == cases


def test_clean_text_has_no_double_or_edge_spaces(ansi):
    df = one_col(ansi, ["a  b", " x!!y ", "...", "hello---world"])
    for (c,) in df.select(clean_text("v")).collect():
        assert "  " not in c and c == c.strip()


def test_tokenize_keeps_order_and_repeats(ansi):
    df = one_col(ansi, ["good good good", "", "one"])
    got = [r[0] for r in df.select(tokenize("v")).collect()]
    assert got == [["good", "good", "good"], [], ["one"]]


def test_remove_stop_words_keeps_repeats(ansi):
    df = ansi.createDataFrame([(["not", "good", "good", "the", "sound"],)], "t array<string>")
    (got,) = df.select(remove_stop_words("t", ["not", "the", "don't"])).first()
    assert got == ["good", "good", "sound"]


def test_bigrams_span_removed_words(ansi):
    text = one_col(ansi, ["not good. Great sound", "x y good", "great", "", "the and of"])
    stop = ["not", "the", "and", "of"]
    lists = text.select(ngrams(remove_stop_words(tokenize(clean_text("v")), stop), 2).alias("b"))
    got = [r[0] for r in lists.collect()]
    assert got == [["good great", "great sound"], ["x y", "y good"], [], [], []]


def test_trigrams_and_short_lists(ansi):
    df = ansi.createDataFrame([(["a", "b", "c", "d"],), (["a", "b"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(ngrams("t", 3)).collect()]
    assert got == [["a b c", "b c d"], [], []]


def test_valid_ngram_drops_single_letter_pairs(ansi):
    df = one_col(ansi, ["x y", "v good", "ab c", "a  b", "good game"])
    got = [r[0] for r in df.where(is_valid_ngram("v")).collect()]
    assert got == ["v good", "ab c", "good game"]


def test_parse_rating_is_lenient(ansi):
    cases = {
        "5": 5, "5.0": 5, " 4 ": 4, "4.7": 4, "0": 0, "-0.5": 0, "+3": 3, ".5": 0, "\t2\n": 2,
        "1e1": None, "abc": None, "five": None, ".": None, "": None, "5d": None,
        "99999999999": None, "2147483647.9": 2147483647,
    }
    df = one_col(ansi, list(cases) + [None])
    got = dict(df.select("v", parse_rating("v").alias("r")).collect())
    assert got == {**cases, None: None}


def test_tags_from_file_names(ansi):
    cases = {
        "Yarn & Needle.csv": "Yarn%20&%20Needle",
        "Ledger.csv Viewer.csv": "Ledger%20Viewer",
        "100% Focus Timer.csv": "100%25%20Focus%20Timer",
        "Snap+Share.csv": "Snap+Share",
        "Café Recipes.csv": "Café%20Recipes",
        "a+b.csv.v2.csv": "a+b.v2",
    }
    df = one_col(ansi, list(cases))
    assert dict(df.select("v", tag_from_file_name("v")).collect()) == cases


def test_decode_names(ansi):
    cases = {
        "Pixel%20Farm%20Saga": "Pixel Farm Saga",
        "100%25%20Focus%20Timer": "100% Focus Timer",
        "Snap+Share": "Snap+Share",
        "Caf%C3%A9": "Café",
        "Bad%zzName": "Bad%zzName",
        "Cut%2": "Cut%2",
        "Bytes%C3%28": "Bytes%C3%28",
        "a+b.v2": "a+b.v2",
    }
    df = one_col(ansi, list(cases))
    assert dict(df.select("v", decode_name("v")).collect()) == cases


def test_thousands_label(ansi):
    df = ansi.createDataFrame([(2100,), (-52800,), (7,), (1234567,)], "v bigint")
    got = [r[0] for r in df.select(thousands_label("v")).collect()]
    assert got == ["2,100", "52,800", "7", "1,234,567"]
