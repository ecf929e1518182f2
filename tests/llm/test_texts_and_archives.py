"""Tokens, page texts and archive audits."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from revlens.llm import byte_bpe, html_text, warc_fixity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.default_ranks(os.environ["TOKENIZER_DIR"])


def test_tokens_equal_the_public_library(ranks):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(5)
    texts = ["", "x" * 3000, " " * 500, *("".join(rnd.choice("ab'stmdrevl  \n\t 9é3²!日😀") for _ in range(rnd.randrange(60))) for _ in range(3000))]
    ids = [[] for _ in texts]
    for i, pieces in byte_bpe.text_pieces(texts):
        ids[i] += [token for piece in pieces for token in byte_bpe.merge(piece, ranks)]
    assert ids == [library.encode_ordinary(t) for t in texts]


def test_decoding_returns_the_text(spark, odd_documents, ranks):
    encoded = byte_bpe.encode_documents(odd_documents, ranks)
    assert encoded.columns == [*odd_documents.columns, "token_ids"]
    for row in encoded.withColumn("back", byte_bpe.decoder(spark, ranks)("token_ids")).collect():
        assert bytes(row["back"]).decode() == (row["text"] or "")
        assert len(np.frombuffer(row["token_ids"], "<u4")) * 4 == len(row["token_ids"])


PAGES = {
    "": "",
    "<p>Only &amp; text": "Only & text",
    "<nav><a href=x>Menu</a></nav><article><h1>Head</h1><p><b>One,\n two<br>three<p>fo<i>ur</i></article><footer>f</footer>": "Head One, two three four",
    "<div id='comments'><p>a reader, who wrote, a lot, of commas</p></div><div><p>The story.</p><div class='ad'>Buy</div><p>Its end</p></div>": "The story. Its end",
    "<article><p>Text</p><script>var t='</p>'</script><form><input>No</form></article><aside><p>Aside</p></aside>": "Text",
    "<div>" * 3000 + "deep": "deep",
    "<html><head><title>T</title><meta charset=x><body><p>No end tag": "No end tag",
    "<head><title>T</title><noscript><link></noscript><p>No body tag": "No body tag",
    "<head><title>T</title>Bare text": "Bare text",
}


def test_headlines_leads_and_short_sections_beside_the_body_are_kept():
    body = "<p>One, two, three, four, five, six, seven.</p>" * 5
    text = " ".join(["One, two, three, four, five, six, seven."] * 5)
    page = f"<body><h1>Headline</h1><p>A lead.</p><div>{body}</div><p><a href=x>More stories</a></p><div>Imprint</div>"
    assert html_text.main_text(page) == f"Headline A lead. {text}"
    page = f"<body><div><section>{body}</section><section><p>Short end.</p></section><div><a href=x>More</a></div></div>"
    assert html_text.main_text(page) == f"{text} Short end."


def test_article_text_with_telling_class_names_stays_and_link_lists_go():
    text = "A long sentence, with commas, about the policy of the town."
    assert html_text.main_text(f'<article><p>{text}</p><div class="social-policy"><p>{text}</p></div></article>') == f"{text} {text}"
    assert html_text.main_text(f'<article><p>The <span class="notice">key</span> point. {text}</p></article>') == f"The key point. {text}"
    more = '<div class="more-stories"><h3>More</h3><ul><li><a href=a>One other story</a><li><a href=b>Another story</a></ul></div>'
    assert html_text.main_text(f"<main><p>{text}</p>{more}<p>See <a href=c>this</a>.</p></main>") == f"{text} See this."
    assert html_text.main_text(f'<main><p>{text}</p><div class="comment-list"><p>{text}</p></div></main>') == text


def test_stray_end_tags_take_linear_time():
    def seconds(n):
        began = time.process_time()
        html_text.main_text("<p>" + "<b>x" * n + "</i>" * n)
        return time.process_time() - began

    seconds(100)
    assert seconds(16000) < 12 * seconds(4000)  # 16 times as long if it grew with the square


def test_page_texts(spark):
    for page, text in PAGES.items():
        assert html_text.main_text(page) == text
    pages = spark.createDataFrame([(None,), ("<p>a",)], "html string")
    assert [r[0] for r in pages.select(html_text.extract_main_text("html")).collect()] == ["", "a"]


def test_audit_finds_exactly_the_damage(spark):
    records = spark.range(3000).select(
        F.concat(F.lit("f"), F.col("id") % 3).alias("file"), (F.col("id") * 5000).alias("offset"), F.encode(F.concat(F.lit("record "), F.col("id")), "UTF-8").alias("record")
    )
    assert warc_fixity.audit(records, records).count() == 0
    # Deliberately damaged copy: one record lost, one changed, one added.
    number = F.col("offset") / 5000
    copy = records.where(number != 17).withColumn("record", F.when(number == 2999, F.lit(b"broken")).otherwise(F.col("record")))
    copy = copy.union(spark.createDataFrame([("f9", 3, bytearray(b"new"))], "file string, offset long, record binary"))
    found = {(r["file"], r["offset"], r["status"]) for r in warc_fixity.audit(records, copy).collect()}
    assert found == {("f2", 85000, "missing"), ("f2", 2999 * 5000, "changed"), ("f9", 3, "extra")}
    assert warc_fixity.audit(records.limit(0), records.limit(0)).count() == 0
