"""Columns that happen to have a name which an operator uses itself come back unchanged."""

from __future__ import annotations

import pytest

from revlens.llm import backoff_lm, byte_bpe, decontaminate, ngram_join, pii, quality_rules, repeated_passages
from tests.helpers import rows_of

NAMES = ["spans", "base_spans", "_key", "_hash", "_runs", "_row", "_score", "_leaked", "_text", "document", "row", "number", "body", "words", "label"]
TEXT = "a plain text of more than ten words about a river and the stones in it, write to ann@example.com"


@pytest.mark.parametrize(
    "operator,added",
    [
        (pii.mask_personal_data, []),
        (quality_rules.keep_good_documents, []),
        (ngram_join.drop_similar, []),
        (lambda d: decontaminate.remove_leaks(d, d.sparkSession.createDataFrame([(1, "what is two and two")], "item_id long, text string")), []),
        (lambda d: repeated_passages.remove_repeats(d, length=400), ["n_bytes", "n_removed", "n_spans", "kept"]),
        (lambda d: backoff_lm.score(d, "true"), ["n_tokens", "n_known", "train_tokens", "base_score", "score"]),
        (lambda d: byte_bpe.encode_documents(d, byte_bpe.default_ranks()), ["token_ids"]),
    ],
    ids=["pii", "quality", "similar", "leaks", "repeats", "scores", "tokens"],
)
def test_columns_of_any_name_stay(spark, operator, added):
    documents = spark.createDataFrame([(1, TEXT, *NAMES)], ["doc_id", "text", *NAMES])
    found = operator(documents)
    assert found.columns == [*documents.columns, *added]
    assert rows_of(found.select("doc_id", *NAMES).collect()) == [(1, *NAMES)]
    assert "ann@example.com" not in str(pii.mask_personal_data(documents).collect())
