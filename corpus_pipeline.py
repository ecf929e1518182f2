"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and is written to the work folder before
the next reads it, so a lost executor never repeats more than one stage:

1. quality rules drop documents that are short, repetitive or mostly symbols;
2. of every group of near copies one document stays (five-word n-grams, similarity 0.8 or more);
3. documents that contain a benchmark question are dropped;
4. personal data is masked in the text;
5. the text is encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.byte_bpe import default_ranks, encode_documents
from revlens.llm.decontaminate import remove_leaks
from revlens.llm.ngram_join import drop_similar
from revlens.llm.pii import mask_personal_data
from revlens.llm.quality_rules import keep_good_documents
from revlens.session import work_path
from revlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule; null and empty texts fail."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_similar(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a question of the ``benchmark`` table."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets."""
    return mask_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``token_ids``: packed little-endian 32-bit ids of the text."""
    return encode_documents(docs, default_ranks())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
