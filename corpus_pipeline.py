"""From raw documents to packed training sequences.

Each stage takes the session, the rows that the stage before it kept and the
folder of the corpus tables. All but the last return the columns of
``documents``; every stage's result is written and read again, so a stage that
fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revledger.llm import quality
from revledger.llm.exact_copies import drop_copies
from revledger.llm.jobs import tokenizer_file
from revledger.llm.mixing import training_order
from revledger.llm.near_copies import drop_near_copies
from revledger.llm.packing import pack
from revledger.llm.tables import in_written_order, table, written


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, does not reject."""
    return quality.keep_good(docs, quality.fit_quality(docs, table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of texts that share four fifths of their five-word shingles."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: sources at their target weights, in training order."""
    return training_order(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 4096 tokens, one row for each piece of a document, numbered in training order."""
    return pack(in_written_order(docs), tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
