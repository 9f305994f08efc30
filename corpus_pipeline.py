"""Prepares a documents table for training: five stages, each written before the next reads it.

Toxic documents go first, then all but one of each group of near duplicates,
then passages that repeat across the rest, then documents that contain
benchmark items.  What is left is encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupflow.llm import byte_bpe, decontamination, simhash_dedup, suffix_dedup, toxicity
from topupflow.llm.common import read_table, staged


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a classifier trained on the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return suffix_dedup.drop_repeated_passages(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts to packed token ids, with digests of ids and decoded bytes."""
    return byte_bpe.encode_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("byte_bpe", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
