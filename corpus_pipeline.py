"""Prepares a corpus for training a language model.

Four stages, each working on all documents that the one before it kept: toxic
documents go, one document of each group of near copies stays, the sources are
mixed to their target weights (documents may repeat), and what is left is
encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.llm import byte_bpe, near_copies, source_mix, toxicity, vocabulary
from reelflow.sources import tables


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model trained on the label table rejects."""
    return toxicity.without_toxic(docs, tables.read_table(spark, folder, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the first by id, of every group of near copies."""
    return near_copies.without_near_copies(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources meet their weights."""
    return source_mix.mixed_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix: ``doc_id, source, ids, n_tokens``."""
    ranks = vocabulary.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(spark, docs, ranks, keep=("doc_id", "source"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is
    stored and read again by the next."""
    out = config.run_location(spark, "corpus_pipeline")
    docs = tables.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
