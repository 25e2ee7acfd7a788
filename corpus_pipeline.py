"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next stage reads it. All stages but the last return
documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.llm import jobs, mixing, packing, quality, simhash, toxicity
from matchday.llm.tokens import tokenizer_path
from matchday.scratch import scratch_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic; the model learns from the labelled ones among ``docs``."""
    return toxicity.civil_documents(docs, jobs.toxicity_model(spark, sf_dir, docs), jobs.TOXIC_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return simhash.distinct_documents(docs, words=3, distance=2)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer_path(jobs.WORD_TOKENIZER))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", civil_documents),
    ("SimHash near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), scratch_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
