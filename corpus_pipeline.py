"""Prepares a document collection for language-model training.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read back before the next one: documents of low quality go, one document of
each near-duplicate group stays, documents with benchmark items go, the rest is
sampled to even out sources, languages and topics, and written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.llm.contamination import drop_contaminated
from meridian.llm.mixing import sample_to_targets
from meridian.llm.near_duplicates import drop_near_duplicates
from meridian.llm.quality import drop_low_quality
from meridian.llm.queries import default_tokenizer
from meridian.llm.scratch import saved
from meridian.llm.token_files import token_index


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sample_to_targets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_index(docs, default_tokenizer())


STAGES = [
    ("quality", quality),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the index of the token files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
