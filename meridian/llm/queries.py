"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.contamination import benchmark_matches
from meridian.llm.credentials import frequent_words, scan_secrets
from meridian.llm.licenses import scan_licenses
from meridian.llm.main_text import extract_main_text
from meridian.llm.mixing import sampling_rates
from meridian.llm.near_duplicates import near_duplicates
from meridian.llm.personal_data import find_personal_data
from meridian.llm.quality import quality_verdicts
from meridian.llm.token_alignment import align_tokens, rate_links
from meridian.llm.token_files import token_index
from meridian.llm.toxicity import judge_toxicity
from meridian.llm.url_rules import ALLOW, BLOCK, judge_urls

# French pages of .com and all of .org are wanted, but for these parts.
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents on four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality_verdicts(_table(spark, folder, "documents"))


def document_sampling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is kept when the sources, languages and topics are evened out."""
    return sampling_rates(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return judge_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents."""
    return scan_licenses(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in freshly written token files."""
    return token_index(_table(spark, folder, "documents"), default_tokenizer())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents."""
    return scan_secrets(_table(spark, folder, "documents"), words=frequent_words(default_tokenizer()))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents."""
    return find_personal_data(_table(spark, folder, "documents"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    vocabularies = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    groups = F.col("groups")
    # Digests take the place of the groups before the links are counted and stored.
    aligned = align_tokens(_table(spark, folder, "documents"), *vocabularies).select(
        "doc_id", "n_a", "n_b", F.when(groups == "", 0).otherwise(
            F.length(groups) - F.length(F.replace(groups, F.lit(";"), F.lit(""))) + 1).cast("long").alias("n_groups"),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"), "links", "times")
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                      "groups_sha256")
