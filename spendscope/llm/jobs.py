"""The package's operators over tables in one folder, with the settings of a production run.

Every job takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import (
    decontamination,
    exact_duplicates,
    near_duplicates,
    packing,
    quality_rules,
    recompression,
    sharding,
    suffix_arrays,
    token_counts,
    url_filter,
)

#: Rules for web pages: the longest one that fits decides.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

#: Most bytes of text in a shard.
SHARD_BYTES = 64_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names.

    It is read where the job starts and travels to the tasks, which need no such folder.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard for every document, none above 64 MB of text."""
    return sharding.assign_shards(table(spark, folder, "documents"), SHARD_BYTES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1024."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), 1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces in sequences of at most 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 2048)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with classifiers trained on the labelled ones."""
    return quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return recompression.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), 50).drop("text", "rest")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return suffix_arrays.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), 50).drop("kept")


def decontaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of every document lie in 10-word windows of which benchmark items."""
    docs, benchmark = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    return decontamination.cut_benchmark_passages(docs, benchmark, 10).drop("items", "text", "rest")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.classes(table(spark, folder, "documents"), 0.8)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the first one with the same text and how many have it."""
    return exact_duplicates.equal_texts(table(spark, folder, "documents"))
