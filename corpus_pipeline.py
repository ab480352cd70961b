"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and the folder with the
tables that it needs beside them. Its result is written down before the next stage
starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.decontamination import cut_benchmark_passages
from spendscope.llm.jobs import table, tokenizer
from spendscope.llm.near_duplicates import classes
from spendscope.llm.packing import pack
from spendscope.llm.quality_rules import apply_quality_rules
from spendscope.llm.recompression import remove_repeats
from spendscope.llm.text import with_text
from spendscope.operators.ranking import number_rows
from spendscope.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, unchanged."""
    judged = apply_quality_rules(docs, table(spark, folder, "labels"), keep_text=True)
    return with_text(judged.where("kept"), docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id; a missing id comes last.

    Ids can be missing or repeated, so rows are told apart by numbers of their own. These are written down
    with the rows, as a later run may number them otherwise.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    found = classes(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.join(rows.select("row", "doc.doc_id"), "row").groupBy("class_id").agg(F.min(rank)["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has; nothing is left of some.

    Earlier means a smaller ``doc_id``; a missing id comes last. Rows without an id, or with the same one, are
    compared as well: where there are any, all rows are numbered in this order first.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1")
    if unclear.isEmpty():
        return with_text(remove_repeats(docs, 50).where("n_words > n_removed"), docs.columns)
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("given")
    rows = number_rows(docs.select("text", given), [F.col("given.doc_id").asc_nulls_last(), "text"], "doc_id")
    kept = remove_repeats(rows, 50).where("n_words > n_removed")
    return with_text(kept.select("text", F.col("rest.given").alias("rest")), docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark; nothing is left of some."""
    kept = cut_benchmark_passages(docs, table(spark, folder, "benchmark")).where("n_words > n_hit or n_hit = 0")
    return with_text(kept, docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 2048."""
    return pack(docs, tokenizer("word_bpe_49k.json"), 2048, keep_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("repeated passages", new_passages),
    ("benchmark passages", uncontaminated_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
