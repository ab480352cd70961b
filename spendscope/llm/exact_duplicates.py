"""Finding equal texts by recipes of content-defined chunks.

A text is cut where its own characters say so, not at fixed places, so that equal
stretches give equal chunks wherever they stand. Each chunk has a short name, and
the ordered names of a text are its recipe. Long texts are never compared, grouped
or joined: different chunks are set side by side once, to prove that no two of them
share a name, and from then on equal recipes are equal texts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.joins import split_hot_join, tasks
from spendscope.session import materialize

#: A chunk ends after the first mark of punctuation from its 1024th character on, and has 8192 at most.
CHUNK = r"(?s).{1024,8192}?(?<=[.,;:!?\n、。])|.{1,8192}"


def normal(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")


def chunks(text: Column) -> Column:
    """The chunks of ``text`` in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def name(chunk: Column, seed: int) -> Column:
    """A name of 128 bits; every seed gives other names."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def proven_seed(texts: DataFrame) -> int:
    """The first seed under which all different chunks of ``texts`` have different names.

    Chunks that many texts share are reduced to one in each task before any of them moves.
    """
    different = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    for seed in count():
        if different.groupBy(name(F.col("chunk"), seed)).count().where("count > 1").isEmpty():
            return seed


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id`` of any type that has an order, ``text``) whose texts are equal.

    Texts are equal if they are identical once every run of ASCII white space is one space; white space at
    the ends counts. One row per input row: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text with single spaces, in UTF-8).

    A null text is an empty one. A null ``doc_id`` is larger than all others. Exactly one row of a group is
    kept, also if several share the smallest ``doc_id``. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select("doc_id", normal(F.col("text")).alias("text"))
    seed = proven_seed(texts)
    rows = materialize(
        texts.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), lambda c: name(c, seed)).alias("recipe"),
        )
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = materialize(rows.groupBy("recipe").agg(first, F.count("*").alias("size")).where("size > 1"))
    hot = groups.where(F.col("size") * tasks(rows) > rows.count()).select("recipe")
    found = split_hot_join(rows, groups, "recipe", "left", hot)
    return found.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``equal_texts`` keeps, with all their columns."""
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    kept = equal_texts(rows.select(order.alias("doc_id"), "doc.text")).where("kept").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
