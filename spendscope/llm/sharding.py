"""Sharding by extendible hashing: shards of bounded size whatever the sizes of the rows.

A row's shard is named by the leading bits of its key's hash. The directory
starts with one shard; a shard whose rows exceed the byte limit splits on the
next bit and all others stay as they are, until every shard fits. A few huge
documents, or one key that repeats very often, therefore split only their own
part of the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialize

#: Bits of the hash that can name a shard.
BITS = 62

#: Splits that are decided in one pass over the open shards.
STEP = 8

#: Copies of a key that one row stands for until they are numbered.
COPIES = 10_000


def _numbered_sizes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, bytes and hash of every row; copies of a key are numbered so that their hashes differ."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    counted = docs.select(F.col(key).alias("key"), size.alias("n_bytes")).groupBy("key", "n_bytes").count()
    chunks = counted.withColumn("chunk", F.explode(F.expr(f"sequence(0, (count - 1) div {COPIES})"))).repartition(
        "key", "chunk"
    )
    first = F.col("chunk") * COPIES
    copies = chunks.withColumn("copy", F.explode(F.sequence(first, F.least(first + COPIES, F.col("count")) - 1)))
    return copies.select(
        "key", "n_bytes", F.shiftrightunsigned(F.xxhash64("key", "n_bytes", "copy"), 64 - BITS).alias("h")
    )


def _cell(depth: int) -> Column:
    """The ``depth`` leading bits of the hash."""
    return F.shiftright("h", BITS - depth)


def _decide(cells: DataFrame, base: int, depth: int, limit: int) -> DataFrame:
    """For every cell of ``depth`` bits, the least depth from ``base`` on at which its shard fits.

    Null if it fits nowhere yet. A shard of one row fits, as nothing is left to split.
    """
    seen = cells.withColumn("at", F.explode(F.sequence(F.lit(base), F.lit(depth)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {depth} - at)")
    )
    fitting = (
        seen.groupBy("at", "prefix")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"))
        .where((F.col("n_bytes") <= limit) | (F.col("n_rows") == 1) | (F.col("at") == BITS))
        .select("at", "prefix", F.lit(True).alias("fits"))
    )
    return seen.join(fitting, ["at", "prefix"], "left").groupBy("cell").agg(F.min(F.when(F.col("fits"), F.col("at"))).alias("depth"))


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row of ``docs`` a shard so that no shard holds more than ``limit`` bytes of text.

    One row per input row: the key under its own name, ``n_bytes`` (UTF-8; a null text has 0),
    ``shard`` (the shard's hash bits as text; empty while one shard is enough) and ``depth``, their
    number. A single text above the limit gets a shard of its own. Rows of one key lie together
    only if the key is unique: copies spread, so that a hot key cannot overfill a shard. A null
    key is a key like any other. An empty table gives no rows. Only keys and sizes are shuffled.
    """
    rows = materialize(_numbered_sizes(docs, key, text))
    still_open, decided, depth = rows, [], 0
    while depth < BITS:
        base, depth = depth, min(BITS, depth + STEP)
        cells = still_open.groupBy(_cell(depth).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
        )
        found = materialize(_decide(cells, base, depth, limit))
        decided.append((depth, found))
        unfit = found.where(F.col("depth").isNull()).select("cell")
        if unfit.isEmpty():
            break
        still_open = still_open.withColumn("cell", _cell(depth)).join(unfit, "cell", "left_semi").drop("cell")

    out = rows.withColumn("depth", F.lit(None).cast("int"))
    for bits, found in decided:
        found = found.select("cell", F.col("depth").alias("found"))
        out = (
            out.withColumn("cell", _cell(bits))
            .join(found, "cell", "left")
            .withColumn("depth", F.coalesce("depth", "found"))
            .drop("cell", "found")
        )
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr(f"lpad(bin(shiftright(h, {BITS} - depth)), depth, '0')"))
    return out.select(F.col("key").alias(key), "n_bytes", name.alias("shard"), "depth")
