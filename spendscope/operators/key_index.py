"""Checking the keys of a new batch against a stored table without shuffling the table.

A key index is a Bloom filter as a table: each key sets a few bits of one 64-bit word, and words
are rows. A load adds the rows of its own keys; earlier rows stay as they are. A key whose bits
aren't all set is certainly new. The few others are looked up in the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.integrity import BROADCAST_KEYS, key_counts
from spendscope.operators.joins import split_hot_join
from spendscope.session import materialize

#: Keys for each word. With four bits set for each, about one new key in 100 is looked up in vain.
KEYS_PER_WORD = 4


def _with_bits(keys: DataFrame, key: str, words: int) -> DataFrame:
    """``keys`` with the ``word`` of each key and the bits that it sets there, ``mask``."""
    bit = "shiftleft(1L, cast(shiftright(_h, {}) & 63 as int))"
    return (
        keys.withColumn("_h", F.xxhash64(F.lit(1), key))
        .withColumns({"word": F.pmod(F.xxhash64(key), F.lit(words)), "mask": F.expr(" | ".join(bit.format(6 * i) for i in range(4)))})
        .drop("_h")
    )


def index_words(rows: int) -> int:
    """Words for an index of about ``rows`` keys. All loads of a table use the same number."""
    return max(1, -(-rows // KEYS_PER_WORD))


def index_keys(rows: DataFrame, key: str, words: int) -> DataFrame:
    """The index of the non-null keys of ``rows``: (word, bits). The rows of several loads together are an index too."""
    keys = _with_bits(rows.where(F.col(key).isNotNull()).select(key), key, words)
    return keys.groupBy("word").agg(F.bit_or("mask").alias("bits"))


def maybe_stored(keys: DataFrame, key: str, index: DataFrame, words: int) -> DataFrame:
    """The different non-null ``keys`` that the index can't rule out."""
    asked = _with_bits(keys.where(F.col(key).isNotNull()).select(key).distinct(), key, words)
    held = index.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return asked.join(held, "word").where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")).select(key)


def batch_key_counts(batch: DataFrame, stored: DataFrame, key: str, index: DataFrame, words: int) -> DataFrame:
    """For every key of ``batch``, its rows in ``batch`` and ``stored`` together: (key, row_count).

    Null keys count within the batch only. The stored rows stay where they are while few keys need a look; beyond
    ``BROADCAST_KEYS`` (a batch that mostly repeats stored rows) their key column is shuffled.
    """
    asked = materialize(maybe_stored(batch, key, index, words))
    found = asked.count()
    counts = key_counts(batch, key)
    if not found:
        return counts
    keys = stored.select(key)
    rows = keys.join(F.broadcast(asked), key) if found <= BROADCAST_KEYS else split_hot_join(keys, asked, key)
    return counts.unionByName(key_counts(rows, key)).groupBy(key).agg(F.sum("row_count").alias("row_count"))
