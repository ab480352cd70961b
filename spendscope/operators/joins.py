"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so an account holding a
third of all transactions would make one task do a third of the work. The
salted join below finds every key that holds more than an even task's share of
the rows (from a map-side-combined count), spreads the rows of those keys over
``salts`` sub-keys (by a hash of the row and its input partition, so that even
exact copies of one row spread), and copies each of their dimension rows once per
sub-key. Rows without a key match nothing and spread as well. All other keys keep
sub-key 0. One pass over the large side, one shuffle join. Fewer keys than there
are tasks can hold more than a task's share, which bounds the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tasks(df: DataFrame) -> int:
    """Tasks that a shuffle of ``df`` is dealt over."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that hold more than an even task's share of the rows: fewer than there are tasks.

    Pass a narrow frame (the key column of the raw table) to keep this to a
    one-column scan with map-side counting.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    share = counts.select(F.sum("_rows") / tasks(df)).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("_rows") > share)).select(key)


def split_hot_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``key``) without a straggler task for hot keys.

    ``how`` is 'inner' or 'left' (``big`` is the preserved side). ``hot`` may
    supply the hot keys (fewer than there are tasks), for example from a histogram
    or from the key column of the raw table; otherwise they are counted on
    ``big``. ``salts`` defaults to the session's shuffle partition count.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    n = salts or tasks(big)
    hot_keys = hot if hot is not None else frequent_keys(big.select(key), key)
    # Fewer rows than there are tasks: broadcasting them is bounded.
    flags = F.broadcast(hot_keys.select(key, F.lit(True).alias("_hot")))
    # The row's input partition joins its content in the hash, so exact copies of
    # one row spread as well; both are the same when a lost task is recomputed.
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns], F.spark_partition_id()), F.lit(n))
    salted_big = (
        big.join(flags, key, "left")
        .withColumn("_salt", F.when(F.col("_hot") | F.col(key).isNull(), spread).otherwise(F.lit(0)).cast("long"))
        .drop("_hot")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    salted_small = small.join(flags, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
