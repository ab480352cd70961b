"""Insert-if-absent merges into a Parquet table (existing rows win, reruns add nothing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.session import path_exists


def first_per_key(batch: DataFrame, key: str, order: str) -> DataFrame:
    """One row per non-null ``key``: the one with the smallest ``order``.

    A ``min`` over (order, row) structs, so it is partially aggregated per task
    and a key sent many times costs one row per task.
    """
    cols = [c for c in batch.columns]
    picked = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(F.col(order).alias("_o"), *[F.col(c).alias(f"_v_{c}") for c in cols])).alias("_m"))
    )
    return picked.select(*[F.col(f"_m._v_{c}").alias(c) for c in cols])


def insert_if_absent(
    spark: SparkSession, target: str, batch: DataFrame, key: str, staging: str
) -> DataFrame:
    """Append the rows of ``batch`` whose ``key`` is not yet in the table at ``target``.

    ``batch`` must hold at most one row per key and the target's columns. The
    new rows are written to ``staging`` first, so the target is fully read
    before anything is appended to it. Returns the target table read back.
    """
    existing = spark.read.parquet(target).select(key) if path_exists(spark, target) else None
    new = batch if existing is None else batch.join(existing, key, "left_anti")
    new.write.parquet(staging)
    spark.read.parquet(staging).write.mode("append").parquet(target)
    return spark.read.parquet(target)
