"""Set-based key, foreign-key and length checks.

Parquet tables enforce no constraints, so each check is a query that returns
the violating values or rows. All are aggregations or anti/semi joins on the
key; a key value held by many rows collapses in the map-side aggregate before
it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.joins import split_hot_join
from spendscope.session import materialize

#: Most orphan values that are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 200_000

VIOLATION_COLUMNS = ["table_name", "key_column", "key_value", "violation", "row_count"]


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null included as its own group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def key_violations(df: DataFrame, table: str, key: str, allow_null: bool = False) -> DataFrame:
    """Values of ``key`` that are null (unless allowed) or held by more than one row."""
    counts = key_counts(df, key)
    is_null = F.col(key).isNull()
    bad = (is_null & F.lit(not allow_null)) | (~is_null & (F.col("row_count") > 1))
    return counts.where(bad).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"),
        F.when(is_null, F.lit("null")).otherwise(F.lit("repeated")).alias("violation"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def orphan_values(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-null ``fk`` values of ``child`` with no equal ``pk`` in ``parent``."""
    values = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_fk")).distinct()
    keys = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_fk"))
    return values.join(keys, "_fk", "left_anti")


def with_match(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to the written table ``few`` (unique on ``key``).

    Few keys travel to the rows, which stay where they are, however often a value repeats; with many keys rows
    are shuffled and frequent values split.
    """
    if few.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(few), key, "left")
    return split_hot_join(rows, few, key, "left")


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``fk`` has no parent (a null child key passes).

    The distinct orphan values are found first (an aggregate and an anti join over distinct
    values). While they are few, they travel to the child rows, which stay where they are, however
    often a value repeats; otherwise rows are shuffled with frequent values split.
    """
    orphans = materialize(orphan_values(child, fk, parent, pk))
    if orphans.count() <= BROADCAST_KEYS:
        return child.join(F.broadcast(orphans), child[fk] == orphans["_fk"], "left_semi")
    rows = child.where(F.col(fk).isNotNull())
    return split_hot_join(rows, orphans.withColumnRenamed("_fk", fk), fk).select(*child.columns)


def too_long(df: DataFrame, lengths: dict[str, int]) -> dict[str, F.Column]:
    """Per text column, a predicate that the value is longer (in characters) than declared."""
    return {c: F.coalesce(F.length(F.col(c)) > n, F.lit(False)) for c, n in lengths.items() if c in df.columns}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
