"""Table layouts that serve the star's access paths (partitioning, bucketing, clustering).

Row-store indexes become write-time layouts: month partitions for date and
status filters, buckets on account for shuffle-free account joins and
per-account history, and range clustering so Parquet min/max statistics let
product, ZIP and geography filters skip files. Every layout write is range
partitioned on the full sort key plus a unique tie-breaker, so a month, account
or product holding a large share of the rows is still written by many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.integrity import with_match
from spendscope.operators.ranking import prefix_totals
from spendscope.session import materialize

#: Levels at which the interleaved layout halves each column's rows.
HALVINGS = 10


def _tasks(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def write_by_month(fact: DataFrame, path: str, date: str = "trnx_date", tiebreak: str = "id") -> None:
    """Write ``fact`` partitioned by ``trnx_month`` (first day of the month of ``date``),
    rows sorted within by date and status."""
    keyed = fact.withColumn("trnx_month", F.trunc(F.col(date), "month"))
    order = ["trnx_month", date, "status", tiebreak]
    (
        keyed.repartitionByRange(_tasks(fact), *order)
        .sortWithinPartitions(*order)
        .write
        .partitionBy("trnx_month")
        .parquet(path)
    )


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int, sort: list[str] | None = None) -> str:
    """Write ``df`` bucketed by ``key`` into ``buckets`` buckets at ``path``; return the table name.

    Two tables bucketed alike on the same key join without an exchange, and a
    lookup on the key reads one bucket.
    """
    name = f"spendscope_{uuid.uuid4().hex[:16]}"
    w = df.write.format("parquet").option("path", path).bucketBy(buckets, key)
    if sort:
        w = w.sortBy(*sort)
    w.saveAsTable(name)
    return name


def write_clustered(df: DataFrame, path: str, cols: list[str], tiebreak: str | None = None) -> None:
    """Range-cluster ``df`` on ``cols`` and sort within files, so each file covers a
    narrow range of ``cols`` and min/max statistics skip files on filters."""
    order = cols + ([tiebreak] if tiebreak else [])
    df.repartitionByRange(_tasks(df), *order).sortWithinPartitions(*order).write.parquet(path)


def write_interleaved(df: DataFrame, path: str, cols: list[str], tiebreak: str) -> None:
    """Sort ``df`` along a Z-order curve over ``cols``, so that a filter on any one of them skips files.

    Sorting by one column after the other leaves later ones scattered over all files. Here each column's
    values are first placed by the share of rows below them, so that every bit of the place halves the rows; the
    columns' bits then take turns in the sort key. Nulls stand with the smallest values.
    """
    placed = df
    for i, c in enumerate(cols):
        values = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_rows"))
        place = F.floor(F.col("_before") * (1 << HALVINGS) / F.col("_total")).cast("long").alias(f"_place{i}")
        placed = with_match(placed, materialize(prefix_totals(values, [c], F.col("_rows")).select(c, place)), c)
    bits = [
        F.shiftleft(F.shiftright(F.coalesce(f"_place{i}", F.lit(0).cast("long")), level).bitwiseAND(F.lit(1)), level * len(cols) + len(cols) - 1 - i)
        for level in range(HALVINGS)
        for i in range(len(cols))
    ]
    curve = placed.select(*df.columns, sum(bits[1:], bits[0]).alias("_curve"))
    order = ["_curve", *cols, tiebreak]
    curve.repartitionByRange(_tasks(df), *order).sortWithinPartitions(*order).drop("_curve").write.parquet(path)


def file_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """For every file that ``df`` reads: its rows, and the smallest and largest value of each of ``cols``.

    These are the bounds by which a reader skips files.
    """
    bounds = [f(c).alias(f"{c}_{end}") for c in cols for f, end in ((F.min, "from"), (F.max, "to"))]
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"), *bounds)
