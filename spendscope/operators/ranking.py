"""Exact global ranks, row numbers and running totals without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY k)`` with no partition runs in one task. That is
only done here when the input is checked to be small; otherwise the
rows are range-partitioned on the full ordering (Spark samples the bounds;
because the ordering is total, even a run of equal leading values is cut
across partitions), each range is ordered by its own window task, and each
range's offset is the total of all earlier ranges, taken from a table with one
row per range. The result is exact and the same at any partitioning.

Ties are ranked through a histogram (one row per distinct value), so a value
held by a third of all rows costs one histogram row, not a third of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.joins import split_hot_join, tasks
from spendscope.session import materialize


# Up to this many rows, one ordered window task is cheaper than range partitioning;
# the bound is checked with a count before the single-task path is taken.
SINGLE_TASK_ROWS = 200_000


def _staged_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """``df`` written once to the shared folder, and whether it fits one task.

    Counting an unstaged input would run all of its upstream work (scans,
    joins, aggregates over the fact) for the check alone and again for the
    ranking; the staged copy is computed once and counted from Parquet footers.
    """
    staged = materialize(df)
    return staged, staged.count() <= SINGLE_TASK_ROWS


def _ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _as_order(c: str | Column) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def prefix_totals(
    table: DataFrame, order: list[str | Column], weight: Column, small: bool | None = None
) -> DataFrame:
    """Adds ``_before`` (total ``weight`` of the rows strictly earlier in ``order``)
    and ``_total`` (the total weight of all rows).

    ``order`` must be a total order on the rows (add a unique tie-breaker).
    """
    order_cols = [_as_order(c) for c in order]
    w_col = weight.cast("decimal(38,2)") if _is_decimal(table, weight) else weight.cast("long")
    if small is None:
        table, small = _staged_size(table)
    if small:
        earlier_all = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
        return (
            table.withColumn("_w", w_col)
            .withColumn("_before", F.coalesce(F.sum("_w").over(earlier_all), F.lit(0)))
            .withColumn("_total", F.sum("_w").over(Window.partitionBy()))
            .drop("_w")
        )
    # The range of each row is fixed once: the ranged rows are checkpointed, so the
    # window below and the per-range totals see the same ranges (every evaluation
    # of a range exchange samples its own bounds).
    t = materialize(
        table.withColumn("_w", w_col)
        .repartitionByRange(_ranges(table), *order_cols)
        .withColumn("_range", F.spark_partition_id())
    )
    earlier = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_within", F.coalesce(F.sum("_w").over(earlier), F.lit(0)))
    per_range = t.groupBy("_range").agg(F.sum("_w").alias("_rw"))
    # One row per range: this ordered window is small by construction.
    all_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_rw").over(all_ranges), F.lit(0)).alias("_offset"),
        F.sum("_rw").over(Window.partitionBy()).alias("_total"),
    )
    return (
        t.join(F.broadcast(offsets), "_range", "left")
        .withColumn("_before", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within"))
        .drop("_range", "_w", "_within", "_offset")
    )


def _is_decimal(df: DataFrame, c: Column) -> bool:
    return df.select(c.alias("_probe")).schema["_probe"].dataType.typeName() == "decimal"


def number_rows(df: DataFrame, order: list[str | Column], out: str = "row_number", small: bool | None = None) -> DataFrame:
    """Number the rows 1..N in ``order`` (which must be total: unique keys).

    ``small`` may say whether at most ``SINGLE_TASK_ROWS`` rows are there, which saves counting them.
    """
    pos = prefix_totals(df, order, F.lit(1), small)
    return pos.withColumn(out, (F.col("_before") + 1).cast("long")).drop("_before", "_total")


def running_total(df: DataFrame, order: list[str | Column], amount: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of non-null ``amount`` over rows up to and including this one."""
    pos = prefix_totals(df, order, F.coalesce(F.col(amount), F.lit(0)))
    return pos.withColumn(out, F.col("_before") + F.coalesce(F.col(amount), F.lit(0))).drop(
        "_before", "_total"
    )


def rank_values(
    df: DataFrame,
    value: str,
    rank: str = "_rank",
    total: str = "_n",
    descending: bool = False,
    distinct_values: int | None = None,
) -> DataFrame:
    """Adds ``rank`` = 1 + number of rows with a strictly smaller ``value`` and ``total`` = N.

    With ``descending`` the rank counts strictly larger values instead. Equal
    values share a rank. Rows with a null value get a null rank.
    ``distinct_values`` may pass an exact count of distinct values the caller
    already has, which chooses the path without another job.
    """
    if distinct_values is None:
        # Read twice below (histogram and join back): computed once.
        df = materialize(df)
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    if distinct_values is None:
        hist, small = _staged_size(hist)
    else:
        small = distinct_values <= SINGLE_TASK_ROWS
    ranks = prefix_totals(hist, [key], F.col("_cnt"), small=small).select(
        value, (F.col("_before") + 1).cast("long").alias(rank), F.col("_total").cast("long").alias(total), "_cnt"
    )
    if small:
        # At most SINGLE_TASK_ROWS distinct values (checked): broadcasting them is bounded.
        return df.join(F.broadcast(ranks.drop("_cnt")), value, "left")
    hot = ranks.where(F.col("_cnt") * tasks(df) > F.col(total)).select(value)
    return split_hot_join(df, ranks.drop("_cnt"), value, how="left", hot=hot)
