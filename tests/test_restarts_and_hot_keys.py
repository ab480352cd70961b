"""Stops in the middle of a write, very long fields, and many or missing hot keys. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from spendscope.operators.joins import frequent_keys, split_hot_join
from spendscope.plans import warehouse
from spendscope.plans.warehouse import append_by_name
from spendscope.session import run_dir, write_once
from spendscope.sources.csv_io import write_csv


def rows_per_task(joined):
    return [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]


def test_rows_without_a_key_and_every_hot_key_are_spread(spark):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "64"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        small = spark.range(100).select(F.col("id").alias("k"), F.lit("v").alias("v"))
        half = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 90).alias("k"))
        assert max(rows_per_task(split_hot_join(half, small, "k", how="left"))) < 800
        forty = spark.range(8000).select("id", (F.col("id") % 40).alias("k"))
        assert frequent_keys(forty, "k").count() == 40
        assert max(rows_per_task(split_hot_join(forty, small, "k"))) < 400
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_write_that_stopped_anywhere_is_made_again(spark):
    """Made up for the test: one attempt that stopped before its commit, one that stopped within it."""
    path = run_dir(spark, "stopped")[len("file:") :]
    os.makedirs(f"{path}/attempt=a/_temporary/0/task_1")
    spark.range(3).write.parquet(f"{path}/attempt=b")
    os.rename(f"{path}/attempt=b/_SUCCESS", f"{path}/attempt=b/_not_yet")
    first = write_once(spark.range(10), path)
    assert write_once(spark.range(11), path) == first
    assert spark.read.parquet(first).count() == 10


def test_a_repeated_append_adds_nothing(spark):
    base = run_dir(spark, "append")
    spark.sql(f"CREATE TABLE repeated_append (id BIGINT) USING parquet LOCATION '{base}/table'")
    for _ in range(2):
        append_by_name(spark, spark.range(5), "repeated_append", {}, f"{base}/staging")
    assert spark.table("repeated_append").count() == 5
    spark.sql("DROP TABLE repeated_append")


def test_an_append_that_stopped_within_its_commit_is_completed(spark, monkeypatch):
    """Made up for the test: the append stops before its marker, and one of its files never arrived."""
    base = run_dir(spark, "append")[len("file:") :]
    spark.sql(f"CREATE TABLE stopped_append (id BIGINT, name STRING) USING parquet LOCATION '{base}/table'")
    spark.sql("INSERT INTO stopped_append VALUES (1, 'a'), (1, 'a')")
    batch = spark.range(0, 40, numPartitions=4).selectExpr("id div 4 as id", "if(id < 8, 'a', null) as name")
    write = warehouse.write_once

    def stop(df, path, **options):
        if path.endswith("-appended"):
            raise KeyboardInterrupt
        return write(df, path, **options)

    before = set(os.listdir(f"{base}/table"))
    monkeypatch.setattr(warehouse, "write_once", stop)
    with pytest.raises(KeyboardInterrupt):
        append_by_name(spark, batch, "stopped_append", {}, f"{base}/staging")
    monkeypatch.undo()
    part = sorted(f for f in set(os.listdir(f"{base}/table")) - before if f.startswith("part-"))[0]
    os.rename(f"{base}/table/{part}", f"{base}/{part}")
    for _ in range(2):
        append_by_name(spark, batch, "stopped_append", {}, f"{base}/staging")
        spark.catalog.refreshTable("stopped_append")
        got = sorted((r.id, r.name or "") for r in spark.table("stopped_append").collect())
        assert got == sorted([(1, "a")] * 2 + [(i // 4, "a" if i < 8 else "") for i in range(40)])
    spark.sql("DROP TABLE stopped_append")


def test_no_chunk_without_rows(spark):
    path = run_dir(spark, "chunks")
    write_csv(spark.range(0, 100, numPartitions=4).where("id >= 50"), path, max_rows=20)
    counts = spark.read.text(path).groupBy(F.col("_metadata.file_name")).count().select("count").collect()
    assert counts and all(2 <= r[0] <= 21 for r in counts)
