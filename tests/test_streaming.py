"""Streaming jobs, fed file by file and restarted midway, end equal to the batch result."""

import os

from pyspark.sql import functions as F

from compare import assert_same
from spendscope import jobs
from spendscope.sources.tables import read_table
from spendscope.streaming import daily_spend


def feed(parts, source, start, stop_after):
    query = start()
    for i, part in enumerate(parts):
        part.write.parquet(f"{source}/arrival={i:04d}")
        query.processAllAvailable()
        if i == stop_after:
            query.stop()
            query = start()
    query.processAllAvailable()
    query.stop()


def test_daily_spend_stream(spark, data_dir, tmp_path):
    path = os.path.join(data_dir, "odd")
    fact = read_table(spark, path, "fact_transactions")
    batches = sorted(r.batch_no for r in fact.select("batch_no").distinct().collect())
    parts = [fact.where(F.col("batch_no") == b) for b in batches]
    source, output, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    fact.limit(0).write.parquet(f"{source}/arrival=init")
    feed(parts, source, lambda: daily_spend.start_daily_category_spend(spark, source, output, ck), stop_after=4)
    assert spark.conf.get(daily_spend.PROVIDER_KEY) == daily_spend.ROCKSDB_PROVIDER
    assert_same(daily_spend.latest_result(spark, output), path, daily_spend.DAILY_CATEGORY_SPEND_SQL)


def test_files_that_arrived_together_are_one_batch(spark, sf0001, tmp_path):
    fact = read_table(spark, sf0001, "fact_transactions")
    source, output = str(tmp_path / "src"), str(tmp_path / "out")
    fact.repartition(4).write.parquet(f"{source}/arrival=0")
    query = daily_spend.start_daily_category_spend(spark, source, output, str(tmp_path / "ck"))
    query.processAllAvailable()
    query.stop()
    assert len(os.listdir(output)) == 1
    assert_same(daily_spend.latest_result(spark, output), sf0001, daily_spend.DAILY_CATEGORY_SPEND_SQL)
