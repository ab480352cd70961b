"""CSV writes read back exactly; layouts keep every row and serve their access paths."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import jobs
from spendscope.operators import layout
from spendscope.operators.joins import frequent_keys
from spendscope.plans import reports
from spendscope.schema import FACT
from spendscope.sources import csv_io
from spendscope.sources.tables import read_table


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_csv_export_reads_back_exactly(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert same_multiset(jobs.export_fact_csv(spark, path), read_table(spark, path, "fact_transactions"))


def test_customer_csv_round_trip(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    assert same_multiset(jobs.csv_round_trip(spark, path), read_table(spark, path, "dim_customers"))


def test_tricky_text_survives_csv(spark, tmp_path):
    # Made-up rows for the test: leading zeros, quotes and commas, padding, empty text, null, line breaks.
    rows = [("01001", 'a"b,c'), ("  padded ", ""), (None, "x"), ("ünïcode", "  "), ("two\nlines", "cr\r\nlf")]
    df = spark.createDataFrame(rows, "zip string, text string")
    csv_io.write_csv(df, str(tmp_path / "t"))
    back = csv_io.read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_split_caps_rows_and_keeps_all(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    summary = jobs.split_fact_csv(spark, path, max_rows=1000).collect()
    total = read_table(spark, path, "fact_transactions").count()
    assert len(summary) == len({r.file_name for r in summary}) > 1
    assert all(1 <= r.data_rows <= 1000 and r.header_ok for r in summary)
    assert sum(r.data_rows for r in summary) == total


def test_split_ten_rows_cap_four(spark, tmp_path):
    df = spark.range(10).select(F.col("id").cast("long").alias("id")).repartition(2)
    csv_io.write_csv(df, str(tmp_path / "s"), max_rows=4)
    summary = csv_io.file_summary(spark, str(tmp_path / "s"), df.schema).collect()
    assert all(r.header_ok and r.data_rows <= 4 for r in summary)
    assert sum(r.data_rows for r in summary) == 10


def test_header_check_on_files_read_in_many_splits(spark, tmp_path):
    df = spark.range(3000).select(F.col("id").cast("long").alias("id")).repartition(3)
    csv_io.write_csv(df, str(tmp_path / "m"), max_rows=1200)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        summary = csv_io.file_summary(spark, str(tmp_path / "m"), df.schema).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(summary) == len({r.file_name for r in summary}) >= 3
    assert all(r.header_ok for r in summary)
    assert sum(r.data_rows for r in summary) == 3000


def test_header_with_other_text_is_reported(spark, tmp_path):
    folder = tmp_path / "q"
    folder.mkdir()
    (folder / "a.csv").write_text("id\n1\n2\n")
    (folder / "b.csv").write_text('"id"\n3\n')  # same column name, quoted: not the header as written
    summary = {r.file_name: r for r in csv_io.file_summary(spark, str(folder), T.StructType([T.StructField("id", T.LongType())])).collect()}
    assert (summary["a.csv"].header_ok, summary["a.csv"].data_rows) == (True, 2)
    assert (summary["b.csv"].header_ok, summary["b.csv"].data_rows) == (False, 1)


def test_month_layout_prunes_partitions(spark, data_dir, tmp_path):
    path = os.path.join(data_dir, "odd")
    fact = read_table(spark, path, "fact_transactions")
    out = str(tmp_path / "by_month")
    layout.write_by_month(fact, out)
    back = spark.read.parquet(out)
    assert same_multiset(back.drop("trnx_month").select(*fact.columns), fact)
    q = back.where(F.col("trnx_month") == F.lit("2025-03-01").cast("date"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trnx_month" in plan
    assert q.count() == fact.where(F.trunc("trnx_date", "month") == F.lit("2025-03-01").cast("date")).count()


def test_month_layout_counts(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    counts = jobs.layout_by_month(spark, path)
    assert counts.agg(F.sum("row_count")).first()[0] == read_table(spark, path, "fact_transactions").count()


def _distinct_ids_per_account(fact):
    return {r.account_id: r.n for r in fact.groupBy("account_id").agg(F.countDistinct("id").alias("n")).collect()}


def test_bucketed_join_moves_no_data(spark, data_dir, tmp_path):
    path = os.path.join(data_dir, "odd")
    fact = read_table(spark, path, "fact_transactions")
    accounts = [r.account_id for r in read_table(spark, path, "dim_accounts").collect()]
    want = _distinct_ids_per_account(fact)
    got = {r.account_id: r.transactions for r in jobs.layout_bucketed(spark, path, buckets=8).collect()}
    assert len(got) == len(accounts)
    assert all(got[a] == want.get(a, 0) for a in accounts)

    fact_t = layout.write_bucketed(fact, str(tmp_path / "fact"), "account_id", 8, ["account_id", "trnx_date"])
    acct_t = layout.write_bucketed(read_table(spark, path, "dim_accounts"), str(tmp_path / "acct"), "account_id", 8)
    hot = [a for a in accounts if a is not None][:3]
    joined = reports.bucketed_account_counts(spark.table(fact_t), spark.table(acct_t), hot)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    part = {r.account_id: r.transactions for r in joined.collect()}
    assert set(part) == {a for a in accounts if a not in hot}
    assert all(part[a] == want.get(a, 0) for a in part)


def test_hot_account_is_counted_on_all_tasks(spark, tmp_path):
    # Made-up accounts: "hot" holds 1,200 of 3,000 rows (a third and more), with every id sent twice.
    rows = [("hot", i) for i in range(1200)] * 2 + [(f"a{i % 40:02d}", 10_000 + i) for i in range(1800)]
    fact = spark.createDataFrame(rows, "account_id string, id long")
    accounts = spark.createDataFrame([("hot", "c0")] + [(f"a{i:02d}", f"c{i}") for i in range(40)] + [("idle", "c9")], "account_id string, customer_id string")
    fact_t = layout.write_bucketed(fact, str(tmp_path / "fact"), "account_id", 4, ["account_id"])
    acct_t = layout.write_bucketed(accounts, str(tmp_path / "acct"), "account_id", 4)
    spread = spark.read.parquet(str(tmp_path / "fact"))
    hot = [r.account_id for r in frequent_keys(spark.table(fact_t).select("account_id"), "account_id").collect()]
    assert hot == ["hot"]
    out = reports.transactions_per_account(spark.table(fact_t), spark.table(acct_t), hot=hot, spread=spread)
    got = {r.account_id: r.transactions for r in out.collect()}
    assert got["hot"] == 1200 and got["idle"] == 0 and len(got) == 42
    assert all(got[f"a{i:02d}"] == 45 for i in range(40))
    hot_part = reports.spread_account_counts(spread, spark.table(acct_t), hot)
    plan = hot_part._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(account_id" in plan and ", id" in plan


def test_clustered_layout_keeps_rows(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    counts = {r.product_code: r.row_count for r in jobs.layout_clustered(spark, path).collect()}
    fact = read_table(spark, path, "fact_transactions")
    want = {r.product_code: r["count"] for r in fact.groupBy("product_code").count().collect()}
    assert counts == want


def test_interleaved_layout_skips_files_for_either_column(spark, tmp_path):
    # Made up: 4 products, one of them with half of the rows, and 500 ZIP codes, independent of each other.
    rows = spark.range(40_000).selectExpr(
        "id", "element_at(array(101, 101, 101, 102, 103, 104), cast(pmod(hash(id), 6) + 1 as int)) as product", "lpad(pmod(xxhash64(id), 500), 5, '0') as zip"
    ).union(spark.sql("select -1L, null, null"))
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        layout.write_interleaved(rows, str(tmp_path / "fact"), ["product", "zip"], "id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    written = spark.read.parquet(str(tmp_path / "fact"))
    assert written.columns == rows.columns and written.exceptAll(rows).isEmpty() and written.count() == rows.count()
    files = layout.file_ranges(written, ["product", "zip"]).collect()
    assert len(files) > 50
    for product, most in ((101, 0.6), (102, 0.3), (103, 0.3), (104, 0.3)):
        assert sum(f.product_from <= product <= f.product_to for f in files) <= most * len(files)
    read = [sum(f.zip_from <= f"{z:05d}" <= f.zip_to for f in files) for z in range(500)]
    assert sum(read) / len(read) <= 0.2 * len(files)


def test_interleaved_layout_keeps_rows(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    files = jobs.layout_interleaved(spark, path).collect()
    assert sum(f.row_count for f in files) == read_table(spark, path, "fact_transactions").count()
