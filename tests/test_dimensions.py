"""Generated customers and accounts follow their rules (counts worked out by arithmetic)."""

import os

import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.operators.integrity import key_violations, orphan_rows
from spendscope.plans import dimensions


def counts(df, col):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_thirty_thousand_customers(spark):
    rows = dimensions.customer_account_rows(spark, 30000)
    ages = rows.agg(F.min("customer_age"), F.max("customer_age")).first()
    assert tuple(ages) == (21, 75)
    assert set(counts(rows, "marital_status").values()) == {10000}
    assert set(counts(rows, "state").values()) == {6000}
    assert rows.select("customer_contact_no").distinct().count() == 9000
    assert counts(rows, "product_code") == {101: 12000, 102: 7500, 103: 3900, 104: 6600}
    age_days = rows.select(F.datediff(F.lit(dimensions.TODAY).cast("date"), "account_start_date").alias("d"))
    assert tuple(age_days.agg(F.min("d"), F.max("d")).first()) == (30, 729)
    assert rows.select("account_number").distinct().count() == 30000
    assert rows.where(F.col("account_end_date").isNotNull()).count() == 0


def test_birth_date_of_leap_day(spark):
    df = spark.createDataFrame([("2024-02-29",)], "d string").select(F.add_months(F.col("d").cast("date"), -12).alias("x"))
    assert str(df.first().x) == "2023-02-28"


def test_too_many_customers_rejected(spark):
    with pytest.raises(ValueError):
        dimensions.customer_account_rows(spark, dimensions.MAX_ACCOUNTS + 1)


def test_generated_tables_hold_their_keys(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    customers = jobs.generate_customers(spark, path)
    accounts = jobs.generate_accounts(spark, path)
    n = spark.read.parquet(f"{path}/dim_customers.parquet").count()
    assert customers.count() == accounts.count() == n
    assert key_violations(customers, "c", "customer_id").count() == 0
    assert key_violations(accounts, "a", "account_id").count() == 0
    # Keys match across the two tables because both come from one seeded row set.
    assert orphan_rows(accounts, "customer_id", customers, "customer_id").count() == 0


def test_account_numbers_grow_beyond_eight_digits(spark):
    numbers = spark.range(99_999_999, 100_000_002).select(dimensions.account_number(F.col("id")))
    assert [r[0] for r in numbers.collect()] == ["ACCT-99999999", "ACCT-100000000", "ACCT-100000001"]
    assert len(f"ACCT-{dimensions.MAX_ACCOUNTS}") == 20
