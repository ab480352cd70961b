"""Synthetic customers and accounts from one number series, written as two tables.

Customer n (1..N) gets: age 21 + n % 55 with a birth date that many years
before ``today``; marital status by n % 3; state and city by n % 5; a phone
``+1-555-`` plus the first four digits of 1000 + n % 50000 (so five-digit values
are cut, leaving 9,000 distinct numbers); an e-mail from n; a ZIP from
10001 + n % 80000. Each customer owns one account: number ``ACCT-`` plus n in 8
digits or more, type by n % 2, product by n % 100 (40/25/22/13 percent), opened
30 + n % 700 days before ``today``, still open.

One DataFrame carries both rows with matching keys; the customers are written
before the accounts that refer to them. Generation is a pure function of n,
the seed and the date, so a rerun writes the same tables again into new
folders instead of failing on existing keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.hashing import uuid_from
from spendscope.schema import ACCOUNTS, CUSTOMERS, MARITAL_STATUSES, PRODUCT_WEIGHTS, STATE_CITIES

SEED = "spendscope"
TODAY = "2026-01-24"
MAX_ACCOUNTS = 10**15 - 1  # account numbers have at most 20 characters


def _pick(index, values) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def product_for(n: F.Column) -> F.Column:
    """Product code by n % 100 over the cumulative weights."""
    bucket = F.pmod(n, F.lit(100))
    out = None
    for bound, code in PRODUCT_WEIGHTS:
        out = F.when(bucket < bound, F.lit(code)) if out is None else out.when(bucket < bound, F.lit(code))
    return out.cast("int")


def account_number(n: F.Column) -> F.Column:
    """``ACCT-`` and n in 8 digits, or as many as it has."""
    return F.format_string("ACCT-%08d", n)


def customer_account_rows(spark: SparkSession, n: int, seed: str = SEED, today: str = TODAY) -> DataFrame:
    """One row per series value 1..n holding both the customer and its account."""
    if not 1 <= n <= MAX_ACCOUNTS:
        raise ValueError(f"between 1 and {MAX_ACCOUNTS} customers can be generated, not {n}")
    day = F.lit(today).cast("date")
    num = F.col("id")
    age = F.lit(21) + F.pmod(num, F.lit(55))
    geo = F.pmod(num, F.lit(5))
    return spark.range(1, n + 1).select(
        uuid_from(seed, "customer", num).alias("customer_id"),
        uuid_from(seed, "account", num).alias("account_id"),
        age.cast("int").alias("customer_age"),
        _pick(F.pmod(num, F.lit(3)), MARITAL_STATUSES).alias("marital_status"),
        F.concat(F.lit("+1-555-"), F.lpad((F.lit(1000) + F.pmod(num, F.lit(50000))).cast("string"), 4, "0")).alias(
            "customer_contact_no"
        ),
        F.concat(F.lit("user_"), num.cast("string"), F.lit("@example.com")).alias("customer_email"),
        F.add_months(day, (F.lit(-12) * age).cast("int")).alias("customer_birthdate"),
        _pick(geo, [s for s, _ in STATE_CITIES]).alias("state"),
        _pick(geo, [c for _, c in STATE_CITIES]).alias("city"),
        F.lit("United States").alias("country"),
        F.lpad((F.lit(10001) + F.pmod(num, F.lit(80000))).cast("string"), 5, "0").alias("zipcode"),
        product_for(num).alias("product_code"),
        account_number(num).alias("account_number"),
        F.when(F.pmod(num, F.lit(2)) == 0, F.lit("Credit Card")).otherwise(F.lit("Checking")).alias("account_type"),
        F.date_sub(day, (F.lit(30) + F.pmod(num, F.lit(700))).cast("int")).alias("account_start_date"),
        F.lit(None).cast("date").alias("account_end_date"),
    )


def write_dimensions(rows: DataFrame, customers_path: str, accounts_path: str) -> None:
    """Write customers, then their accounts (parents first), each to a new folder."""
    rows.select(*CUSTOMERS.fieldNames()).write.parquet(customers_path)
    rows.select(*ACCOUNTS.fieldNames()).write.parquet(accounts_path)
