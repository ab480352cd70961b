"""Synthetic card transactions generated from the account and customer tables.

Two passes feed the fact:

- per account: every account gets 5 to 15 rows (from a hash of its number),
  with dates in bursts inside one 30-day block;
- fixed: exactly R rows dealt over all accounts with a stride key
  ``(stride * n) % A + 1`` on the accounts numbered 1..A in id order.

Both are stateless, distributed projections of ``spark.range`` or an explode,
with every random draw a seeded hash of its row key, so the same inputs and
parameters always give the same rows at any partitioning. ``h(x)`` below is
one fixed seeded hash of text to a non-negative integer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.hashing import cents_between, hash32, uniform, uuid_from
from spendscope.operators.ranking import number_rows, prefix_totals
from spendscope.schema import BALANCE, FACT_CORE, MERCHANT_DESCRIPTIONS, MONEY

SEED = "spendscope"
NOW = "2026-01-24 12:00:00"
FIRST_DAY = "2024-12-01"
MINUTES_PER_YEAR = 525_600
ROWS_PER_TASK = 2_000_000
BROADCAST_ACCOUNTS = 200_000

GENERATED_COLUMNS = ["seq_n"] + [f.name for f in FACT_CORE.fields if f.name != "id"]


def h(seed: str, text: Column) -> Column:
    return hash32(seed, "h", text)


def owned(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts inner-joined to customers on customer_id."""
    return accounts.select("account_id", "account_number", "product_code", "customer_id").join(
        customers.select("customer_id"), "customer_id"
    )


def _status(n: Column) -> Column:
    return (
        F.when(F.pmod(n, F.lit(50)) == 0, "DUPLICATE_BATCH")
        .when(F.pmod(n, F.lit(20)) == 0, "CHARGEBACK_PROCESSED")
        .when(F.pmod(n, F.lit(5)) == 0, "DECLINED")
        .otherwise("APPROVED")
    )


def _zip(seed: str, key: Column, n: Column) -> Column:
    r = uniform(seed, "zip", key)
    pick = F.pmod(n, F.lit(5))
    return (
        F.when(pick == 0, F.floor(F.lit(10001) + r * 483).cast("string"))
        .when(pick == 1, F.floor(F.lit(27001) + r * 800).cast("string"))
        .when(pick == 2, F.floor(F.lit(75001) + r * 999).cast("string"))
        .when(pick == 3, F.concat(F.lit("0"), F.floor(F.lit(1001) + r * 1200).cast("string")))
        .otherwise(F.floor(F.lit(85001) + r * 500).cast("string"))
    )


def _rows(seed: str, now: str, pass_name: str, n: Column, day_offset: Column) -> list[Column]:
    """The transaction columns for series value ``n`` on the current account row."""
    key = F.concat_ws(":", F.lit(pass_name), F.col("account_id"), n.cast("string"))
    code_index = F.pmod(n, F.lit(16))
    zero = F.lit(0).cast(MONEY)
    return [
        n.cast("long").alias("seq_n"),
        F.col("account_id"),
        F.col("product_code"),
        (F.lit(9135) + code_index).cast("string").alias("merchant_code"),
        F.element_at(F.array(*[F.lit(d) for d in MERCHANT_DESCRIPTIONS]), (code_index + 1).cast("int")).alias(
            "merchant_code_description"
        ),
        F.concat(
            F.lit("37"), F.lpad(h(seed, F.concat(F.col("account_number"), n.cast("string"))).cast("string"), 13, "0")
        ).alias("credit_card_number"),
        uuid_from(seed, "trnx_id", key).alias("trnx_id"),
        cents_between(seed, "amount", key, 1000, 150000, "decimal(10,2)").alias("trnx_amt"),
        F.date_add(F.lit(FIRST_DAY).cast("date"), day_offset.cast("int")).alias("trnx_date"),
        (F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(0), F.pmod(n, F.lit(MINUTES_PER_YEAR)).cast("int"))).alias(
            "trx_timestamp"
        ),
        _zip(seed, key, n).alias("location_zipcode"),
        F.concat(
            F.lit("192.168."), F.pmod(n, F.lit(255)).cast("string"), F.lit("."), F.pmod(n * 7, F.lit(255)).cast("string")
        ).alias("ip_address"),
        F.lit("Credit_card").alias("credit_line"),
        F.when(F.pmod(n, F.lit(10)) == 0, F.lit(39).cast(MONEY)).otherwise(zero).alias("fees"),
        F.when(F.pmod(n, F.lit(8)) == 0, cents_between(seed, "interest", key, 0, 5000, "decimal(10,2)"))
        .otherwise(zero)
        .alias("interest"),
        F.when(F.pmod(n, F.lit(4)) == 0, cents_between(seed, "credits", key, 0, 20000, "decimal(10,2)"))
        .otherwise(zero)
        .alias("credits"),
        cents_between(seed, "balance", key, 0, 300000, "decimal(12,2)").cast(BALANCE).alias("previous_balance"),
        _status(n).alias("status"),
    ]


def pass_one_counts(accounts: DataFrame, customers: DataFrame, lo: int = 5, hi: int = 15, seed: str = SEED) -> DataFrame:
    """Owned accounts that get pass-1 rows, with ``_h`` (hash of the number) and ``_k``
    = ``lo + _h % (hi - lo + 1)``, their row count. Accounts without a number get none."""
    base = owned(accounts, customers).withColumn("_h", h(seed, F.col("account_number")))
    return base.withColumn("_k", F.lit(lo) + F.pmod(F.col("_h"), F.lit(hi - lo + 1))).where(F.col("_k") >= 1)


def expand_pass_one(counted: DataFrame, seed: str = SEED, now: str = NOW, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Rows n = 1.._k of every counted account, plus ``extra`` columns (which may use ``_n``)."""
    expanded = counted.withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k").cast("long"))))
    n = F.col("_n")
    parity = h(seed, F.concat(F.col("account_number"), n.cast("string")))
    day = F.when(F.pmod(parity, F.lit(2)) == 0, F.pmod(h(seed, n.cast("string")), F.lit(14))).otherwise(
        F.lit(15) + F.pmod(h(seed, n.cast("string")), F.lit(15))
    )
    offset = F.lit(30) * F.pmod(F.col("_h"), F.lit(14)) + day
    return expanded.select(*_rows(seed, now, "pass1", n, offset), *extra)


def transactions_per_account(
    accounts: DataFrame, customers: DataFrame, lo: int = 5, hi: int = 15, seed: str = SEED, now: str = NOW
) -> DataFrame:
    """Pass 1: ``lo + h(account_number) % (hi - lo + 1)`` rows per account.

    An account's rows all lie in block ``h(account_number) % 14``; within it a
    row falls in days 0-13 when ``h(account_number || n)`` is even, else 15-29.
    Accounts without a number get no rows.
    """
    return expand_pass_one(pass_one_counts(accounts, customers, lo, hi, seed), seed, now)


def transactions_fixed(
    accounts: DataFrame,
    customers: DataFrame,
    rows: int = 800_000,
    stride: int = 17,
    seed: str = SEED,
    now: str = NOW,
) -> DataFrame:
    """Pass 2: exactly ``rows`` rows; row n goes to the account numbered ``(stride*n) % A + 1``.

    Fails when ``stride`` and the account count A share a factor (some
    accounts would get no rows and others twice their share). Block and parity
    of the date come from one hash g = h(account_number || n): even blocks use
    days 0-13, odd blocks days 15-29. An account without a number is hashed by its id.
    """
    numbered = number_rows(owned(accounts, customers), ["account_id"], out="_idx").withColumn(
        "account_number", F.coalesce("account_number", "account_id")
    )
    a = numbered.count()
    if a == 0:
        raise ValueError("no accounts with a known customer to deal rows to")
    if math.gcd(stride, a) != 1:
        raise ValueError(f"stride {stride} shares a factor with the account count {a}")
    spark = numbered.sparkSession
    # The series drives the work: at least one partition per core, and about
    # ROWS_PER_TASK rows per task beyond that.
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    series = spark.range(1, rows + 1, numPartitions=parts).select(
        F.col("id").alias("_n"), (F.pmod(F.col("id") * stride, F.lit(a)) + 1).alias("_idx")
    )
    # Keys are dealt evenly (every account gets rows // A or rows // A + 1 rows), so a
    # shuffle join is balanced; up to BROADCAST_ACCOUNTS accounts (counted above) are
    # broadcast instead, keeping the series partitions as they are.
    accounts_side = F.broadcast(numbered) if a <= BROADCAST_ACCOUNTS else numbered
    dealt = series.join(accounts_side, "_idx")
    n = F.col("_n")
    g = h(seed, F.concat(F.col("account_number"), n.cast("string")))
    day = F.when(F.pmod(g, F.lit(2)) == 0, F.pmod(h(seed, n.cast("string")), F.lit(14))).otherwise(
        F.lit(15) + F.pmod(h(seed, n.cast("string")), F.lit(15))
    )
    offset = F.lit(30) * F.pmod(g, F.lit(14)) + day
    return dealt.select(*_rows(seed, now, "pass2", n, offset))


def populate_fact(
    spark,
    accounts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    target: str,
    quarantine: str,
    rows: int = 800_000,
    stride: int = 17,
    seed: str = SEED,
    now: str = NOW,
    start_id: int = 0,
) -> DataFrame:
    """Build the fact from both passes, check it, and write it month-partitioned to ``target``.

    Ids continue from ``start_id``: pass-1 rows in (account_id, seq_n) order,
    then pass-2 rows in seq_n order. Before writing, the key and foreign-key
    checks run on the generated rows; rows failing a foreign key (an account or
    product unknown to the dimensions) are written to ``quarantine`` with the
    check and left out. Generation is a pure function of the dimensions and
    parameters, so a rerun writes the same table again into a new ``target``
    instead of adding to an existing one. Returns the written rows.
    """
    from spendscope.operators.integrity import key_violations, orphan_values
    from spendscope.operators.layout import write_by_month
    from spendscope.session import materialize

    # Pass-1 ids in (account_id, seq_n) order without numbering the rows: every
    # account's row count is known before expanding, so an account's first id
    # follows the running total of the counts of the accounts before it (one row
    # per account), and its rows take the next _k ids in seq_n order.
    counted = pass_one_counts(accounts, customers, seed=seed)
    placed = prefix_totals(counted, ["account_id", "account_number", "customer_id", "product_code"], F.col("_k"))
    p = int(counted.agg(F.sum("_k")).first()[0] or 0)
    pass1 = expand_pass_one(placed, seed, now, extra=((F.lit(start_id) + F.col("_before") + F.col("_n")).alias("id"),))
    pass2 = transactions_fixed(accounts, customers, rows, stride, seed, now)
    columns = [f.name for f in FACT_CORE.fields]
    generated = materialize(
        pass1.select(*columns).unionByName(pass2.withColumn("id", F.lit(start_id + p) + F.col("seq_n")).select(*columns))
    )
    if key_violations(generated, "fact_transactions", "id").limit(1).count():
        raise ValueError("generated ids are not unique and non-null")
    # Every row has its account's id and product, so the foreign keys are checked on the accounts and the
    # few unknown product codes travel to the rows.
    unknown = orphan_values(accounts, "product_code", products, "product_code").select(
        F.col("_fk").alias("product_code"), F.lit("foreign_key:product_code").alias("check_name")
    )
    flagged = materialize(generated.join(unknown, "product_code", "left"))
    flagged.where(F.col("check_name").isNotNull()).write.parquet(quarantine)
    write_by_month(flagged.where(F.col("check_name").isNull()).select(*columns), target)
    return spark.read.parquet(target).select(*columns)
