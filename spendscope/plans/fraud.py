"""Screening card transactions for patterns that fraud leaves behind.

Every rule looks back from a transaction over a limited time on the same account. An
account is therefore cut into spans of time, and each span also receives the end of
the one before, as far back as the longest rule looks. So no task has to hold a busy
account's whole history, and every transaction still sees all that it is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import is_approved, merchant_trim, not_duplicate_batch, zip_region

MINUTE = 60_000_000

#: How many times the longest look-back a span lasts; more means fewer repeated rows and longer spans.
SPANS = 4


def _micros(c: str) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's zone."""
    minutes = F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * MINUTE + (F.extract(F.lit("SECOND"), F.col(c)) * 1_000_000).cast("long")


def card_fraud_alerts(
    fact: DataFrame, jump_minutes: int = 60, repeat_hours: int = 24, series_minutes: int = 60, series_rows: int = 5
) -> DataFrame:
    """Transactions to review: id, account_id, trx_timestamp, jump, repeated_charge, recent.

    ``jump``: the account's previous transaction lies at most ``jump_minutes`` back and in another known
    region. ``repeated_charge``: an approved charge equals an earlier approved one of at most
    ``repeat_hours`` before in merchant code and amount. ``recent``: the account's transactions of the last
    ``series_minutes``, this one included; ``series_rows`` or more make an alert. Rows without account or
    timestamp and those of duplicate batches are left out; copies of an id count once.
    """
    reach = MINUTE * max(jump_minutes, repeat_hours * 60, series_minutes)
    rows = (
        fact.where(F.col("account_id").isNotNull() & F.col("trx_timestamp").isNotNull() & not_duplicate_batch())
        .select(
            "id",
            "account_id",
            "trx_timestamp",
            _micros("trx_timestamp").alias("at"),
            zip_region().alias("region"),
            merchant_trim().alias("merchant"),
            F.when(is_approved() & (F.col("trnx_amt") > 0), F.col("trnx_amt")).alias("charged"),
        )
        .dropDuplicates(["id"])
    )
    own = F.floor(F.col("at") / (SPANS * reach))
    seen_by = F.array_distinct(F.array(own, F.floor((F.col("at") + reach) / (SPANS * reach))))
    spans = rows.withColumn("own", own).withColumn("span", F.explode(seen_by))

    account = Window.partitionBy("account_id", "span")
    ordered = account.orderBy("at", "id")
    before = account.orderBy("at").rangeBetween(Window.unboundedPreceding, -series_minutes * MINUTE - 1)
    alike = Window.partitionBy("account_id", "span", "merchant", "charged").orderBy("at", "id")
    last_region = F.lag("region").over(ordered)
    jump = (
        (F.col("at") - F.lag("at").over(ordered) <= jump_minutes * MINUTE)
        & (F.col("region") != "other")
        & (last_region != "other")
        & (F.col("region") != last_region)
    )
    repeated = (
        F.col("merchant").isNotNull()
        & F.col("charged").isNotNull()
        & (F.col("at") - F.lag("at").over(alike) <= repeat_hours * 60 * MINUTE)
    )
    return (
        spans.select(
            "*",
            F.coalesce(jump, F.lit(False)).alias("jump"),
            F.coalesce(repeated, F.lit(False)).alias("repeated_charge"),
            (F.row_number().over(ordered) - F.count(F.lit(1)).over(before)).cast("long").alias("recent"),
        )
        .where((F.col("span") == F.col("own")) & (F.col("jump") | F.col("repeated_charge") | (F.col("recent") >= series_rows)))
        .select("id", "account_id", "trx_timestamp", "jump", "repeated_charge", "recent")
    )


# Reference SQL: every transaction compared with all earlier ones of its account.
CARD_FRAUD_ALERTS_SQL = """
WITH z AS (
  SELECT DISTINCT id, account_id, trx_timestamp AS t, trim(merchant_code) AS m, trnx_amt AS amt,
         coalesce(upper(trim(status)) = 'APPROVED', false) AS ok,
         CASE WHEN regexp_full_match(substr(location_zipcode, 1, 5), '[0-9]{5}')
              THEN CAST(substr(location_zipcode, 1, 5) AS INTEGER) END AS zip
  FROM fact_transactions
  WHERE account_id IS NOT NULL AND trx_timestamp IS NOT NULL
    AND coalesce(upper(trim(status)), '') <> 'DUPLICATE_BATCH'
),
f AS (SELECT *, CASE WHEN zip BETWEEN 10001 AND 10483 THEN 'NY' WHEN zip BETWEEN 27001 AND 27800 THEN 'NC'
                     WHEN zip BETWEEN 75001 AND 75999 THEN 'TX' WHEN zip BETWEEN 1001 AND 2200 THEN 'MA'
                     WHEN zip BETWEEN 85001 AND 85500 THEN 'AZ' END AS region FROM z),
earlier AS (
  SELECT a.id,
         arg_max(coalesce(b.region <> a.region, false) AND b.t >= a.t - INTERVAL 60 MINUTE, (b.t, b.id)) AS jump,
         bool_or(a.ok AND b.ok AND a.amt > 0 AND coalesce(a.m = b.m AND a.amt = b.amt, false)) AS repeated,
         count(*) FILTER (WHERE b.t >= a.t - INTERVAL 60 MINUTE) AS n
  FROM f a JOIN f b ON a.account_id = b.account_id AND b.t >= a.t - INTERVAL 24 HOUR
                   AND (b.t < a.t OR b.t = a.t AND b.id < a.id)
  GROUP BY a.id
)
SELECT f.id, f.account_id, f.t AS trx_timestamp, coalesce(e.jump, false) AS jump,
       coalesce(e.repeated, false) AS repeated_charge, coalesce(e.n, 0) + 1 AS recent
FROM f LEFT JOIN earlier e ON f.id = e.id
WHERE e.jump OR e.repeated OR e.n >= 4
"""
