"""Portfolio reports over the spend base, the value segments and the raw fact.

Every report that needs the owning customer first collapses the transaction
rows per account (and report key), so the join to the dimensions moves one row
per account and key instead of one per transaction. Windows are only ever
partitioned by keys whose groups are small by construction (an account's
months, a state's merchant codes, a merchant's statuses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import (
    label_norm,
    merchant_trim,
    money_sum,
    month_start,
    not_duplicate_batch,
    ratio6,
    spend_category,
    status_norm,
    tile_score,
    zip_region,
)
from spendscope.operators.joins import frequent_keys, split_hot_join
from spendscope.operators.ranking import rank_values, running_total
from spendscope.plans import rfm
from spendscope.plans.cashback import Portfolio
from spendscope.plans.rfm import RFM_METRICS_CTE
from spendscope.plans.spend import SPEND_ROWS_SQL, Spend, owned_accounts
from spendscope.schema import DEFAULT_AS_OF, TOTAL


def _customer_spend(spend: Spend) -> DataFrame:
    """customer_id -> total spend and transactions of the window (customers with spend)."""
    return (
        spend.by_account()
        .groupBy("customer_id")
        .agg(F.sum("spend").alias("_spend"), F.sum("transactions").alias("_tx"))
    )


def account_activity_by_cohort(spend: Spend) -> DataFrame:
    """Share of each account-opening year's accounts active in each month of the window."""
    cohorts = spend.accounts.select("account_id", F.year("account_start_date").alias("cohort_year"))
    active = (
        spend.by_account(month_start("trnx_date").alias("month"))
        .select("account_id", "month")
        .join(cohorts, "account_id")
        .groupBy("cohort_year", "month")
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    sizes = sizes.withColumnRenamed("cohort_year", "_cy")
    return active.join(sizes, active["cohort_year"].eqNullSafe(sizes["_cy"])).select(
        "cohort_year",
        "month",
        "active_accounts",
        "cohort_accounts",
        ratio6("active_accounts", "cohort_accounts").alias("active_share"),
    )


def busiest_account(fact: DataFrame) -> DataFrame:
    """One row: the account with the most distinct fact ids (ties to the smallest id)."""
    return (
        fact.where(F.col("account_id").isNotNull())
        .select("account_id", "id")
        .dropDuplicates(["id"])
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_ids"))
        .orderBy(F.desc("_ids"), F.asc("account_id"))
        .limit(1)
        .select("account_id")
    )


def account_history(fact: DataFrame, account_id: str | None = None) -> DataFrame:
    """One account's distinct transactions in date order with a running amount.

    The running amount is a distributed prefix sum, so even an account holding a
    large share of all rows is spread over every task.
    """
    if account_id is None:
        rows = fact.join(F.broadcast(busiest_account(fact)), "account_id", "left_semi")
    else:
        rows = fact.where(F.col("account_id") == F.lit(account_id))
    rows = rows.select(
        "id", "trnx_date", "trx_timestamp", "trnx_amt", "merchant_code", "status"
    ).dropDuplicates(["id"])
    out = running_total(
        rows, [F.col("trnx_date").asc_nulls_first(), F.col("id").asc()], "trnx_amt", "running_amount"
    )
    return out.select(
        "id",
        "trnx_date",
        "trx_timestamp",
        "trnx_amt",
        "merchant_code",
        "status",
        F.col("running_amount").cast(TOTAL).alias("running_amount"),
    )


def account_spend_trend(spend: Spend) -> DataFrame:
    """Monthly spend per account, change from its previous active month, running total.

    The window is partitioned by account over at most one row per month.
    """
    monthly = spend.by_account(month_start("trnx_date").alias("month"))
    w = Window.partitionBy("account_id").orderBy("month")
    return monthly.select(
        "account_id",
        "month",
        F.col("transactions").cast("long").alias("transactions"),
        F.col("spend").cast(TOTAL).alias("spend"),
        (F.col("spend") - F.lag("spend").over(w)).cast(TOTAL).alias("change"),
        F.sum("spend").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(TOTAL).alias("running_spend"),
    )


def age_band(age: F.Column) -> F.Column:
    """'21-29', '30-39', ..., '70+' for ages 21 to 120; 'unknown' otherwise."""
    return (
        F.when(age.between(21, 29), "21-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .when(age.between(50, 59), "50-59")
        .when(age.between(60, 69), "60-69")
        .when(age.between(70, 120), "70+")
        .otherwise("unknown")
    )


def age_band_spend(spend: Spend) -> DataFrame:
    """Customers, active customers and spend by age band and marital status."""
    per = _customer_spend(spend)
    return (
        spend.customers.select(
            "customer_id",
            age_band(F.col("customer_age")).alias("band"),
            F.lower(F.trim("marital_status")).alias("marital_status"),
        )
        .join(per, "customer_id", "left")
        .groupBy("band", "marital_status")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("_spend").alias("active_customers"),
            money_sum("_spend").alias("spend"),
        )
    )


def lapsed_customers(spend: Spend, gap_days: int = 90) -> DataFrame:
    """Customers whose latest spend (no lower date bound) is more than ``gap_days`` old."""
    lifetime = Spend(
        spend.fact, spend.accounts, spend.customers, as_of=spend.as_of, lower_bound=False, dedupe=spend.dedupe
    )
    per = lifetime.by_account().groupBy("customer_id").agg(
        F.max("last_date").alias("last_trnx_date"), F.sum("spend").alias("_spend")
    )
    days = F.datediff(F.lit(spend.as_of).cast("date"), F.col("last_trnx_date"))
    return per.where(days > gap_days).select(
        "customer_id",
        "last_trnx_date",
        days.cast("int").alias("days_since_last"),
        F.col("_spend").cast(TOTAL).alias("lifetime_spend"),
    )


def product_mix_by_segment(portfolio: Portfolio) -> DataFrame:
    """Customers, accounts and spend per value segment and account product."""
    spend = portfolio.spend
    per_account = spend.by_account().select("account_id", "spend")
    accounts = (
        owned_accounts(spend.accounts, spend.customers)
        .join(spend.accounts.select("account_id", "product_code"), "account_id")
        .join(portfolio.segments, "customer_id")
        .join(per_account, "account_id", "left")
    )
    return accounts.groupBy("segment", "product_code").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("accounts"),
        money_sum("spend").alias("spend"),
    )


def credit_utilization(fact: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Latest carried balance per account against its product's credit line.

    The latest row is a max over (timestamp, id) structs: partially aggregated
    per task, so a hot account costs nothing extra and copies need no
    de-duplication.
    """
    latest = (
        fact.where(
            F.col("account_id").isNotNull()
            & F.col("trx_timestamp").isNotNull()
            & F.col("previous_balance").isNotNull()
        )
        .groupBy("account_id")
        .agg(F.max(F.struct("trx_timestamp", "id", "previous_balance")).alias("_latest"))
    )
    return (
        accounts.select("account_id", "product_code")
        .join(latest, "account_id")
        .join(products.select("product_code", "credit_line"), "product_code", "left")
        .select(
            "account_id",
            "product_code",
            F.col("_latest.previous_balance").alias("latest_balance"),
            "credit_line",
            ratio6(F.col("_latest.previous_balance"), F.col("credit_line")).alias("utilization"),
        )
    )


def spend_deciles(portfolio: Portfolio, tiles: int = 10) -> DataFrame:
    """Customers, spend and spend share per monetary decile (ties share a decile)."""
    m = portfolio.metrics.select("customer_id", "monetary")
    ranked = rank_values(m, "monetary", rank="_rank", total="_n")
    per = ranked.groupBy(tile_score("_rank", "_n", tiles).alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("_spend")
    )
    total = F.sum("_spend").over(Window.partitionBy())  # at most `tiles` rows
    return per.select(
        "decile", "customers", F.col("_spend").cast(TOTAL).alias("spend"), ratio6("_spend", total).alias("share")
    )


def multi_account_customers(spend: Spend) -> DataFrame:
    """Customers holding two or more accounts, with product variety and window spend."""
    holdings = (
        spend.accounts.where(F.col("customer_id").isNotNull())
        .join(spend.customers.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("accounts"), F.countDistinct("product_code").alias("products"))
        .where(F.col("accounts") >= 2)
    )
    return holdings.join(_customer_spend(spend), "customer_id", "left").select(
        "customer_id", "accounts", "products", F.coalesce("_spend", F.lit(0)).cast(TOTAL).alias("spend")
    )


def _matched_rows(spend: Spend, extra_filter: F.Column, *cols: str) -> DataFrame:
    """Distinct dated fact rows (any date) whose account and customer exist, pre-filtered."""
    return (
        spend.fact.where(F.col("trnx_date").isNotNull() & F.col("account_id").isNotNull() & extra_filter)
        .select("id", "account_id", *cols)
        .dropDuplicates(["id"])
    )


def chargeback_exposure(spend: Spend) -> DataFrame:
    """Chargebacks against approved spend per account product and month."""
    st = status_norm("status")
    rows = _matched_rows(
        spend,
        st.isin("CHARGEBACK_PROCESSED", "APPROVED"),
        month_start("trnx_date").alias("month"),
        st.alias("_st"),
        "trnx_amt",
    )
    is_cb = F.col("_st") == "CHARGEBACK_PROCESSED"
    per_account = rows.groupBy("account_id", "month").agg(
        F.sum(is_cb.cast("long")).alias("_cb"),
        F.sum(F.when(is_cb, F.col("trnx_amt"))).alias("_cb_amt"),
        F.sum(F.when(~is_cb, F.col("trnx_amt"))).alias("_ap_amt"),
    )
    products = spend.accounts.select("account_id", "product_code")
    per = (
        per_account.join(spend.owners(), "account_id")
        .join(products, "account_id")
        .groupBy("product_code", "month")
        .agg(F.sum("_cb").alias("_cb"), money_sum("_cb_amt").alias("_cb_amt"), money_sum("_ap_amt").alias("_ap_amt"))
    )
    return per.select(
        "product_code",
        "month",
        F.col("_cb").cast("long").alias("chargebacks"),
        F.col("_cb_amt").alias("chargeback_amount"),
        F.col("_ap_amt").alias("approved_amount"),
        ratio6("_cb_amt", "_ap_amt").alias("ratio"),
    )


def segment_migration(spend: Spend, before_as_of: str = "2025-07-24") -> DataFrame:
    """Customer counts per (segment before, segment after) between two windows."""
    before = Portfolio(
        Spend(spend.fact, spend.accounts, spend.customers, as_of=before_as_of, dedupe=spend.dedupe)
    ).segments.withColumnRenamed("segment", "segment_before")
    after = Portfolio(spend).segments.withColumnRenamed("segment", "segment_after")
    return (
        before.join(after, "customer_id")
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def resent_transactions(fact: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more row ids, with approved copies and amount drift."""
    rows = (
        fact.where(F.col("trnx_id").isNotNull())
        .select("id", "trnx_id", "trnx_amt", "status")
        .dropDuplicates(["id"])
    )
    return (
        rows.groupBy("trnx_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum((status_norm("status") == "APPROVED").cast("long")).alias("approved_copies"),
            F.min("id").alias("first_id"),
            F.countDistinct("trnx_amt").alias("_amounts"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "trnx_id",
            "copies",
            F.coalesce("approved_copies", F.lit(0)).cast("long").alias("approved_copies"),
            "first_id",
            (F.col("_amounts") > 1).alias("amount_differs"),
        )
    )


def geo_segments(portfolio: Portfolio) -> DataFrame:
    """Customers and spend per segment by country, state and city with rollup subtotals."""
    spend = portfolio.spend
    per = _customer_spend(spend)
    cust = (
        spend.customers.select(
            "customer_id",
            label_norm("country").alias("country"),
            label_norm("state").alias("state"),
            label_norm("city").alias("city"),
        )
        .join(portfolio.segments, "customer_id")
        .join(per, "customer_id", "left")
    )
    out = cust.rollup("segment", "country", "state", "city").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("_spend").alias("spend"),
        F.grouping_id().alias("_gid"),
    )
    return out.select(
        "segment", "country", "state", "city", F.bit_count("_gid").cast("int").alias("level"), "customers", "spend"
    )


def rfm_segment_matrix(portfolio: Portfolio) -> DataFrame:
    """Customers and monetary value in each (R, F, M) score cell, with the cell's segment."""
    s = portfolio.scores
    return (
        s.groupBy("r_score", "f_score", "m_score")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(TOTAL).alias("monetary"))
        .withColumn("segment", rfm.segment_of(s, portfolio.high_min))
    )


def monthly_category_spend(spend: Spend) -> DataFrame:
    """Approved spend, transactions and customers per calendar month and category (all dates)."""
    allspan = Spend(spend.fact, spend.accounts, spend.customers, windowed=False, dedupe=spend.dedupe)
    return (
        allspan.by_account(month_start("trnx_date").alias("month"), "category")
        .groupBy("month", "category")
        .agg(
            F.sum("transactions").cast("long").alias("transactions"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("spend").cast(TOTAL).alias("spend"),
        )
    )


def merchant_status_mix(fact: DataFrame) -> DataFrame:
    """Counts, amounts and shares per merchant code and status over all distinct rows."""
    rows = fact.select(
        "id",
        merchant_trim("merchant_code").alias("merchant_code"),
        status_norm("status").alias("status"),
        "trnx_amt",
    ).dropDuplicates(["id"])
    per = rows.groupBy("merchant_code", "status").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("trnx_amt").alias("amount")
    )
    # A merchant's statuses are a handful of rows: the per-merchant window is small.
    merchant_total = F.sum("transactions").over(Window.partitionBy("merchant_code"))
    return per.select("merchant_code", "status", "transactions", "amount", ratio6("transactions", merchant_total).alias("share"))


def revenue_proxy_by_month(spend: Spend) -> DataFrame:
    """Monthly fees + interest revenue proxy with credits shown, all dates, no duplicates."""
    rows = _matched_rows(
        spend,
        not_duplicate_batch("status"),
        month_start("trnx_date").alias("month"),
        "fees",
        "interest",
        "credits",
    )
    zero = F.lit(0)
    per_account = rows.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce("fees", zero)).alias("_fees"),
        F.sum(F.coalesce("interest", zero)).alias("_int"),
        F.sum(F.coalesce("credits", zero)).alias("_cred"),
    )
    per = (
        per_account.join(spend.owners(), "account_id")
        .groupBy("month")
        .agg(
            F.sum("_n").cast("long").alias("transactions"),
            money_sum("_fees").alias("fees"),
            money_sum("_int").alias("interest"),
            money_sum("_cred").alias("credits"),
        )
    )
    return per.withColumn("revenue", (F.col("fees") + F.col("interest")).cast(TOTAL))


def top_customers_by_spend(portfolio: Portfolio, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest window spend (a top-k report)."""
    top = (
        portfolio.metrics.orderBy(F.desc("monetary"), F.asc("customer_id"))
        .limit(n)
        .select("customer_id", "monetary", "frequency", "recency_days")
    )
    # At most n rows: numbering them in one window is bounded.
    w = Window.orderBy(F.desc("monetary"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "monetary", "frequency", "recency_days")


def top_merchants_by_state(spend: Spend, k: int = 3) -> DataFrame:
    """For each customer state, the ``k`` merchant codes with the largest window spend."""
    states = spend.customers.select("customer_id", label_norm("state").alias("state"))
    per = (
        spend.by_account("merchant_code")
        .join(states, "customer_id")
        .groupBy("state", "merchant_code")
        .agg(F.sum("spend").alias("_spend"), F.sum("transactions").alias("_tx"))
    )
    w = Window.partitionBy("state").orderBy(F.desc("_spend"), F.asc("merchant_code"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "state",
            "rank",
            "merchant_code",
            F.col("_spend").cast(TOTAL).alias("spend"),
            F.col("_tx").cast("long").alias("transactions"),
        )
    )


def customer_spend_profile(portfolio: Portfolio) -> DataFrame:
    """Per customer: accounts, active accounts, spend per category, first and last spend date."""
    spend = portfolio.spend
    base = portfolio.base
    per = base.groupBy("customer_id").agg(
        F.countDistinct("account_id").alias("active_accounts"),
        *[
            money_sum(F.when(F.col("category") == c, F.col("spend"))).alias(f"{c}_spend")
            for c in ("shopping", "travel", "other")
        ],
        F.min("first_date").alias("first_spend_date"),
        F.max("last_date").alias("last_spend_date"),
    )
    held = (
        spend.accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    zero = F.lit(0).cast(TOTAL)
    return (
        spend.customers.select("customer_id")
        .join(held, "customer_id", "left")
        .join(per, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
            F.coalesce("active_accounts", F.lit(0)).cast("long").alias("active_accounts"),
            F.coalesce("shopping_spend", zero).alias("shopping_spend"),
            F.coalesce("travel_spend", zero).alias("travel_spend"),
            F.coalesce("other_spend", zero).alias("other_spend"),
            "first_spend_date",
            "last_spend_date",
        )
    )


def location_region_spend(spend: Spend) -> DataFrame:
    """Window spend by the transaction ZIP's region and category."""
    rows = spend.rows("location_zipcode").withColumn("region", zip_region("location_zipcode"))
    return (
        spend.by_account("region", "category", rows=rows)
        .groupBy("region", "category")
        .agg(
            F.sum("transactions").cast("long").alias("transactions"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("spend").cast(TOTAL).alias("spend"),
        )
    )


def product_code_drift(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """How often the product code copied onto a transaction differs from its account's."""
    per_account = (
        fact.where(F.col("account_id").isNotNull())
        .select("id", "account_id", F.col("product_code").alias("fact_product_code"))
        .dropDuplicates(["id"])
        .groupBy("account_id", "fact_product_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    acct = accounts.select("account_id", F.col("product_code").alias("account_product_code"))
    per = (
        per_account.join(acct, "account_id")
        .groupBy("account_product_code", "fact_product_code")
        .agg(F.sum("_n").cast("long").alias("transactions"), F.countDistinct("account_id").alias("accounts"))
    )
    same = F.coalesce(F.col("account_product_code") == F.col("fact_product_code"), F.lit(False))
    return per.withColumn("matches", same)


def timestamp_date_mismatch(fact: DataFrame) -> DataFrame:
    """Transactions whose timestamp falls on another calendar day than their date."""
    ts_day = F.to_date("trx_timestamp")
    return (
        fact.where(F.col("trnx_date").isNotNull() & F.col("trx_timestamp").isNotNull() & (ts_day != F.col("trnx_date")))
        .select("id", "account_id", "trnx_date", "trx_timestamp")
        .dropDuplicates(["id"])
        .withColumn("day_gap", F.datediff(F.to_date("trx_timestamp"), F.col("trnx_date")).cast("int"))
    )


def txn_outside_account_life(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions dated before their account opened or after it closed."""
    rows = (
        fact.where(F.col("trnx_date").isNotNull() & F.col("account_id").isNotNull())
        .select("id", "account_id", "trnx_date")
        .dropDuplicates(["id"])
    )
    life = accounts.select("account_id", "account_start_date", "account_end_date")
    hot = frequent_keys(fact.select("account_id"), "account_id")
    joined = split_hot_join(rows, life, "account_id", hot=hot)
    issue = (
        F.when(
            F.col("account_start_date").isNotNull() & (F.col("account_start_date") > F.col("trnx_date")),
            "before_open",
        ).when(F.col("account_end_date").isNotNull() & (F.col("account_end_date") < F.col("trnx_date")), "after_close")
    )
    return (
        joined.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("id", "account_id", "trnx_date", "account_start_date", "account_end_date", "issue")
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for the reports above.
_W = "WITH " + SPEND_ROWS_SQL.format(as_of=DEFAULT_AS_OF)
_R = "WITH " + RFM_METRICS_CTE
_ALL_DATES = SPEND_ROWS_SQL.format(as_of="9999-12-31").replace(
    "AND trnx_date > DATE '9999-12-31' - INTERVAL 12 MONTH\n          AND trnx_date <= DATE '9999-12-31'",
    "AND trnx_date IS NOT NULL",
)
_NO_LOWER = SPEND_ROWS_SQL.format(as_of=DEFAULT_AS_OF).replace(
    f"AND trnx_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 12 MONTH\n          ", ""
)
_CUST_SPEND = """,
cust_spend AS (SELECT customer_id, sum(trnx_amt) AS spend FROM spend GROUP BY customer_id)"""

ACCOUNT_ACTIVITY_BY_COHORT_SQL = (
    _W
    + """,
cohorts AS (SELECT account_id, CAST(year(account_start_date) AS INTEGER) AS cohort_year FROM dim_accounts),
active AS (
  SELECT c.cohort_year, CAST(date_trunc('month', s.trnx_date) AS DATE) AS month,
         count(DISTINCT s.account_id) AS active_accounts
  FROM spend s JOIN cohorts c ON s.account_id = c.account_id GROUP BY ALL
),
sizes AS (SELECT cohort_year, count(*) AS cohort_accounts FROM cohorts GROUP BY cohort_year)
SELECT a.cohort_year, a.month, a.active_accounts, z.cohort_accounts,
       round(a.active_accounts / z.cohort_accounts, 6) AS active_share
FROM active a JOIN sizes z ON a.cohort_year IS NOT DISTINCT FROM z.cohort_year"""
)

ACCOUNT_HISTORY_LOOKUP_SQL = """
WITH rows AS (SELECT DISTINCT id, account_id, trnx_date, trx_timestamp, trnx_amt, merchant_code, status
              FROM fact_transactions WHERE account_id IS NOT NULL),
busiest AS (SELECT account_id FROM rows GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1)
SELECT id, trnx_date, trx_timestamp, trnx_amt, merchant_code, status,
       CAST(sum(coalesce(trnx_amt, 0)) OVER (ORDER BY trnx_date NULLS FIRST, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_amount
FROM rows WHERE account_id = (SELECT account_id FROM busiest)
"""

ACCOUNT_SPEND_TREND_SQL = (
    _W
    + """,
monthly AS (
  SELECT account_id, CAST(date_trunc('month', trnx_date) AS DATE) AS month, count(*) AS transactions,
         sum(trnx_amt) AS spend
  FROM spend GROUP BY ALL
)
SELECT account_id, month, transactions, CAST(spend AS DECIMAL(18,2)) AS spend,
       CAST(spend - lag(spend) OVER (PARTITION BY account_id ORDER BY month) AS DECIMAL(18,2)) AS change,
       CAST(sum(spend) OVER (PARTITION BY account_id ORDER BY month) AS DECIMAL(18,2)) AS running_spend
FROM monthly"""
)

AGE_BAND_SPEND_SQL = (
    _W
    + _CUST_SPEND
    + """
SELECT CASE WHEN customer_age BETWEEN 21 AND 29 THEN '21-29' WHEN customer_age BETWEEN 30 AND 39 THEN '30-39'
            WHEN customer_age BETWEEN 40 AND 49 THEN '40-49' WHEN customer_age BETWEEN 50 AND 59 THEN '50-59'
            WHEN customer_age BETWEEN 60 AND 69 THEN '60-69' WHEN customer_age BETWEEN 70 AND 120 THEN '70+'
            ELSE 'unknown' END AS band,
       lower(trim(marital_status)) AS marital_status,
       count(*) AS customers, count(s.spend) AS active_customers,
       CAST(coalesce(sum(s.spend), 0) AS DECIMAL(18,2)) AS spend
FROM dim_customers c LEFT JOIN cust_spend s ON c.customer_id = s.customer_id
GROUP BY ALL"""
)

LAPSED_CUSTOMERS_SQL = (
    "WITH "
    + _NO_LOWER
    + f"""
SELECT customer_id, max(trnx_date) AS last_trnx_date,
       CAST(DATE '{DEFAULT_AS_OF}' - max(trnx_date) AS INTEGER) AS days_since_last,
       CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS lifetime_spend
FROM spend GROUP BY customer_id
HAVING DATE '{DEFAULT_AS_OF}' - max(trnx_date) > 90"""
)

PRODUCT_MIX_BY_SEGMENT_SQL = (
    _R
    + """,
acct_spend AS (SELECT account_id, sum(trnx_amt) AS spend FROM spend GROUP BY account_id)
SELECT g.segment, a.product_code, count(DISTINCT a.customer_id) AS customers, count(*) AS accounts,
       CAST(coalesce(sum(s.spend), 0) AS DECIMAL(18,2)) AS spend
FROM dim_accounts a JOIN segments g ON a.customer_id = g.customer_id
LEFT JOIN acct_spend s ON a.account_id = s.account_id
GROUP BY ALL"""
)

CREDIT_UTILIZATION_SQL = """
WITH ranked AS (
  SELECT account_id, previous_balance,
         row_number() OVER (PARTITION BY account_id ORDER BY trx_timestamp DESC, id DESC) AS rn
  FROM fact_transactions
  WHERE account_id IS NOT NULL AND trx_timestamp IS NOT NULL AND previous_balance IS NOT NULL
)
SELECT a.account_id, a.product_code, r.previous_balance AS latest_balance, p.credit_line,
       CASE WHEN p.credit_line IS NULL OR p.credit_line = 0 THEN NULL
            ELSE round(CAST(r.previous_balance AS DOUBLE) / CAST(p.credit_line AS DOUBLE), 6) END AS utilization
FROM dim_accounts a JOIN ranked r ON a.account_id = r.account_id AND r.rn = 1
LEFT JOIN dim_products p ON a.product_code = p.product_code
"""

SPEND_DECILES_SQL = (
    _R
    + """,
d AS (SELECT monetary, CAST(1 + (10 * (rank() OVER (ORDER BY monetary) - 1)) // count(*) OVER () AS INTEGER) AS decile
      FROM metrics)
SELECT decile, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(18,2)) AS spend,
       CASE WHEN sum(sum(monetary)) OVER () = 0 THEN NULL
            ELSE round(CAST(sum(monetary) AS DOUBLE) / CAST(sum(sum(monetary)) OVER () AS DOUBLE), 6) END AS share
FROM d GROUP BY decile"""
)

MULTI_ACCOUNT_CUSTOMERS_SQL = (
    _W
    + _CUST_SPEND
    + """,
holdings AS (
  SELECT a.customer_id, count(*) AS accounts, count(DISTINCT a.product_code) AS products
  FROM dim_accounts a WHERE a.customer_id IN (SELECT customer_id FROM dim_customers)
  GROUP BY a.customer_id HAVING count(*) >= 2
)
SELECT h.customer_id, h.accounts, h.products, CAST(coalesce(s.spend, 0) AS DECIMAL(18,2)) AS spend
FROM holdings h LEFT JOIN cust_spend s ON h.customer_id = s.customer_id"""
)

_MATCHED = """
WITH matched AS (
  SELECT DISTINCT f.id, f.account_id, a.product_code AS account_product, f.trnx_date, f.trnx_amt,
         upper(trim(f.status)) AS st, f.status, f.fees, f.interest, f.credits
  FROM fact_transactions f JOIN dim_accounts a ON f.account_id = a.account_id
  JOIN dim_customers c ON a.customer_id = c.customer_id
  WHERE f.trnx_date IS NOT NULL
)"""

CHARGEBACK_EXPOSURE_SQL = (
    _MATCHED
    + """,
per AS (
  SELECT account_product AS product_code, CAST(date_trunc('month', trnx_date) AS DATE) AS month,
         count(*) FILTER (WHERE st = 'CHARGEBACK_PROCESSED') AS chargebacks,
         CAST(coalesce(sum(trnx_amt) FILTER (WHERE st = 'CHARGEBACK_PROCESSED'), 0) AS DECIMAL(18,2)) AS chargeback_amount,
         CAST(coalesce(sum(trnx_amt) FILTER (WHERE st = 'APPROVED'), 0) AS DECIMAL(18,2)) AS approved_amount
  FROM matched WHERE st IN ('CHARGEBACK_PROCESSED', 'APPROVED') GROUP BY ALL
)
SELECT *, CASE WHEN approved_amount = 0 THEN NULL
               ELSE round(CAST(chargeback_amount AS DOUBLE) / CAST(approved_amount AS DOUBLE), 6) END AS ratio
FROM per"""
)

REVENUE_PROXY_BY_MONTH_SQL = (
    _MATCHED
    + """
SELECT CAST(date_trunc('month', trnx_date) AS DATE) AS month, count(*) AS transactions,
       CAST(sum(coalesce(fees, 0)) AS DECIMAL(18,2)) AS fees,
       CAST(sum(coalesce(interest, 0)) AS DECIMAL(18,2)) AS interest,
       CAST(sum(coalesce(credits, 0)) AS DECIMAL(18,2)) AS credits,
       CAST(sum(coalesce(fees, 0)) + sum(coalesce(interest, 0)) AS DECIMAL(18,2)) AS revenue
FROM matched WHERE st IS NULL OR st <> 'DUPLICATE_BATCH' GROUP BY ALL"""
)

RESENT_TRANSACTIONS_SQL = """
WITH rows AS (SELECT DISTINCT id, trnx_id, trnx_amt, status FROM fact_transactions WHERE trnx_id IS NOT NULL)
SELECT trnx_id, count(*) AS copies,
       count(*) FILTER (WHERE upper(trim(status)) = 'APPROVED') AS approved_copies,
       min(id) AS first_id, count(DISTINCT trnx_amt) > 1 AS amount_differs
FROM rows GROUP BY trnx_id HAVING count(*) >= 2
"""

GEO_SEGMENTS_SQL = (
    _R
    + """,
cust_spend AS (SELECT customer_id, sum(trnx_amt) AS spend FROM spend GROUP BY customer_id),
c AS (
  SELECT g.segment, upper(nfc_normalize(trim(c.country))) AS country, upper(nfc_normalize(trim(c.state))) AS state,
         upper(nfc_normalize(trim(c.city))) AS city, s.spend
  FROM dim_customers c JOIN segments g ON c.customer_id = g.customer_id
  LEFT JOIN cust_spend s ON c.customer_id = s.customer_id
)
SELECT segment, country, state, city,
       CAST(bit_count(grouping(segment, country, state, city)) AS INTEGER) AS level,
       count(*) AS customers, CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) AS spend
FROM c GROUP BY ROLLUP (segment, country, state, city)"""
)

RFM_SEGMENT_MATRIX_SQL = (
    _R
    + """
SELECT r_score, f_score, m_score, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(18,2)) AS monetary,
       CASE WHEN r_score + f_score + m_score >= 10 THEN 'high' ELSE 'low' END AS segment
FROM scores GROUP BY ALL"""
)

MONTHLY_CATEGORY_SPEND_SQL = (
    "WITH "
    + _ALL_DATES
    + """
SELECT CAST(date_trunc('month', trnx_date) AS DATE) AS month, category, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS spend
FROM spend GROUP BY ALL"""
)

MERCHANT_STATUS_MIX_SQL = """
WITH rows AS (SELECT DISTINCT id, trim(merchant_code) AS merchant_code, upper(trim(status)) AS status, trnx_amt
              FROM fact_transactions),
per AS (SELECT merchant_code, status, count(*) AS transactions,
               CAST(coalesce(sum(trnx_amt), 0) AS DECIMAL(18,2)) AS amount
        FROM rows GROUP BY ALL)
SELECT *, round(transactions / sum(transactions) OVER (PARTITION BY merchant_code), 6) AS share FROM per
"""

TOP_CUSTOMERS_BY_SPEND_SQL = (
    _R
    + """
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank,
       customer_id, monetary, frequency, recency_days
FROM metrics ORDER BY monetary DESC, customer_id LIMIT 100"""
)

TOP_MERCHANTS_BY_STATE_SQL = (
    _W
    + """,
per AS (
  SELECT upper(nfc_normalize(trim(c.state))) AS state, s.merchant_code, sum(s.trnx_amt) AS spend, count(*) AS tx
  FROM spend s JOIN dim_customers c ON s.customer_id = c.customer_id GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY spend DESC, merchant_code) AS INTEGER) AS rank
      FROM per)
SELECT state, rank, merchant_code, CAST(spend AS DECIMAL(18,2)) AS spend, tx AS transactions FROM r WHERE rank <= 3"""
)

CUSTOMER_SPEND_PROFILE_SQL = (
    _W
    + """,
per AS (
  SELECT customer_id, count(DISTINCT account_id) AS active_accounts,
         sum(trnx_amt) FILTER (WHERE category = 'shopping') AS shopping,
         sum(trnx_amt) FILTER (WHERE category = 'travel') AS travel,
         sum(trnx_amt) FILTER (WHERE category = 'other') AS other,
         min(trnx_date) AS first_d, max(trnx_date) AS last_d
  FROM spend GROUP BY customer_id
),
held AS (SELECT customer_id, count(*) AS accounts FROM dim_accounts GROUP BY customer_id)
SELECT c.customer_id, coalesce(h.accounts, 0) AS accounts, coalesce(p.active_accounts, 0) AS active_accounts,
       CAST(coalesce(p.shopping, 0) AS DECIMAL(18,2)) AS shopping_spend,
       CAST(coalesce(p.travel, 0) AS DECIMAL(18,2)) AS travel_spend,
       CAST(coalesce(p.other, 0) AS DECIMAL(18,2)) AS other_spend,
       p.first_d AS first_spend_date, p.last_d AS last_spend_date
FROM dim_customers c LEFT JOIN held h ON c.customer_id = h.customer_id
LEFT JOIN per p ON c.customer_id = p.customer_id"""
)

LOCATION_REGION_SPEND_SQL = (
    _W.replace(
        "SELECT f.id, f.account_id, a.customer_id, f.trnx_date, f.trnx_amt, f.merchant_code,",
        "SELECT f.id, f.account_id, a.customer_id, f.trnx_date, f.trnx_amt, f.merchant_code, f.location_zipcode,",
    ).replace(
        "trim(merchant_code) AS merchant_code\n",
        "trim(merchant_code) AS merchant_code, location_zipcode\n",
    )
    + """,
z AS (SELECT *, CASE WHEN regexp_full_match(substr(location_zipcode, 1, 5), '[0-9]{5}')
                     THEN CAST(substr(location_zipcode, 1, 5) AS INTEGER) END AS zip FROM spend)
SELECT CASE WHEN zip BETWEEN 10001 AND 10483 THEN 'NY' WHEN zip BETWEEN 27001 AND 27800 THEN 'NC'
            WHEN zip BETWEEN 75001 AND 75999 THEN 'TX' WHEN zip BETWEEN 1001 AND 2200 THEN 'MA'
            WHEN zip BETWEEN 85001 AND 85500 THEN 'AZ' ELSE 'other' END AS region,
       category, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS spend
FROM z GROUP BY ALL"""
)

PRODUCT_CODE_DRIFT_SQL = """
WITH rows AS (SELECT DISTINCT id, account_id, product_code FROM fact_transactions)
SELECT a.product_code AS account_product_code, r.product_code AS fact_product_code,
       count(*) AS transactions, count(DISTINCT r.account_id) AS accounts,
       coalesce(a.product_code = r.product_code, false) AS matches
FROM rows r JOIN dim_accounts a ON r.account_id = a.account_id
GROUP BY ALL
"""

TIMESTAMP_DATE_MISMATCH_SQL = """
SELECT DISTINCT id, account_id, trnx_date, trx_timestamp,
       CAST(CAST(trx_timestamp AS DATE) - trnx_date AS INTEGER) AS day_gap
FROM fact_transactions
WHERE trnx_date IS NOT NULL AND trx_timestamp IS NOT NULL AND CAST(trx_timestamp AS DATE) <> trnx_date
"""

TXN_OUTSIDE_ACCOUNT_LIFE_SQL = """
WITH rows AS (SELECT DISTINCT id, account_id, trnx_date FROM fact_transactions WHERE trnx_date IS NOT NULL),
j AS (
  SELECT r.id, r.account_id, r.trnx_date, a.account_start_date, a.account_end_date,
         CASE WHEN a.account_start_date IS NOT NULL AND a.account_start_date > r.trnx_date THEN 'before_open'
              WHEN a.account_end_date IS NOT NULL AND a.account_end_date < r.trnx_date THEN 'after_close' END AS issue
  FROM rows r JOIN dim_accounts a ON r.account_id = a.account_id
)
SELECT * FROM j WHERE issue IS NOT NULL
"""


def transactions_per_account(
    fact: DataFrame, accounts: DataFrame, hot: list[str] | None = None, spread: DataFrame | None = None
) -> DataFrame:
    """Per account: owner and number of distinct fact ids (0 when none).

    Meant for a fact and accounts bucketed alike on account_id: the sort-merge
    join (hinted, so a small side is not broadcast instead) and the per-account
    count then run inside each bucket without an exchange. A bucket is read by
    one task, so an account holding a large share of the rows would make its
    bucket's task that large: the accounts in ``hot`` (a short list, such as the
    most frequent keys) are left out of the bucketed join and counted from
    ``spread``, a plain read of the same fact files that Spark splits over all
    tasks (see ``spread_account_counts``).
    """
    if not hot:
        return bucketed_account_counts(fact, accounts, [])
    return bucketed_account_counts(fact, accounts, hot).unionByName(spread_account_counts(spread, accounts, hot))


def bucketed_account_counts(fact: DataFrame, accounts: DataFrame, exclude: list[str]) -> DataFrame:
    """Per account not in ``exclude``: owner and distinct fact ids, through the bucketed join.

    Filters keep the bucketing, so this part moves no data; with the fact
    sorted by account within buckets, Parquet statistics skip the row groups
    that hold only excluded accounts.
    """
    acc = accounts.select("account_id", "customer_id")
    rows = fact.select("account_id", "id")
    if exclude:
        acc = acc.where(F.col("account_id").isNull() | ~F.col("account_id").isin(*exclude))
        rows = rows.where(~F.col("account_id").isin(*exclude))
    joined = acc.join(rows.hint("shuffle_merge"), "account_id", "left")
    return joined.groupBy("account_id", "customer_id").agg(F.countDistinct("id").alias("transactions"))


def spread_account_counts(fact: DataFrame, accounts: DataFrame, hot: list[str]) -> DataFrame:
    """Per account in ``hot``: owner and distinct fact ids, with the work spread over all tasks.

    Distinct (account, id) pairs are combined map-side and shuffled on both
    columns, so one account's ids land on every task; only one count per hot
    account (at most ``len(hot)`` rows) is then joined to the account rows.
    """
    ids = fact.where(F.col("account_id").isin(*hot) & F.col("id").isNotNull()).select("account_id", "id").distinct()
    counts = ids.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    acc = accounts.where(F.col("account_id").isin(*hot)).select("account_id", "customer_id").distinct()
    # One row per hot account: broadcasting the counts is bounded by the hot list.
    return acc.join(F.broadcast(counts), "account_id", "left").select(
        "account_id", "customer_id", F.coalesce("_n", F.lit(0)).cast("long").alias("transactions")
    )