"""What a cashback offer on shopping and travel would cost and how much it would give away.

The offer pays ``rate`` of eligible spend. Its *cost* is the rate times all
eligible spend of the trailing window; the *cannibalized* part is the rate
times the eligible spend of customers who already spend heavily (the top fifth
by eligible spend), money the bank would pay without buying new spend. No
uplift is modelled. Amounts are summed exactly and rounded once to cents,
halves away from zero.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import cents, money_sum, ratio6
from spendscope.plans import rfm
from spendscope.plans.rfm import RFM_METRICS_CTE
from spendscope.plans.spend import SPEND_ROWS_SQL, Spend
from spendscope.schema import DEFAULT_AS_OF, DEFAULT_RATE, ELIGIBLE_CATEGORIES, TOTAL
from spendscope.session import materialize


def _rate(rate) -> F.Column:
    return F.lit(Decimal(str(rate))).cast("decimal(6,4)")


class Portfolio:
    """The customer-level pieces of one trailing window, each computed once on first use."""

    def __init__(self, spend: Spend, tiles: int = 5, high_min: int = rfm.HIGH_VALUE_MIN):
        self.spend = spend
        self.tiles = tiles
        self.high_min = high_min

    @cached_property
    def base(self) -> DataFrame:
        return rfm.account_category_base(self.spend)

    @cached_property
    def metrics(self) -> DataFrame:
        return rfm.rfm_metrics(self.base, self.spend.as_of)

    @cached_property
    def scores(self) -> DataFrame:
        return materialize(rfm.rfm_scores(self.metrics, self.tiles))

    @cached_property
    def segments(self) -> DataFrame:
        return rfm.value_segments(self.spend.customers, self.scores, self.high_min)

    @cached_property
    def eligible(self) -> DataFrame:
        return rfm.eligible_by_customer(self.base)

    @cached_property
    def heavy(self) -> DataFrame:
        return materialize(rfm.heavy_spenders(self.eligible, self.tiles))

    def eligible_labelled(self) -> DataFrame:
        """Eligible spend per customer and category with segment and heavy flag."""
        return (
            self.eligible.join(self.segments, "customer_id")
            .join(self.heavy.select("customer_id", "heavy"), "customer_id", "left")
            .withColumn("heavy", F.coalesce("heavy", F.lit(False)))
        )


def cannibalization(portfolio: Portfolio, rate=DEFAULT_RATE) -> DataFrame:
    """Per value segment and eligible category: customers, transactions, baseline_spend,
    cashback_cost and cannibalized."""
    r = _rate(rate)
    rows = portfolio.eligible_labelled()
    agg = rows.groupBy("segment", "category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("spend").alias("_base"),
        F.sum(F.when(F.col("heavy"), F.col("spend")).otherwise(F.lit(0))).alias("_heavy"),
    )
    return agg.select(
        "segment",
        "category",
        "customers",
        "transactions",
        F.col("_base").cast(TOTAL).alias("baseline_spend"),
        cents(r * F.col("_base")).alias("cashback_cost"),
        cents(r * F.col("_heavy")).alias("cannibalized"),
    )


def rate_scenarios(portfolio: Portfolio, rates=("0.01", "0.02", "0.03", "0.05")) -> DataFrame:
    """Cost and cannibalized amount per rate and eligible category, all segments together."""
    spark = portfolio.spend.fact.sparkSession
    per_cat = portfolio.eligible_labelled().groupBy("category").agg(
        F.sum("spend").alias("_base"),
        F.sum(F.when(F.col("heavy"), F.col("spend")).otherwise(F.lit(0))).alias("_heavy"),
    )
    grid = spark.createDataFrame(
        [(str(r), c) for r in rates for c in ELIGIBLE_CATEGORIES], "rate string, category string"
    ).select(F.col("rate").cast("decimal(4,2)").alias("rate"), "category")
    # The grid has len(rates) * 2 rows, so broadcasting it is bounded.
    out = per_cat.join(F.broadcast(grid), "category", "right")
    cost = cents(F.col("rate") * F.coalesce("_base", F.lit(0)))
    cann = cents(F.col("rate") * F.coalesce("_heavy", F.lit(0)))
    return out.select(
        "rate",
        "category",
        F.coalesce(F.col("_base"), F.lit(0)).cast(TOTAL).alias("baseline_spend"),
        cost.alias("cashback_cost"),
        cann.alias("cannibalized"),
        ratio6(cann, cost).alias("cannibalized_share"),
    )


def baseline_spend(spend: Spend) -> DataFrame:
    """Exactly two rows (shopping, travel): transactions, customers, baseline_spend."""
    spark = spend.fact.sparkSession
    per = (
        spend.eligible_by_account()
        .groupBy("category")
        .agg(
            F.sum("transactions").cast("long").alias("transactions"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("spend").alias("_spend"),
        )
    )
    cats = spark.createDataFrame([(c,) for c in ELIGIBLE_CATEGORIES], "category string")
    return F.broadcast(cats).join(per, "category", "left").select(
        "category",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("_spend", F.lit(0)).cast(TOTAL).alias("baseline_spend"),
    )


def spend_distribution(portfolio: Portfolio) -> DataFrame:
    """Per segment and category (all three): spend, transactions, customers and the
    segment's share of the category's spend."""
    from pyspark.sql import Window

    per = (
        portfolio.base.join(portfolio.segments, "customer_id")
        .groupBy("segment", "category")
        .agg(
            F.sum("spend").alias("_spend"),
            F.sum("transactions").cast("long").alias("transactions"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )
    # At most (segments x categories) rows: the per-category window is tiny.
    cat_total = F.sum("_spend").over(Window.partitionBy("category"))
    return per.select(
        "segment",
        "category",
        F.col("_spend").cast(TOTAL).alias("spend"),
        "transactions",
        "customers",
        ratio6(F.col("_spend"), cat_total).alias("share"),
    )


def portfolio_by_product(portfolio: Portfolio, products: DataFrame, rate=DEFAULT_RATE) -> DataFrame:
    """Per product (by the account's product): accounts, eligible_spend, existing_rewards,
    cannibalized, revenue (fees + interest proxy) and revenue_share."""
    spend = portfolio.spend
    r = _rate(rate)
    acct_products = spend.accounts.select("account_id", "product_code")
    heavy_ids = portfolio.heavy.where("heavy").select("customer_id")
    elig = (
        portfolio.base.where(F.col("category").isin(*ELIGIBLE_CATEGORIES))
        .join(heavy_ids.withColumn("_heavy", F.lit(True)), "customer_id", "left")
        .join(acct_products, "account_id")
        .groupBy("product_code")
        .agg(
            F.sum("spend").alias("_elig"),
            F.sum(F.when(F.col("_heavy"), F.col("spend")).otherwise(F.lit(0))).alias("_heavy_spend"),
        )
    )
    fact = spend.fact
    from spendscope.functions.columns import not_duplicate_batch
    from spendscope.plans.spend import window_filter

    rev_rows = (
        fact.where(
            window_filter(spend.as_of, spend.months, spend.lower_bound)
            & F.col("account_id").isNotNull()
            & not_duplicate_batch("status")
        )
        .select("id", "account_id", "fees", "interest")
        .dropDuplicates(["id"])
    )
    revenue = (
        rev_rows.groupBy("account_id")
        .agg(F.sum(F.coalesce("fees", F.lit(0)) + F.coalesce("interest", F.lit(0))).alias("_rev"))
        .join(spend.owners(), "account_id")
        .join(acct_products, "account_id")
        .groupBy("product_code")
        .agg(F.sum("_rev").alias("_rev"))
    )
    accounts = acct_products.groupBy("product_code").agg(F.count(F.lit(1)).alias("accounts"))
    out = (
        products.select("product_code", "product_name", "cashback_pct")
        .join(accounts, "product_code", "left")
        .join(elig, "product_code", "left")
        .join(revenue, "product_code", "left")
    )
    elig_amt = F.coalesce("_elig", F.lit(0))
    cann = cents(r * F.coalesce("_heavy_spend", F.lit(0)))
    rev = cents(F.coalesce("_rev", F.lit(0)))
    return out.select(
        "product_code",
        "product_name",
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        elig_amt.cast(TOTAL).alias("eligible_spend"),
        cents(elig_amt * F.col("cashback_pct") / F.lit(100)).alias("existing_rewards"),
        cann.alias("cannibalized"),
        rev.alias("revenue"),
        ratio6(cann, rev).alias("revenue_share"),
    )


# Reference SQL (DuckDB) for the cashback reports, built on the RFM statement.
_LABELLED = (
    "WITH "
    + RFM_METRICS_CTE
    + """,
labelled AS (
  SELECT s.customer_id, s.category, s.trnx_amt, g.segment, coalesce(h.heavy, false) AS heavy
  FROM spend s JOIN segments g ON s.customer_id = g.customer_id
  LEFT JOIN heavy h ON s.customer_id = h.customer_id
)"""
)

CASHBACK_CANNIBALIZATION_SQL = (
    _LABELLED
    + """
SELECT segment, category, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS baseline_spend,
       CAST(round(0.03 * sum(trnx_amt), 2) AS DECIMAL(18,2)) AS cashback_cost,
       CAST(round(0.03 * sum(CASE WHEN heavy THEN trnx_amt ELSE 0 END), 2) AS DECIMAL(18,2)) AS cannibalized
FROM labelled WHERE category IN ('shopping', 'travel')
GROUP BY segment, category"""
)

CASHBACK_RATE_SCENARIOS_SQL = (
    _LABELLED
    + """,
per_cat AS (
  SELECT category, sum(trnx_amt) AS base, sum(CASE WHEN heavy THEN trnx_amt ELSE 0 END) AS hv
  FROM labelled WHERE category IN ('shopping', 'travel') GROUP BY category
),
grid AS (
  SELECT CAST(r AS DECIMAL(4,2)) AS rate, c AS category
  FROM (VALUES ('0.01'), ('0.02'), ('0.03'), ('0.05')) rates(r),
       (VALUES ('shopping'), ('travel')) cats(c)
),
out AS (
  SELECT g.rate, g.category, CAST(coalesce(p.base, 0) AS DECIMAL(18,2)) AS baseline_spend,
         CAST(round(g.rate * coalesce(p.base, 0), 2) AS DECIMAL(18,2)) AS cashback_cost,
         CAST(round(g.rate * coalesce(p.hv, 0), 2) AS DECIMAL(18,2)) AS cannibalized
  FROM grid g LEFT JOIN per_cat p ON g.category = p.category
)
SELECT *, CASE WHEN cashback_cost = 0 THEN NULL
               ELSE round(CAST(cannibalized AS DOUBLE) / CAST(cashback_cost AS DOUBLE), 6) END
          AS cannibalized_share
FROM out"""
)

BASELINE_SPEND_SQL = (
    "WITH "
    + SPEND_ROWS_SQL.format(as_of=DEFAULT_AS_OF)
    + """
SELECT c.category, count(s.id) AS transactions, count(DISTINCT s.customer_id) AS customers,
       CAST(coalesce(sum(s.trnx_amt), 0) AS DECIMAL(18,2)) AS baseline_spend
FROM (VALUES ('shopping'), ('travel')) c(category)
LEFT JOIN spend s ON s.category = c.category
GROUP BY c.category"""
)

SPEND_DISTRIBUTION_SQL = (
    _LABELLED
    + """,
per AS (
  SELECT segment, category, sum(trnx_amt) AS spend, count(*) AS transactions,
         count(DISTINCT customer_id) AS customers
  FROM labelled GROUP BY segment, category
)
SELECT segment, category, CAST(spend AS DECIMAL(18,2)) AS spend, transactions, customers,
       CASE WHEN sum(spend) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE round(CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY category) AS DOUBLE), 6)
       END AS share
FROM per"""
)

PORTFOLIO_BY_PRODUCT_SQL = (
    _LABELLED.replace(
        "SELECT s.customer_id, s.category,", "SELECT s.customer_id, s.account_id, s.category,"
    )
    + """,
elig AS (
  SELECT a.product_code, sum(l.trnx_amt) AS elig,
         sum(CASE WHEN l.heavy THEN l.trnx_amt ELSE 0 END) AS hv
  FROM labelled l JOIN dim_accounts a ON l.account_id = a.account_id
  WHERE l.category IN ('shopping', 'travel') GROUP BY a.product_code
),
rev_rows AS (
  SELECT DISTINCT id, account_id, fees, interest FROM fact_transactions
  WHERE trnx_date > DATE '2026-01-24' - INTERVAL 12 MONTH AND trnx_date <= DATE '2026-01-24'
    AND (status IS NULL OR upper(trim(status)) <> 'DUPLICATE_BATCH')
),
rev AS (
  SELECT a.product_code, sum(coalesce(r.fees, 0) + coalesce(r.interest, 0)) AS rev
  FROM rev_rows r JOIN dim_accounts a ON r.account_id = a.account_id
  JOIN dim_customers c ON a.customer_id = c.customer_id
  GROUP BY a.product_code
),
accts AS (SELECT product_code, count(*) AS n FROM dim_accounts GROUP BY product_code),
out AS (
  SELECT p.product_code, p.product_name, coalesce(ac.n, 0) AS accounts,
         CAST(coalesce(e.elig, 0) AS DECIMAL(18,2)) AS eligible_spend,
         CAST(round(coalesce(e.elig, 0) * p.cashback_pct / 100, 2) AS DECIMAL(18,2)) AS existing_rewards,
         CAST(round(0.03 * coalesce(e.hv, 0), 2) AS DECIMAL(18,2)) AS cannibalized,
         CAST(round(coalesce(r.rev, 0), 2) AS DECIMAL(18,2)) AS revenue
  FROM dim_products p
  LEFT JOIN accts ac ON p.product_code = ac.product_code
  LEFT JOIN elig e ON p.product_code = e.product_code
  LEFT JOIN rev r ON p.product_code = r.product_code
)
SELECT *, CASE WHEN revenue = 0 THEN NULL
               ELSE round(CAST(cannibalized AS DOUBLE) / CAST(revenue AS DOUBLE), 6) END AS revenue_share
FROM out"""
)
