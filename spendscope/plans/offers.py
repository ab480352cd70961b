"""Planning a cashback offer and measuring it: categories, test groups, and when a month is final."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import cents, month_start, ratio6, spend_category
from spendscope.functions.hashing import hash32, uuid_from
from spendscope.operators.ranking import number_rows
from spendscope.plans.spend import SPEND_ROWS_SQL, Spend
from spendscope.schema import DEFAULT_AS_OF, DEFAULT_RATE, ELIGIBLE_CATEGORIES, TOTAL
from spendscope.session import materialize


def merchant_affinity(spend: Spend) -> DataFrame:
    """Per pair of merchant codes that some customer buys from both: customers, and lift over chance.

    Customers with the same set of codes are counted first, so pairs are made once for each
    different set, however many customers share it.
    """
    bought = spend.by_account("merchant_code", rows=spend.rows().where(F.col("merchant_code").isNotNull()))
    sets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("merchant_code")).alias("codes"))
    sets = materialize(sets.groupBy("codes").agg(F.count(F.lit(1)).alias("n")))
    everyone = F.lit(sets.agg(F.sum("n")).first()[0] or 0)

    single = sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    later = F.slice("codes", F.col("i") + 2, F.size("codes"))
    pairs = (
        sets.select("codes", "n", F.posexplode("codes").alias("i", "code_a"))
        .select("code_a", F.explode(later).alias("code_b"), "n")
        .groupBy("code_a", "code_b")
        .agg(F.sum("n").alias("customers_both"))
    )
    for side in "ab":
        pairs = pairs.join(single.toDF(f"code_{side}", f"customers_{side}"), f"code_{side}")
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.select(
        "code_a",
        "code_b",
        spend_category("code_a").alias("category_a"),
        spend_category("code_b").alias("category_b"),
        "customers_a",
        "customers_b",
        "customers_both",
        ratio6(F.col("customers_both").cast("double") * everyone, by_chance).alias("lift"),
    )


def offer_test_groups(segments: DataFrame, heavy: DataFrame, seed: str) -> DataFrame:
    """Every customer in the 'offer' or the 'control' group, half of each segment and spending level in either.

    Customers are numbered in a random order within their stratum and dealt alternately; a coin
    per stratum says who begins, so a customer's chance is even in odd strata too. All draws depend
    on ``seed`` and the customer alone.
    """
    customers = segments.join(heavy, "customer_id", "left").select(
        "customer_id",
        "segment",
        F.coalesce("heavy", F.lit(False)).alias("heavy"),
        F.coalesce("eligible_spend", F.lit(0)).cast(TOTAL).alias("eligible_spend"),
        uuid_from(seed, "order", F.col("customer_id")).alias("_draw"),
    )
    dealt = number_rows(customers, ["segment", "heavy", "_draw", "customer_id"], out="_n")
    coin = hash32(seed, "coin", F.concat_ws(":", "segment", F.col("heavy").cast("string")))
    group = F.when((F.col("_n") + coin) % 2 == 0, F.lit("offer")).otherwise(F.lit("control"))
    return dealt.select("customer_id", "segment", "heavy", "eligible_spend", group.alias("test_group"))


def incremental_spend(
    spend: Spend, groups: DataFrame, heavy: DataFrame, start: str, end: str, rate: str = DEFAULT_RATE
) -> DataFrame:
    """How much more customers with an offer came to spend than a control group, apart for those who spent heavily before.

    ``groups`` has every customer with ``offered``; ``heavy`` tells the heavy spenders just before ``start``. A customer's change in a
    category is their spend from ``start`` to ``end`` minus that in as many days before. One row per category and heavy value that
    customers have: the customers of both groups, ``uplift`` (the difference of their mean changes) with its standard error,
    ``incremental_spend`` (the uplift over all customers with the offer) and ``cashback_cost``. Figures that need more customers are null.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    before = F.date_sub(first, F.datediff(last, first) + 1)
    every = Spend(spend.fact.where(F.col("trnx_date").between(before, last)), spend.accounts, spend.customers, windowed=False, dedupe=spend.dedupe)
    rows = every.rows().where(F.col("category").isin(*ELIGIBLE_CATEGORIES)).withColumn("during", F.col("trnx_date") >= first)
    sums = every.by_account("category", "during", rows=rows).groupBy("customer_id", "category").agg(
        F.sum(F.when(F.col("during"), F.col("spend")).otherwise(0)).alias("during"), F.sum("spend").alias("both")
    )
    known = groups.join(heavy.select("customer_id", "heavy"), "customer_id", "left").withColumn("heavy", F.coalesce("heavy", F.lit(False)))
    each = known.withColumn("category", F.explode(F.array(*map(F.lit, ELIGIBLE_CATEGORIES)))).join(sums, ["customer_id", "category"], "left")
    during = F.coalesce("during", F.lit(0))
    change = (2 * during - F.coalesce("both", F.lit(0))).cast("double")
    offered, control = F.col("offered"), ~F.col("offered")
    found = each.groupBy("category", "heavy").agg(
        F.count_if(offered).alias("offer_customers"),
        F.count_if(control).alias("control_customers"),
        (F.avg(F.when(offered, change)) - F.avg(F.when(control, change))).alias("uplift"),
        *[F.var_samp(F.when(group, change)).alias(name) for group, name in ((offered, "_vo"), (control, "_vc"))],
        F.sum(F.when(offered, during)).alias("_spend"),
    )
    error = F.sqrt(F.col("_vo") / F.col("offer_customers") + F.col("_vc") / F.col("control_customers"))
    return found.select(
        "category",
        "heavy",
        "offer_customers",
        "control_customers",
        F.round("uplift", 6).alias("uplift"),
        F.round(error, 6).alias("standard_error"),
        F.round(F.col("uplift") * F.col("offer_customers"), 6).alias("incremental_spend"),
        cents(F.lit(Decimal(rate)) * F.coalesce("_spend", F.lit(0))).alias("cashback_cost"),
    )


def spend_restatements(spend: Spend) -> DataFrame:
    """Per month and load cycle: what the cycle added to the month's spend, and how complete that made it."""
    dated = Spend(spend.fact, spend.accounts, spend.customers, windowed=False, dedupe=spend.dedupe)
    loads = (
        dated.by_account(month_start("trnx_date").alias("month"), "batch_no", rows=dated.rows("batch_no"))
        .groupBy("month", "batch_no")
        .agg(F.sum("transactions").cast("long").alias("transactions"), F.sum("spend").cast(TOTAL).alias("added"))
    )
    month = Window.partitionBy("month")  # one row per load cycle
    so_far = month.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reported = F.sum("added").over(so_far).cast(TOTAL)
    return loads.select(
        "*", reported.alias("reported"), ratio6(reported, F.sum("added").over(month)).alias("completeness")
    )


# Reference SQL (DuckDB dialect, tables as views under their names).
MERCHANT_AFFINITY_SQL = (
    "WITH "
    + SPEND_ROWS_SQL.format(as_of=DEFAULT_AS_OF)
    + """,
b AS (SELECT DISTINCT customer_id, merchant_code AS code, category FROM spend WHERE merchant_code IS NOT NULL),
c AS (SELECT code, count(*) AS n FROM b GROUP BY code)
SELECT x.code AS code_a, y.code AS code_b, x.category AS category_a, y.category AS category_b,
       any_value(cx.n) AS customers_a, any_value(cy.n) AS customers_b, count(*) AS customers_both,
       round(CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM b)
             / (CAST(any_value(cx.n) AS DOUBLE) * any_value(cy.n)), 6) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.code < y.code
JOIN c cx ON cx.code = x.code JOIN c cy ON cy.code = y.code
GROUP BY x.code, y.code, x.category, y.category"""
)

SPEND_RESTATEMENTS_SQL = """
WITH spend AS (
  SELECT f.* FROM (SELECT DISTINCT id, account_id, trnx_date, trnx_amt, batch_no FROM fact_transactions
                   WHERE upper(trim(status)) = 'APPROVED' AND trnx_amt IS NOT NULL AND trnx_date IS NOT NULL) f
  JOIN dim_accounts a ON f.account_id = a.account_id JOIN dim_customers c ON a.customer_id = c.customer_id
),
loads AS (
  SELECT CAST(date_trunc('month', trnx_date) AS DATE) AS month, batch_no, count(*) AS transactions,
         CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS added
  FROM spend GROUP BY ALL
)
SELECT *, CAST(sum(added) OVER (PARTITION BY month ORDER BY batch_no) AS DECIMAL(18,2)) AS reported,
       round(CAST(sum(added) OVER (PARTITION BY month ORDER BY batch_no) AS DOUBLE)
             / nullif(CAST(sum(added) OVER (PARTITION BY month) AS DOUBLE), 0), 6) AS completeness
FROM loads
"""
