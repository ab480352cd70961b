"""Approximate reports built on mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): one small
sketch per account is built where the rows are, the sketches travel instead of
the rows, and they are unioned per report group. An account holding a large
share of the rows therefore costs one sketch. Quantiles use
``percentile_approx``, whose digests also merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import is_approved, merchant_trim, month_start, spend_category
from spendscope.plans.spend import Spend

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error, so 5% is out of reach.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account product: estimated distinct card numbers and exact distinct ids."""
    rows = fact.where(F.col("credit_card_number").isNotNull())
    cards = rows.groupBy("account_id").agg(F.hll_sketch_agg("credit_card_number", HLL_LG_K).alias("_cards"))
    # Apart from the sketches: a distinct count beside them would build one sketch per row.
    ids = rows.select("account_id", "id").distinct().groupBy("account_id").agg(F.count("id").alias("_ids"))
    products = accounts.select("account_id", "product_code")
    cards = cards.join(products, "account_id", "left").groupBy("product_code").agg(F.hll_union_agg("_cards").alias("_cards"))
    ids = ids.join(products, "account_id", "left").groupBy(F.col("product_code").alias("_code")).agg(F.sum("_ids").alias("_ids"))
    return cards.join(ids, F.col("product_code").eqNullSafe(F.col("_code"))).select(
        "product_code",
        F.hll_sketch_estimate("_cards").cast("long").alias("distinct_cards"),
        F.col("_ids").cast("long").alias("transactions"),
    )


def approx_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Per category of distinct approved rows: exact n and approximate p50, p90, p99 amounts."""
    rows = (
        fact.where(is_approved("status") & F.col("trnx_amt").isNotNull())
        .select("id", "trnx_amt", spend_category(merchant_trim("merchant_code")).alias("category"))
        .dropDuplicates(["id"])
    )
    q = F.percentile_approx("trnx_amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category",
        "n",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_merchant_reach(spend: Spend) -> DataFrame:
    """Per trimmed merchant code and month (approved, matched rows, any date): exact
    transactions and estimated distinct customers."""
    allspan = Spend(spend.fact, spend.accounts, spend.customers, windowed=False, dedupe=spend.dedupe)
    per_account = allspan.by_account("merchant_code", month_start("trnx_date").alias("month"))
    return per_account.groupBy("merchant_code", "month").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("long").alias("customers_approx"),
    )
