"""Rewards under product terms that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import cents
from spendscope.plans.spend import Spend
from spendscope.schema import ELIGIBLE_CATEGORIES, TOTAL


def rewards_by_dated_terms(spend: Spend, products: DataFrame, terms: DataFrame) -> DataFrame:
    """What each product paid on shopping and travel under each revision of its terms.

    ``terms`` has ``product_code``, ``revision``, ``valid_from`` and ``cashback_pct``. A revision holds from its first day until the
    day before a later one starts; of several that start on one day, the highest. Spend counts under the product of
    its account, if ``products`` has it. One row per product and revision with spend: ``product_code``, ``revision``, ``valid_from``,
    ``cashback_pct``, ``transactions``, ``eligible_spend`` and ``rewards``. Spend before the first revision earns nothing
    and has its own row, with null terms.

    Spend is summed per product and day before it meets the terms, so the two are matched on a few rows: days and
    revisions of a product are put in order, and each day takes the last revision before it.
    """
    eligible = spend.rows().where(F.col("category").isin(*ELIGIBLE_CATEGORIES))
    known = spend.accounts.join(products.select("product_code"), "product_code", "left_semi").select("account_id", "product_code")
    days = (
        spend.by_account("trnx_date", rows=eligible)
        .join(known, "account_id")
        .groupBy("product_code", F.col("trnx_date").alias("day"))
        .agg(F.sum("transactions").alias("transactions"), F.sum("spend").alias("spend"))
    )
    held = terms.where("valid_from is not null").groupBy("product_code", F.col("valid_from").alias("day")).agg(
        F.max(F.struct("revision", F.col("valid_from"), "cashback_pct")).alias("terms")
    )
    so_far = Window.partitionBy("product_code").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = days.unionByName(held, allowMissingColumns=True).withColumn("terms", F.last("terms", ignorenulls=True).over(so_far))
    sums = matched.where("transactions is not null").groupBy("product_code", "terms").agg(
        F.sum("transactions").cast("long").alias("transactions"), F.sum("spend").cast(TOTAL).alias("eligible_spend")
    )
    paid = cents(F.col("eligible_spend") * F.coalesce("terms.cashback_pct", F.lit(0)) / 100)
    return sums.select(
        "product_code", "terms.revision", "terms.valid_from", F.col("terms.cashback_pct").cast("decimal(6,2)").alias("cashback_pct"),
        "transactions", "eligible_spend", paid.alias("rewards"),
    )
