"""A complete synthetic card portfolio from a size, a seed and a clock value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.editions import new_edition, publish
from spendscope.operators.integrity import key_violations, orphan_values
from spendscope.plans.dimensions import customer_account_rows
from spendscope.plans.generate import populate_fact
from spendscope.schema import ACCOUNTS, CUSTOMERS, SEED_PRODUCTS
from spendscope.session import materialize
from spendscope.sources.tables import products_from_rows, table_path


def write_portfolio(
    spark: SparkSession, products: DataFrame, target: str, customers: int, rows: int, seed: str, now: str
) -> str:
    """Generate all four star tables, publish them together under ``target`` and return their folder.

    ``products`` keeps its rows and gains the standard products whose codes it lacks. There is one account per
    customer, with 5 to 15 transactions; ``rows`` more are dealt over all accounts. Keys and foreign keys are
    checked before the tables that hold them are written, and parents are written first. Equal parameters give
    equal tables; a new run takes the place of the one before. Readers find the tables with ``latest_edition``.
    """
    folder = new_edition(target)
    path = lambda table: table_path(folder, table)
    missing = products_from_rows(spark, SEED_PRODUCTS).join(products, "product_code", "left_anti")
    products.unionByName(missing).write.parquet(path("dim_products"))
    products = spark.read.parquet(path("dim_products"))

    people = materialize(customer_account_rows(spark, customers, seed, now[:10]))
    checks = [key_violations(people, "dim_customers", "customer_id"), key_violations(people, "dim_accounts", "account_id")]
    checks += [key_violations(people, "dim_accounts", "account_number"), key_violations(products, "dim_products", "product_code")]
    checks.append(orphan_values(people, "product_code", products, "product_code"))
    if not all(check.isEmpty() for check in checks):
        raise ValueError("generated keys are not unique, or a product is unknown")
    people.select(*CUSTOMERS.fieldNames()).write.parquet(path("dim_customers"))
    people.select(*ACCOUNTS.fieldNames()).write.parquet(path("dim_accounts"))

    star = [spark.read.parquet(path(t)) for t in ("dim_accounts", "dim_customers", "dim_products")]
    populate_fact(spark, *star, path("fact_transactions"), f"{folder}/quarantine", rows=rows, seed=seed, now=now)
    publish(spark, target, folder)
    return folder


def portfolio_accounts(spark: SparkSession, folder: str, rows: int) -> DataFrame:
    """Each account of a generated portfolio with its owner, its product and its transactions by pass.

    ``rows`` is the number of transactions in the second pass; they have the largest ids.
    """
    products, customers, accounts = (spark.read.parquet(table_path(folder, t)) for t in ("dim_products", "dim_customers", "dim_accounts"))
    fact = spark.read.parquet(table_path(folder, "fact_transactions")).select("id", "account_id")
    first = F.col("id") <= fact.count() - rows
    counts = fact.groupBy("account_id").agg(F.count_if(first).alias("pass1_rows"), F.count_if(~first).alias("pass2_rows"))
    return (
        accounts.join(customers, "customer_id")
        .join(products.select("product_code", "product_name"), "product_code")
        .join(counts, "account_id", "left")
        .select(
            "account_number", "customer_age", "marital_status", "state", "product_code", "product_name", "account_start_date",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pass1_rows", "pass2_rows")],
        )
    )
