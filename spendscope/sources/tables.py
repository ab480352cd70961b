"""Reading the star's tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.schema import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one star table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Star:
    """The card star's tables, read lazily; column pruning and filters reach the scans."""

    spark: SparkSession
    products: DataFrame
    customers: DataFrame
    accounts: DataFrame
    fact: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(
            spark=spark,
            products=read_table(spark, folder, "dim_products"),
            customers=read_table(spark, folder, "dim_customers"),
            accounts=read_table(spark, folder, "dim_accounts"),
            fact=read_table(spark, folder, "fact_transactions"),
        )


def products_from_rows(spark: SparkSession, rows) -> DataFrame:
    """A product table from literal rows (code, name, credit line, apr, cashback %)."""
    from spendscope.schema import PRODUCTS

    literal = spark.createDataFrame(
        [(int(c), n, str(cl), str(a), str(cb)) for c, n, cl, a, cb in rows],
        "product_code int, product_name string, credit_line string, apr string, cashback_pct string",
    )
    return literal.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCTS.fields]
    )
