"""The spend base every portfolio report starts from.

A *spend row* is a transaction that is approved (status trimmed, any case),
has an amount, is dated inside the trailing window (after ``as_of`` minus
``months`` months, on or before ``as_of``), and belongs to an account whose
owner exists in the customer table. Exact repeated rows (same ``id``) count
once; rows that only share ``trnx_id`` stay distinct.

Reports do not join the transaction fact row by row. They first collapse the
filtered, de-duplicated rows per account and report key (map-side combined, so
an account holding a large share of all rows collapses inside each task), and
only then attach the owning customer. The one row-level result (the spend rows
themselves) uses the hot-key split join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import is_approved, merchant_trim, spend_category
from spendscope.operators.joins import frequent_keys, split_hot_join
from spendscope.schema import DEFAULT_AS_OF, ELIGIBLE_CATEGORIES


def window_filter(as_of: str, months: int = 12, lower_bound: bool = True, date: str = "trnx_date") -> Column:
    """trnx_date in (as_of - months, as_of]; without lower bound only <= as_of.

    Bare-column comparisons against literals, so Parquet row groups (and month
    partitions) outside the window are skipped.
    """
    d = F.col(date)
    upper = F.lit(as_of).cast("date")
    cond = d <= upper
    if lower_bound:
        cond = cond & (d > F.add_months(upper, -months))
    return cond


def owned_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """account_id -> customer_id for accounts whose customer exists (one row per account)."""
    return (
        accounts.select("account_id", "customer_id")
        .where(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


@dataclass
class Spend:
    """Spend rows of one window over a star (fact, accounts, customers)."""

    fact: DataFrame
    accounts: DataFrame
    customers: DataFrame
    as_of: str = DEFAULT_AS_OF
    months: int = 12
    lower_bound: bool = True
    dedupe: bool = True
    windowed: bool = True

    def rows(self, *extra: str) -> DataFrame:
        """Filtered, de-duplicated spend candidates (not yet tied to a customer).

        Columns: id, account_id, trnx_date, trnx_amt, merchant_code (trimmed),
        ``extra`` fact columns, category. Filtering happens before
        de-duplication: copies of an id are identical, so they pass or fail
        together, and only surviving rows are shuffled. Without ``windowed``
        every dated row counts, whatever its date.
        """
        dated = (
            window_filter(self.as_of, self.months, self.lower_bound)
            if self.windowed
            else F.col("trnx_date").isNotNull()
        )
        f = self.fact.where(
            dated
            & F.col("trnx_amt").isNotNull()
            & F.col("account_id").isNotNull()
            & is_approved("status")
        ).select(
            "id",
            "account_id",
            "trnx_date",
            "trnx_amt",
            merchant_trim("merchant_code").alias("merchant_code"),
            *extra,
        )
        if self.dedupe:
            f = f.dropDuplicates(["id"])
        return f.withColumn("category", spend_category("merchant_code"))

    def owners(self) -> DataFrame:
        return owned_accounts(self.accounts, self.customers)

    def by_account(self, *keys: str | Column, rows: DataFrame | None = None) -> DataFrame:
        """Spend per account and ``keys``, tied to the owning customer.

        Columns: account_id, customer_id, *keys, transactions, spend, first_date, last_date.
        """
        src = self.rows() if rows is None else rows
        per_account = src.groupBy("account_id", *keys).agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("trnx_amt").alias("spend"),
            F.min("trnx_date").alias("first_date"),
            F.max("trnx_date").alias("last_date"),
        )
        return per_account.join(self.owners(), "account_id")

    def eligible_by_account(self) -> DataFrame:
        """Spend per account and eligible category (shopping, travel)."""
        rows = self.rows().where(F.col("category").isin(*ELIGIBLE_CATEGORIES))
        return self.by_account("category", rows=rows)

    def with_customer(self) -> DataFrame:
        """Row-level spend rows with customer_id; the busiest accounts are salted.

        The hot accounts are counted on the fact's account_id column alone (a
        narrow scan with map-side counting), not on the de-duplicated rows.
        """
        hot = frequent_keys(self.fact.select("account_id"), "account_id")
        return split_hot_join(self.rows(), self.owners(), "account_id", hot=hot)


def trailing_spend(spend: Spend) -> DataFrame:
    """One row per spend id: id, account_id, customer_id, trnx_date, trnx_amt, merchant_code."""
    return spend.with_customer().select(
        "id", "account_id", "customer_id", "trnx_date", "trnx_amt", "merchant_code"
    )


def spend_category_labels(fact: DataFrame) -> DataFrame:
    """Every distinct transaction id with its trimmed merchant code and category."""
    return (
        fact.select("id", merchant_trim("merchant_code").alias("merchant_code"))
        .dropDuplicates(["id"])
        .withColumn("category", spend_category("merchant_code"))
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the spend rows are; tests compare the jobs above with it.
SPEND_ROWS_SQL = """
spend AS (
  SELECT f.id, f.account_id, a.customer_id, f.trnx_date, f.trnx_amt, f.merchant_code,
         CASE WHEN f.merchant_code IN ('9135','9136','9139','9140','9142','9150') THEN 'shopping'
              WHEN f.merchant_code IN ('9145','9146','9148') THEN 'travel'
              ELSE 'other' END AS category
  FROM (SELECT DISTINCT id, account_id, trnx_date, trnx_amt, trim(merchant_code) AS merchant_code
        FROM fact_transactions
        WHERE upper(trim(status)) = 'APPROVED' AND trnx_amt IS NOT NULL
          AND trnx_date > DATE '{as_of}' - INTERVAL 12 MONTH
          AND trnx_date <= DATE '{as_of}') f
  JOIN dim_accounts a ON f.account_id = a.account_id
  JOIN dim_customers c ON a.customer_id = c.customer_id
)"""

TRAILING_SPEND_SQL = (
    "WITH "
    + SPEND_ROWS_SQL.format(as_of=DEFAULT_AS_OF)
    + "\nSELECT id, account_id, customer_id, trnx_date, trnx_amt, merchant_code FROM spend"
)

SPEND_CATEGORY_SQL = """
SELECT DISTINCT id, trim(merchant_code) AS merchant_code,
       CASE WHEN trim(merchant_code) IN ('9135','9136','9139','9140','9142','9150') THEN 'shopping'
            WHEN trim(merchant_code) IN ('9145','9146','9148') THEN 'travel'
            ELSE 'other' END AS category
FROM fact_transactions
"""
