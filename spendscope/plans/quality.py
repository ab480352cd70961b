"""Data-quality jobs over the star: key checks, orphans, validation with quarantine,
clean/quarantine splits, de-duplication, row-count reconciliation, product merges
and exact account numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.columns import status_norm
from spendscope.operators.integrity import (
    key_counts,
    key_violations,
    orphan_rows,
    too_long,
    union_all,
)
from spendscope.operators.joins import frequent_keys, split_hot_join
from spendscope.operators.key_index import batch_key_counts, index_keys, index_words
from spendscope.operators.merge import first_per_key, insert_if_absent
from spendscope.operators.ranking import number_rows
from spendscope.session import materialize, write_once
from spendscope.schema import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    PRODUCTS,
    SCHEMAS,
    STATUSES,
    TEXT_LENGTHS,
    UNIQUE_KEYS,
)


def star_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating values of the four primary keys and the unique account number."""
    parts = [key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items()]
    parts += [key_violations(tables[t], t, k, allow_null=True) for t, k in UNIQUE_KEYS.items()]
    return union_all(parts)


def _first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def star_orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per orphan child row and foreign key (exact repeated rows appear once)."""
    parts = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        first = _first_column(child)
        rows = orphan_rows(tables[child], fk, tables[parent], pk)
        parts.append(
            rows.select(
                F.lit(child).alias("child_table"),
                F.lit(fk).alias("fk_column"),
                F.col(first).cast("string").alias("child_key"),
                F.col(fk).cast("string").alias("fk_value"),
            )
        )
    return union_all(parts).distinct()


def _row_json(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def _failing_rows(tables: dict[str, DataFrame]) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Every row failing a check, tagged (check_name, table_name, row_json), and the check list.

    Checks that look at one row (a null key, over-long text) are evaluated
    together in one pass per table: each row gets the array of its failing
    checks, exploded into one output row per failure. Key repeats and foreign
    keys need a join each.
    """
    parts, checks = [], []

    def tag(df: DataFrame, check: str, table: str) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), _row_json(df).alias("row_json"))

    for table in tables:
        df = tables[table]
        row_checks = []
        key = PRIMARY_KEYS.get(table)
        if key:
            row_checks.append(F.when(F.col(key).isNull(), F.lit("primary_key")))
            checks.append(("primary_key", table))
        for column, predicate in too_long(df, TEXT_LENGTHS.get(table, {})).items():
            row_checks.append(F.when(predicate, F.lit(f"length:{column}")))
            checks.append((f"length:{column}", table))
        if row_checks:
            failed = df.select(F.explode(F.array_compact(F.array(*row_checks))).alias("check_name"), _row_json(df).alias("row_json"))
            parts.append(failed.select("check_name", F.lit(table).alias("table_name"), "row_json"))
        if key:
            repeated = key_counts(df, key).where(F.col(key).isNotNull() & (F.col("row_count") > 1))
            parts.append(tag(split_hot_join(df, repeated.select(key), key), "primary_key", table))
    for table, key in UNIQUE_KEYS.items():
        df = tables[table]
        repeated = key_counts(df, key).where(F.col(key).isNotNull() & (F.col("row_count") > 1)).select(key)
        parts.append(tag(df.join(repeated, key, "left_semi"), f"unique_{key}", table))
        checks.append((f"unique_{key}", table))
    for child, fk, parent, pk in FOREIGN_KEYS:
        parts.append(tag(orphan_rows(tables[child], fk, tables[parent], pk), f"foreign_key:{fk}", child))
        checks.append((f"foreign_key:{fk}", child))
    return union_all(parts), checks


def validate_star_schema(spark: SparkSession, tables: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """Write every failing row (with its check) to ``quarantine`` and count failures per check.

    Zero counts are reported too. Exact repeated rows count as often as they occur.
    """
    failing, checks = _failing_rows(tables)
    failing.write.parquet(quarantine)
    counts = spark.read.parquet(quarantine).groupBy("check_name", "table_name").agg(F.count(F.lit(1)).alias("_n"))
    all_checks = spark.createDataFrame(checks, "check_name string, table_name string")
    return all_checks.join(counts, ["check_name", "table_name"], "left").select(
        "check_name", "table_name", F.coalesce("_n", F.lit(0)).cast("long").alias("violations")
    )


def quarantine_reasons(fact: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct fact rows with ``reason``: the first broken rule, or null when clean."""
    rows = fact.dropDuplicates(["id"])
    known_accounts = accounts.select("account_id", F.lit(True).alias("_acct"))
    known_products = products.select("product_code", F.lit(True).alias("_prod")).distinct()
    hot = frequent_keys(fact.select("account_id"), "account_id")
    joined = split_hot_join(rows, known_accounts, "account_id", how="left", hot=hot).join(
        known_products, "product_code", "left"
    )
    st = status_norm("status")
    reason = (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(F.col("_acct").isNull(), "unknown_account")
        .when(F.col("product_code").isNotNull() & F.col("_prod").isNull(), "unknown_product")
        .when(F.col("trnx_amt").isNull(), "no_amount")
        .when(F.col("trnx_date").isNull(), "no_date")
        .when(st.isNull() | ~st.isin(*STATUSES), "unknown_status")
    )
    return joined.withColumn("reason", reason).drop("_acct", "_prod").select(*fact.columns, "reason")


def quarantine_bad_transactions(fact: DataFrame, accounts: DataFrame, products: DataFrame, out_path: str) -> DataFrame:
    """Split distinct fact rows into ``out_path/outcome=clean`` (the cleaned fact) and
    ``out_path/outcome=quarantined`` (with reason) in one write; return (id, reason)
    of the quarantined rows."""
    labelled = quarantine_reasons(fact, accounts, products)
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    labelled.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out_path)
    written = fact.sparkSession.read.parquet(out_path)
    return written.where(F.col("outcome") == "quarantined").select("id", "reason")


def dedupe_transactions(fact: DataFrame, out_path: str) -> DataFrame:
    """Write one row per id (copies are identical) and return the written table."""
    fact.dropDuplicates(["id"]).write.parquet(out_path)
    return fact.sparkSession.read.parquet(out_path).select(*fact.columns)


def reconcile_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows and distinct non-null values of its first column."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"), F.countDistinct(first).alias("distinct_first")
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_first")
        )
    return union_all(parts)


def product_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCTS.fields])


def merge_products(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    order: str | None,
    staging: str,
    rejected: str | None = None,
) -> DataFrame:
    """Insert new product codes from ``batch`` into the product table at ``target``.

    Updates without a code are rejected (written to ``rejected`` when given);
    among updates sharing a code the one with the smallest ``order`` wins;
    codes already present keep their row.
    """
    if rejected is not None:
        write_once(batch.where(F.col("product_code").isNull()), rejected)
    picked = first_per_key(batch, "product_code", order) if order else batch.where(F.col("product_code").isNotNull())
    out = insert_if_absent(spark, target, product_columns(picked), "product_code", staging)
    return product_columns(out)


def account_row_number(accounts: DataFrame) -> DataFrame:
    """account_id and account_idx 1..N in binary account_id order, exact at any partitioning."""
    return number_rows(accounts.select("account_id"), ["account_id"], out="account_idx")


# Reference SQL (DuckDB dialect, tables as views under their names).
KEY_VIOLATIONS_SQL = """
WITH pk AS (
  SELECT 'dim_products' AS table_name, 'product_code' AS key_column, CAST(product_code AS VARCHAR) AS key_value, count(*) AS n, false AS nullable FROM dim_products GROUP BY product_code
  UNION ALL SELECT 'dim_customers', 'customer_id', customer_id, count(*), false FROM dim_customers GROUP BY customer_id
  UNION ALL SELECT 'dim_accounts', 'account_id', account_id, count(*), false FROM dim_accounts GROUP BY account_id
  UNION ALL SELECT 'fact_transactions', 'id', CAST(id AS VARCHAR), count(*), false FROM fact_transactions GROUP BY id
  UNION ALL SELECT 'dim_accounts', 'account_number', account_number, count(*), true FROM dim_accounts GROUP BY account_number
)
SELECT table_name, key_column, key_value, CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS violation,
       n AS row_count
FROM pk WHERE (key_value IS NULL AND NOT nullable) OR (key_value IS NOT NULL AND n > 1)
"""

ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'dim_accounts' AS child_table, 'customer_id' AS fk_column, account_id AS child_key, customer_id AS fk_value
  FROM dim_accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'dim_accounts', 'product_code', account_id, CAST(product_code AS VARCHAR)
  FROM dim_accounts WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL)
  UNION ALL
  SELECT 'fact_transactions', 'account_id', CAST(id AS VARCHAR), account_id
  FROM fact_transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL)
  UNION ALL
  SELECT 'fact_transactions', 'product_code', CAST(id AS VARCHAR), CAST(product_code AS VARCHAR)
  FROM fact_transactions WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL)
)
"""


def _length_checks_sql() -> str:
    parts = []
    for table, lengths in TEXT_LENGTHS.items():
        for column, n in lengths.items():
            parts.append(
                f"SELECT 'length:{column}' AS check_name, '{table}' AS table_name, "
                f"count(*) FILTER (WHERE length({column}) > {n}) AS violations FROM {table}"
            )
    return "\n  UNION ALL ".join(parts)


VALIDATE_STAR_SCHEMA_SQL = (
    """
WITH checks AS (
  SELECT 'primary_key' AS check_name, 'dim_products' AS table_name,
         (SELECT count(*) FROM dim_products d WHERE product_code IS NULL
             OR (SELECT count(*) FROM dim_products e WHERE e.product_code = d.product_code) > 1) AS violations
  UNION ALL SELECT 'primary_key', 'dim_customers',
         (SELECT count(*) FROM dim_customers d WHERE customer_id IS NULL
             OR (SELECT count(*) FROM dim_customers e WHERE e.customer_id = d.customer_id) > 1)
  UNION ALL SELECT 'primary_key', 'dim_accounts',
         (SELECT count(*) FROM dim_accounts d WHERE account_id IS NULL
             OR (SELECT count(*) FROM dim_accounts e WHERE e.account_id = d.account_id) > 1)
  UNION ALL SELECT 'primary_key', 'fact_transactions',
         (SELECT count(*) FROM fact_transactions d WHERE id IS NULL
             OR id IN (SELECT id FROM fact_transactions GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unique_account_number', 'dim_accounts',
         (SELECT count(*) FROM dim_accounts WHERE account_number IN
             (SELECT account_number FROM dim_accounts WHERE account_number IS NOT NULL GROUP BY account_number HAVING count(*) > 1))
  UNION ALL SELECT 'foreign_key:customer_id', 'dim_accounts',
         (SELECT count(*) FROM dim_accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'foreign_key:product_code', 'dim_accounts',
         (SELECT count(*) FROM dim_accounts WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL))
  UNION ALL SELECT 'foreign_key:account_id', 'fact_transactions',
         (SELECT count(*) FROM fact_transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL))
  UNION ALL SELECT 'foreign_key:product_code', 'fact_transactions',
         (SELECT count(*) FROM fact_transactions WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL))
  UNION ALL """
    + _length_checks_sql()
    + """
)
SELECT check_name, table_name, CAST(violations AS BIGINT) AS violations FROM checks
"""
)

QUARANTINE_BAD_TRANSACTIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM fact_transactions),
r AS (
  SELECT id, CASE
    WHEN account_id IS NULL THEN 'no_account'
    WHEN account_id NOT IN (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL) THEN 'unknown_account'
    WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL) THEN 'unknown_product'
    WHEN trnx_amt IS NULL THEN 'no_amount'
    WHEN trnx_date IS NULL THEN 'no_date'
    WHEN status IS NULL OR upper(trim(status)) NOT IN ('APPROVED', 'DECLINED', 'CHARGEBACK_PROCESSED', 'DUPLICATE_BATCH') THEN 'unknown_status'
  END AS reason
  FROM rows
)
SELECT id, reason FROM r WHERE reason IS NOT NULL
"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM fact_transactions"

RECONCILE_ROW_COUNTS_SQL = """
SELECT 'dim_products' AS table_name, count(*) AS row_count, count(DISTINCT product_code) AS distinct_first FROM dim_products
UNION ALL SELECT 'product_updates', count(*), count(DISTINCT update_seq) FROM product_updates
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_id) FROM dim_customers
UNION ALL SELECT 'dim_accounts', count(*), count(DISTINCT account_id) FROM dim_accounts
UNION ALL SELECT 'fact_transactions', count(*), count(DISTINCT id) FROM fact_transactions
UNION ALL SELECT 'fact_csv_lines', count(*), count(DISTINCT file_name) FROM fact_csv_lines
"""

SEED_PRODUCTS_SQL = """
SELECT * FROM dim_products
UNION ALL
SELECT CAST(c AS INTEGER), n, CAST(cl AS DECIMAL(12,2)), CAST(a AS DECIMAL(5,2)), CAST(cb AS DECIMAL(5,2))
FROM (VALUES (101, 'everyday', '5000.00', '19.99', '3.00'), (102, 'preferred', '10000.00', '24.99', '6.00'),
             (103, 'platinum', '25000.00', '0.00', '8.00'), (104, 'gold', '15000.00', '0.00', '4.00')) v(c, n, cl, a, cb)
WHERE c NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL)
"""

MERGE_PRODUCT_UPDATES_SQL = """
SELECT * FROM dim_products
UNION ALL
SELECT product_code, product_name, credit_line, apr, cashback_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY update_seq) AS rn
  FROM product_updates WHERE product_code IS NOT NULL
) u
WHERE rn = 1 AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL)
"""

ACCOUNT_ROW_NUMBER_SQL = """
SELECT account_id, row_number() OVER (ORDER BY CAST(account_id AS BLOB)) AS account_idx FROM dim_accounts
"""


def newest_cycle_violations(fact: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Key faults of the newest load cycle: ids that are missing or stored already, accounts and products that don't exist.

    One row per value: ``table_name``, ``key_column``, ``key_value``, ``violation`` (``null``, ``repeated`` or ``unknown``)
    and ``row_count``, for repeated ids over all cycles. The ids of earlier cycles are asked through an
    index, so their rows aren't shuffled to compare them.
    """
    newest = F.lit(fact.agg(F.max("batch_no")).first()[0])
    batch, stored = fact.where(F.col("batch_no") == newest), fact.where(~F.col("batch_no").eqNullSafe(newest))
    words = index_words(fact.count())
    index = materialize(index_keys(stored, "id", words))
    name = F.lit("fact_transactions").alias("table_name")

    def report(counts: DataFrame, key: str, violation: F.Column) -> DataFrame:
        value = F.col(key).cast("string").alias("key_value")
        return counts.select(name, F.lit(key).alias("key_column"), value, violation.alias("violation"), F.col("row_count").cast("long"))

    ids = batch_key_counts(batch, stored, "id", index, words).where("id is null or row_count > 1")
    parts = [report(ids, "id", F.when(F.col("id").isNull(), "null").otherwise("repeated"))]
    for key, parent in (("account_id", accounts), ("product_code", products)):
        used = key_counts(batch.where(F.col(key).isNotNull()), key)
        parts.append(report(used.join(parent.select(key), key, "left_anti"), key, F.lit("unknown")))
    return union_all(parts)


NEWEST_CYCLE_VIOLATIONS_SQL = """
WITH newest AS (SELECT * FROM fact_transactions WHERE batch_no = (SELECT max(batch_no) FROM fact_transactions))
SELECT 'fact_transactions' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, 'repeated' AS violation, count(*) AS row_count
FROM fact_transactions WHERE id IN (SELECT id FROM newest) GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'fact_transactions', 'id', NULL, 'null', count(*) FROM newest WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_transactions', 'account_id', account_id, 'unknown', count(*) FROM newest n
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_accounts a WHERE a.account_id = n.account_id) GROUP BY account_id
UNION ALL
SELECT 'fact_transactions', 'product_code', CAST(product_code AS VARCHAR), 'unknown', count(*) FROM newest n
WHERE product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_code = n.product_code) GROUP BY product_code
"""
