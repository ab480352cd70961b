"""The star as typed catalog tables, and appends to them by column name.

A warehouse keeps the four star tables (products, customers, accounts,
transactions) as typed Parquet tables in one namespace. ``create_star_tables``
declares the namespace and the tables when missing; a rerun keeps existing
tables and their rows. ``append_by_name`` adds a batch's rows matching columns
by name and casting them to the declared types, so a batch with its columns in
another order, with extra columns or with text-typed values lands correctly.
Rows a typed table cannot hold (a value that does not convert, text longer than
declared) are held back with the first failing rule instead of failing the
whole append.

Each batch is checked in one pass and staged once as Parquet, partitioned by
outcome; the append then reads the staged passing rows, so the checks run
once however the append is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators.integrity import too_long, union_all
from spendscope.schema import SCHEMAS, TEXT_LENGTHS
from spendscope.session import finished_writes, write_once

# Parents before children, so foreign keys always point at rows already stored.
STAR_TABLES = ("dim_products", "dim_customers", "dim_accounts", "fact_transactions")


def table_ddl(schema: T.StructType) -> str:
    """Column list of a ``CREATE TABLE`` statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_star_tables(spark: SparkSession, namespace: str, location: str) -> dict[str, str]:
    """Create ``namespace`` and the four typed star tables under ``location`` if missing.

    Returns table name -> qualified catalog name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    names = {}
    for table in STAR_TABLES:
        names[table] = f"`{namespace}`.`{table}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {names[table]} ({table_ddl(SCHEMAS[table])}) "
            f"USING parquet LOCATION '{location}/{table}'"
        )
    return names


def conform_by_name(batch: DataFrame, declared: T.StructType, lengths: dict[str, int]) -> DataFrame:
    """``batch`` as the declared columns (matched by name, missing ones null) plus ``reason``.

    ``reason`` is null for rows that fit, else the first failing rule:
    ``type:<column>`` when a present value does not convert, ``length:<column>``
    when converted text is longer than declared.
    """
    present = set(batch.columns)
    cast = {
        f.name: (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        for f in declared.fields
    }
    rules = [
        F.when(F.col(f.name).isNotNull() & cast[f.name].isNull(), F.lit(f"type:{f.name}"))
        for f in declared.fields
        if f.name in present
    ]
    type_reason = F.coalesce(*rules, F.lit(None).cast("string")).alias("_type")
    converted = batch.select(*[cast[f.name].alias(f.name) for f in declared.fields], type_reason)
    long_rules = [F.when(p, F.lit(f"length:{c}")) for c, p in too_long(converted, lengths).items()]
    reason = F.coalesce("_type", *long_rules, F.lit(None).cast("string"))
    return converted.withColumn("reason", reason).drop("_type")


def append_by_name(
    spark: SparkSession, batch: DataFrame, table: str, lengths: dict[str, int], staging: str
) -> DataFrame:
    """Append ``batch`` to catalog ``table`` by column name; return the staged rows with ``outcome``.

    ``outcome`` is ``append`` or ``held_back``; held-back rows keep their ``reason``. A repeated call with
    the same ``staging`` appends only what is missing: nothing after a finished call, and after one that stopped
    anywhere, its commit included, the rows that didn't arrive. Complete a stopped append before the next one to
    the same table begins.
    """
    declared = spark.table(table).schema
    checked = conform_by_name(batch, declared, lengths)
    outcome = F.when(F.col("reason").isNull(), "append").otherwise("held_back")
    staged = spark.read.parquet(write_once(checked.withColumn("outcome", outcome), staging, partition_by=["outcome"]))
    passing = staged.where(F.col("outcome") == "append").select(
        *[F.col(f.name).cast(f.dataType) for f in declared.fields]
    )
    done = f"{staging.rstrip('/')}-appended"
    if not finished_writes(spark, done):
        _missing(spark, passing, table, f"{staging.rstrip('/')}-before").write.insertInto(table)
        write_once(spark.range(0), done)
    return staged


def _missing(spark: SparkSession, rows: DataFrame, table: str, before: str) -> DataFrame:
    """Those ``rows`` that aren't in files that ``table`` gained since its files were first listed at ``before``.

    A first attempt compares nothing, and a later one reads only what an earlier attempt wrote.
    """
    spark.catalog.refreshTable(table)
    files = spark.table(table).inputFiles()
    listed = write_once(spark.createDataFrame([(f,) for f in files], "file string"), before)
    new = set(files) - {r.file for r in spark.read.parquet(listed).collect()}
    if not new:
        return rows
    return rows.exceptAll(spark.read.schema(rows.schema).parquet(*sorted(new)))


def load_star(spark: SparkSession, tables: dict[str, DataFrame], namespace: str, location: str) -> DataFrame:
    """Create the typed star in ``namespace`` and append ``tables`` to it, parents first.

    One row per table: its declared column list, rows appended, rows held back
    and rows stored in the table afterwards.
    """
    names = create_star_tables(spark, namespace, location)
    parts = []
    for table in STAR_TABLES:
        lengths = TEXT_LENGTHS.get(table, {})
        staged = append_by_name(spark, tables[table], names[table], lengths, f"{location}/_staging/{table}")
        label = F.lit(table).alias("table_name")
        parts.append(staged.select(label, "outcome"))
        parts.append(spark.table(names[table]).select(label, F.lit("stored").alias("outcome")))
    declared = spark.createDataFrame(
        [(t, table_ddl(spark.table(names[t]).schema), len(spark.table(names[t]).columns)) for t in STAR_TABLES],
        "table_name string, declared_columns string, column_count int",
    )
    counts = union_all(parts).groupBy("table_name").agg(
        F.count_if(F.col("outcome") == "append").alias("rows_appended"),
        F.count_if(F.col("outcome") == "held_back").alias("rows_held_back"),
        F.count_if(F.col("outcome") == "stored").alias("rows_stored"),
    )
    return declared.join(counts, "table_name", "left").select(
        "table_name",
        "declared_columns",
        "column_count",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_appended", "rows_held_back", "rows_stored")],
    )


# Reference SQL (DuckDB dialect, tables as views under their names): the given
# tables already carry the declared types, so rows are held back only for text
# longer than declared.
def _load_star_sql() -> str:
    parts = []
    for table in STAR_TABLES:
        over = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in TEXT_LENGTHS.get(table, {}).items()) or "false"
        parts.append(
            f"SELECT '{table}' AS table_name, '{table_ddl(SCHEMAS[table])}' AS declared_columns, "
            f"{len(SCHEMAS[table].fields)} AS column_count, "
            f"count(*) FILTER (WHERE NOT ({over})) AS rows_appended, "
            f"count(*) FILTER (WHERE {over}) AS rows_held_back FROM {table}"
        )
    return "\n  UNION ALL ".join(parts)


CREATE_STAR_SCHEMA_SQL = (
    "SELECT table_name, declared_columns, CAST(column_count AS INTEGER) AS column_count, CAST(rows_appended AS BIGINT) AS rows_appended, "
    "CAST(rows_held_back AS BIGINT) AS rows_held_back, CAST(rows_appended AS BIGINT) AS rows_stored FROM (\n  "
    + _load_star_sql()
    + "\n)"
)


def row_hash(columns: list[str]) -> F.Column:
    """A 64-bit hash of ``columns`` that also tells which of them are null, as decimal(38,0)
    so that a sum over any number of rows cannot overflow."""
    nulls = F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(*[F.col(c) for c in columns], nulls).cast("decimal(38,0)")


def reconcile_reload(source: DataFrame, staged: DataFrame, stored: DataFrame) -> DataFrame:
    """One row comparing a table with its reload through an export.

    rows_source, rows_exported (rows read back from the export), rows_stored,
    rows_held_back, and export_exact: the rows read back equal the source as a
    multiset (same count and the same order-independent sum of row hashes).
    Everything is one global aggregate with map-side partial sums; no rows move.
    """
    columns = source.columns
    no_outcome = F.lit(None).cast("string").alias("outcome")
    sides = (
        source.select(F.lit("source").alias("side"), row_hash(columns).alias("h"), no_outcome)
        .unionByName(staged.select(F.lit("exported").alias("side"), row_hash(columns).alias("h"), "outcome"))
        .unionByName(stored.select(F.lit("stored").alias("side"), F.lit(0).cast("decimal(38,0)").alias("h"), no_outcome))
    )

    def checksum(side: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("h"))), F.lit(0).cast("decimal(38,0)"))

    totals = sides.agg(
        F.count_if(F.col("side") == "source").alias("rows_source"),
        F.count_if(F.col("side") == "exported").alias("rows_exported"),
        F.count_if(F.col("side") == "stored").alias("rows_stored"),
        F.count_if(F.col("outcome") == "held_back").alias("rows_held_back"),
        checksum("source").alias("_source_sum"),
        checksum("exported").alias("_exported_sum"),
    )
    exact = (F.col("rows_source") == F.col("rows_exported")) & (F.col("_source_sum") == F.col("_exported_sum"))
    return totals.select(
        *[F.col(c).cast("long").alias(c) for c in ("rows_source", "rows_exported", "rows_stored", "rows_held_back")],
        exact.alias("export_exact"),
    )


# Reference SQL for the fact's reload: every row comes back, and rows with text
# longer than declared are held back from the typed table.
def _reload_fact_sql() -> str:
    over = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in TEXT_LENGTHS["fact_transactions"].items())
    return (
        "SELECT CAST(count(*) AS BIGINT) AS rows_source, CAST(count(*) AS BIGINT) AS rows_exported, "
        f"CAST(count(*) FILTER (WHERE NOT ({over})) AS BIGINT) AS rows_stored, "
        f"CAST(count(*) FILTER (WHERE {over}) AS BIGINT) AS rows_held_back, true AS export_exact "
        "FROM fact_transactions"
    )


RELOAD_EXPORTED_FACT_SQL = _reload_fact_sql()
