"""Typed star tables: creation is repeatable, appends match columns by name and hold back
rows the declared types cannot store."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from spendscope import jobs
from spendscope.plans import warehouse
from spendscope.schema import PRODUCTS
from spendscope.session import run_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_create_star_schema_matches_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same(jobs.create_star_schema(spark, path), path, warehouse.CREATE_STAR_SCHEMA_SQL)


def _fresh(spark):
    out = run_dir(spark, "warehouse-test")
    return f"wh_{uuid.uuid4().hex[:10]}", out


def test_tables_carry_declared_types_and_creation_is_repeatable(spark):
    namespace, out = _fresh(spark)
    names = warehouse.create_star_tables(spark, namespace, out)
    assert spark.table(names["dim_products"]).schema == PRODUCTS
    first = spark.createDataFrame([(101, "everyday")], "product_code int, product_name string")
    warehouse.append_by_name(spark, first, names["dim_products"], {}, f"{out}/stage")
    again = warehouse.create_star_tables(spark, namespace, out)
    assert again == names
    assert [r.product_code for r in spark.table(names["dim_products"]).collect()] == [101]


def test_append_matches_columns_by_name_and_holds_back_bad_rows(spark):
    namespace, out = _fresh(spark)
    names = warehouse.create_star_tables(spark, namespace, out)
    # A product batch with columns in another order, all as text, plus a column the table lacks;
    # the values are made up for the test.
    batch = spark.createDataFrame(
        [
            ("5.00", "101", "everyday", "5000.00", "19.99", "x"),
            ("6.00", "102", "p" * 101, "10000.00", "24.99", "x"),  # name longer than 100 characters
            ("4.00", "abc", "gold", "15000.00", "0.00", "x"),  # code is not an integer
            (None, "104", None, None, None, None),  # nulls convert to nulls
        ],
        "cashback_pct string, product_code string, product_name string, credit_line string, apr string, note string",
    )
    staged = warehouse.append_by_name(spark, batch, names["dim_products"], {"product_name": 100}, f"{out}/stage")
    stored = {r.product_code: r for r in spark.table(names["dim_products"]).collect()}
    assert set(stored) == {101, 104}
    assert str(stored[101].cashback_pct) == "5.00" and str(stored[101].credit_line) == "5000.00"
    assert stored[101].product_name == "everyday"
    assert stored[104].product_name is None
    held = sorted((r.product_name[:3] if r.product_name else None, r.reason) for r in staged.where("outcome = 'held_back'").collect())
    assert held == [("gol", "type:product_code"), ("ppp", "length:product_name")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reload_exported_fact_matches_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same(jobs.reload_exported_fact(spark, path), path, warehouse.RELOAD_EXPORTED_FACT_SQL)


def test_reload_with_small_chunks_is_exact(spark, sf0001):
    (r,) = jobs.reload_exported_fact(spark, sf0001, max_rows=97).collect()
    assert r.export_exact and r.rows_source == r.rows_exported == r.rows_stored + r.rows_held_back


def test_reconcile_detects_a_changed_or_moved_value(spark):
    source = spark.createDataFrame([(1, "a", None), (2, None, "b")], "id long, x string, y string")
    stored = source.limit(0)

    def staged(rows):
        return spark.createDataFrame(rows, "id long, x string, y string").withColumn("outcome", F.lit("append"))

    same = warehouse.reconcile_reload(source, staged([(2, None, "b"), (1, "a", None)]), stored).first()
    changed = warehouse.reconcile_reload(source, staged([(1, "a", None), (2, None, "c")]), stored).first()
    moved = warehouse.reconcile_reload(source, staged([(1, None, "a"), (2, None, "b")]), stored).first()
    empty = warehouse.reconcile_reload(source, staged([(1, "a", None), (2, "", "b")]), stored).first()
    assert same.export_exact and not changed.export_exact and not moved.export_exact and not empty.export_exact
