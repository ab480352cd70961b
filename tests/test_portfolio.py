"""The generated portfolio follows its rules, and appears whole or not at all."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.operators.editions import latest_edition
from spendscope.plans import portfolio
from spendscope.session import run_dir
from spendscope.sources.tables import Star, read_table, table_path

SIZE = {"customers": 150, "rows": 1000}
TABLES = ("dim_products", "dim_customers", "dim_accounts", "fact_transactions")


def tables(spark, folder):
    return {t: sorted(map(str, spark.read.parquet(table_path(folder, t)).collect())) for t in TABLES}


def test_every_account_follows_its_number(spark, sf001):
    got = jobs.generate_portfolio(spark, sf001, **SIZE).orderBy("account_number").collect()
    names = {r.product_code: r.product_name for r in read_table(spark, sf001, "dim_products").collect()}
    for n, r in enumerate(got, 1):
        code = next(c for bound, c in ((40, 101), (65, 102), (87, 104), (100, 103)) if n % 100 < bound)
        assert r[:7] == (
            f"ACCT-{n:08d}", 21 + n % 55, ("Single", "Married", "Divorced")[n % 3],
            ("New York", "California", "Texas", "Florida", "Illinois")[n % 5], code, names[code],
            dt.date(2026, 1, 24) - dt.timedelta(30 + n % 700),
        )
        assert 5 <= r.pass1_rows <= 15 and r.pass2_rows in (6, 7)
    assert len(got) == 150 and sum(r.pass2_rows for r in got) == 1000


def test_seed_and_clock_change_only_what_they_should(spark, sf001):
    products = read_table(spark, sf001, "dim_products").where("product_code > 102")
    make = lambda seed, now: portfolio.write_portfolio(spark, products, run_dir(spark, "made"), 60, 300, seed, now)
    first, same, clock = make("a", "2026-01-24 00:00:00"), make("a", "2026-01-24 00:00:00"), make("a", "2026-03-01 06:00:00")
    assert tables(spark, first) == tables(spark, same)
    moved = {"dim_customers": ["customer_birthdate"], "dim_accounts": ["account_start_date"], "fact_transactions": ["trx_timestamp"]}
    for t in TABLES:
        a, b = (spark.read.parquet(table_path(f, t)).drop(*moved.get(t, [])) for f in (first, clock))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    other = make("b", "2026-01-24 00:00:00")
    plain = lambda f: sorted(map(tuple, spark.read.parquet(table_path(f, "dim_customers")).drop("customer_id").collect()))
    assert plain(first) == plain(other) and tables(spark, first)["fact_transactions"] != tables(spark, other)["fact_transactions"]


def test_a_run_that_stops_leaves_the_old_portfolio(spark, sf001, monkeypatch):
    target = run_dir(spark, "portfolio")
    assert latest_edition(spark, target) is None
    jobs.generate_portfolio(spark, sf001, target=target, **SIZE)
    old = latest_edition(spark, target)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(portfolio, "populate_fact", stop)
        jobs.generate_portfolio(spark, sf001, target=target, customers=10, rows=100)
    assert latest_edition(spark, target) == old and spark.read.parquet(table_path(old, "dim_accounts")).count() == 150
    jobs.generate_portfolio(spark, sf001, target=target, customers=10, rows=100)
    assert spark.read.parquet(table_path(latest_edition(spark, target), "dim_accounts")).count() == 10


def test_accounts_without_a_number_get_dated_rows(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    assert not Star.read(spark, path).accounts.where("account_number is null").isEmpty()
    written = jobs.populate_fact_transactions(spark, path, rows=20_000)
    assert written.where("trnx_date is null or credit_card_number is null").isEmpty()
    low, high = written.agg(F.min("trnx_date"), F.max("trnx_date")).first()
    assert dt.date(2024, 12, 1) <= low and high <= dt.date(2026, 1, 24)
