"""Intervals hold what they promise, dated terms and masked copies keep every amount."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.plans import cashback, intervals, masking, terms
from spendscope.plans.spend import Spend
from spendscope.session import run_dir
from spendscope.sources.tables import Star, table_path


def portfolio(spark, path):
    star = Star.read(spark, path)
    return cashback.Portfolio(Spend(star.fact, star.accounts, star.customers))


@pytest.mark.parametrize("exact", [5000, 20])
def test_intervals_are_near_the_quantiles_of_all_resamples(spark, sf001, monkeypatch, exact):
    monkeypatch.setattr(intervals, "EXACT_CUSTOMERS", exact)
    made = portfolio(spark, sf001)
    got = intervals.cannibalization_intervals(made)
    report = {(r.segment, r.category): r for r in cashback.cannibalization(made).collect()}
    spent = made.eligible_labelled().toPandas()
    rng = np.random.default_rng(8)
    for r in got.collect():
        assert (r.cashback_cost, r.cannibalized) == (report[r.segment, r.category].cashback_cost, report[r.segment, r.category].cannibalized)
        own = spent[(spent.segment == r.segment) & (spent.category == r.category)]
        k = rng.poisson(1, (20_000, len(own)))
        amounts = own.spend.astype(float).to_numpy()
        for low, high, x in ((r.cost_low, r.cost_high, amounts), (r.cannibalized_low, r.cannibalized_high, amounts * own.heavy.to_numpy())):
            total = np.round(0.03 * (k @ x), 2)
            if not x.any():
                assert low == high == 0
                continue
            assert (total < float(low) - 0.005).mean() <= 0.04 and (total <= float(low) + 0.005).mean() >= 0.01
            assert (total > float(high) + 0.005).mean() <= 0.04 and (total >= float(high) - 0.005).mean() >= 0.01
    again = intervals.cannibalization_intervals(portfolio(spark, sf001))
    assert sorted(got.collect()) == sorted(again.collect())


def test_terms_that_start_on_one_day_and_spend_before_the_first(spark, sf001):
    """Made up for the test: two revisions on one day, one that never holds, and a product without terms."""
    star = Star.read(spark, sf001)
    spend = Spend(star.fact, star.accounts, star.customers)
    day = dt.date(2025, 6, 1)
    rows = [(101, 1, day, 1.0), (101, 2, day, 2.0), (101, 3, dt.date(2030, 1, 1), 9.0), (102, 0, dt.date(2000, 1, 1), 5.0)]
    made = spark.createDataFrame(rows, "product_code int, revision int, valid_from date, cashback_pct double")
    made = made.withColumn("cashback_pct", F.col("cashback_pct").cast("decimal(6,2)"))
    got = terms.rewards_by_dated_terms(spend, star.products, made).collect()
    assert {(r.product_code, r.revision) for r in got if r.product_code < 103} == {(101, None), (101, 2), (102, 0)}
    for r in got:
        assert abs(float(r.rewards) - float(r.eligible_spend) * float(r.cashback_pct or 0) / 100) <= 0.006
    total = {r.product_code: r.eligible_spend for r in jobs.portfolio_by_product(spark, sf001).collect()}
    for code in {r.product_code for r in got}:
        assert sum(r.eligible_spend for r in got if r.product_code == code) == total[code]


def test_masked_copy_joins_and_reports_like_the_original(spark, data_dir):
    path, target = os.path.join(data_dir, "odd"), run_dir(spark, "masked")
    got = jobs.share_masked_portfolio(spark, path, "made up for the test", target)
    star, copy = Star.read(spark, path), Star.read(spark, target)
    given = {r.id: r for r in masking.fact_with_owners(star).collect()}
    found = {r.id: r for r in got.collect()}
    assert found.keys() == given.keys() and copy.fact.count() == star.fact.count()
    for column, size in masking.TOKENS.items():
        pairs = {(given[i][column], found[i][column]) for i in given}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a is None) == (b is None) and (b is None or len(b) <= size and a != b) for a, b in pairs)
    for i, r in found.items():
        born = given[i].customer_birthdate
        assert r.customer_birthdate == (born and born.replace(month=1, day=1)) and r.zipcode == (given[i].zipcode and given[i].zipcode[:3])
    assert copy.customers.where("customer_email is not null or customer_contact_no is not null").isEmpty()
    assert copy.fact.where("ip_address is not null").isEmpty()
    for report in (jobs.cashback_cannibalization, jobs.geo_segments):
        assert sorted(map(str, report(spark, path).collect())) == sorted(map(str, report(spark, target).collect()))
    other = masking.masked(star.accounts, "another key").select("account_id")
    same = masking.masked(star.accounts, "made up for the test").select("account_id")
    assert other.join(copy.accounts, "account_id").isEmpty() and same.exceptAll(copy.accounts.select("account_id")).isEmpty()
    assert table_path(target, "x").startswith(target)


def test_the_key_shows_in_no_plan(spark, sf001):
    masked = masking.masked(Star.read(spark, sf001).accounts, "my secret")
    assert "my secret" not in masked._jdf.queryExecution().toString()
