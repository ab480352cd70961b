"""Approximate reports stay within their error bounds; models meet their defining conditions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from spendscope import jobs
from spendscope.plans import models
from spendscope.plans.cashback import Portfolio
from spendscope.plans.spend import SPEND_ROWS_SQL, Spend
from spendscope.schema import DEFAULT_AS_OF
from spendscope.sources.tables import Star

EXACT_CARDS_SQL = """
SELECT a.product_code, count(DISTINCT f.credit_card_number) AS cards, count(DISTINCT f.id) AS ids
FROM fact_transactions f LEFT JOIN dim_accounts a ON f.account_id = a.account_id
WHERE f.credit_card_number IS NOT NULL GROUP BY a.product_code
"""

EXACT_REACH_SQL = (
    "WITH "
    + SPEND_ROWS_SQL.format(as_of="9999-12-31").replace(
        "AND trnx_date > DATE '9999-12-31' - INTERVAL 12 MONTH\n          AND trnx_date <= DATE '9999-12-31'",
        "AND trnx_date IS NOT NULL",
    )
    + """
SELECT merchant_code, CAST(date_trunc('month', trnx_date) AS DATE) AS month, count(*) AS n,
       count(DISTINCT customer_id) AS customers
FROM spend GROUP BY ALL"""
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cards_within_five_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    _, exact = duck(path, EXACT_CARDS_SQL)
    got = {r.product_code: r for r in jobs.approx_distinct_cards(spark, path).collect()}
    assert set(got) == {e[0] for e in exact}
    for code, cards, ids in exact:
        assert got[code].transactions == ids
        assert abs(got[code].distinct_cards - cards) <= 0.05 * cards


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merchant_reach(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    _, exact = duck(path, EXACT_REACH_SQL)
    got = {(r.merchant_code, r.month): r for r in jobs.approx_merchant_reach(spark, path).collect()}
    assert len(got) == len(exact)
    for code, month, n, customers in exact:
        r = got[(code, month)]
        assert r.transactions == n
        assert abs(r.customers_approx - customers) <= 0.05 * customers


def test_amount_quantiles_rank_error(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    _, rows = duck(
        path,
        """SELECT CASE WHEN trim(merchant_code) IN ('9135','9136','9139','9140','9142','9150') THEN 'shopping'
                  WHEN trim(merchant_code) IN ('9145','9146','9148') THEN 'travel' ELSE 'other' END, trnx_amt
           FROM (SELECT DISTINCT id, merchant_code, trnx_amt FROM fact_transactions
                 WHERE upper(trim(status)) = 'APPROVED' AND trnx_amt IS NOT NULL)""",
    )
    by_cat = {}
    for cat, amt in rows:
        by_cat.setdefault(cat, []).append(amt)
    for r in jobs.approx_amount_quantiles(spark, path).collect():
        amounts = sorted(by_cat[r.category])
        n = len(amounts)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_kmeans_is_a_fixed_point(spark, data_dir):
    star = Star.read(spark, os.path.join(data_dir, "sf0.01"))
    out, centres = models.rfm_kmeans(Portfolio(Spend(star.fact, star.accounts, star.customers)), k=4)
    rows = out.select("cluster", "features").collect()
    x = np.array([r.features.toArray() for r in rows])
    assigned = np.array([r.cluster for r in rows])
    c = np.array(centres)
    nearest = np.argmin(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == assigned).mean() > 0.99
    for j in range(len(c)):
        if (assigned == j).any():
            assert np.allclose(x[assigned == j].mean(axis=0), c[j], atol=1e-2)


def test_forecast_weighs_own_spend_by_what_lasts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    star = Star.read(spark, path)
    spend = Spend(star.fact, star.accounts, star.customers)
    out = {r.customer_id: r for r in models.baseline_spend_forecast(spend).collect()}
    assert set(out) == {r.customer_id for r in Portfolio(spend).heavy.where("heavy").collect()}
    _, rows = duck(
        path,
        "WITH "
        + SPEND_ROWS_SQL.format(as_of=DEFAULT_AS_OF)
        + f"""
        SELECT customer_id,
          coalesce(sum(trnx_amt) FILTER (WHERE trnx_date <= DATE '{DEFAULT_AS_OF}' - INTERVAL 6 MONTH), 0),
          coalesce(sum(trnx_amt) FILTER (WHERE trnx_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 6 MONTH), 0)
        FROM (SELECT DISTINCT customer_id FROM dim_accounts JOIN dim_customers USING (customer_id))
        LEFT JOIN (SELECT * FROM spend WHERE category IN ('shopping', 'travel')) USING (customer_id)
        GROUP BY customer_id""",
    )
    x, y = np.array([r[1:] for r in rows], float).T
    half = max(0, np.cov(x, y, bias=True)[0, 1] / (x.var() + y.var()) * 2)
    weight, past = 2 * half / (1 + half), dict(zip([r[0] for r in rows], x + y, strict=True))
    for customer, r in out.items():
        assert float(r.trailing_eligible_spend) == pytest.approx(past[customer])
        assert float(r.forecast_spend) == pytest.approx((x + y).mean() + weight * (past[customer] - (x + y).mean()), abs=0.02)


def test_forecast_comes_close_to_the_year_after(spark):
    """Two years of purchases in bursts, made up for the test; how often a customer has one lasts, when is chance."""
    rng, rows = np.random.default_rng(4), []
    begin, customers = np.datetime64("2024-01-25"), 1500
    following = np.zeros(customers)
    for customer, bursts in enumerate(rng.poisson(rng.gamma(1.5, 3, customers))):
        for day in rng.integers(0, 731, bursts):
            for d in begin + day + rng.integers(0, 20, 5):
                amount = int(rng.integers(20, 200))
                if np.datetime64("2025-01-24") < d <= np.datetime64("2026-01-24"):
                    following[customer] += amount
                rows.append((len(rows), f"a{customer}", d.item(), amount, "9135", "APPROVED"))
    fact = spark.createDataFrame(rows, "id long, account_id string, trnx_date date, trnx_amt int, merchant_code string, status string")
    fact = fact.withColumn("trnx_amt", F.col("trnx_amt").cast("decimal(10,2)"))
    accounts = spark.range(customers).selectExpr("concat('a', id) as account_id", "cast(id as string) as customer_id")
    out = models.baseline_spend_forecast(Spend(fact, accounts, accounts, as_of="2025-01-24")).collect()
    truth = np.array([following[int(r.customer_id)] for r in out])
    forecast, past = (np.array([float(r[c]) for r in out]) for c in ("forecast_spend", "trailing_eligible_spend"))
    spenders = fact.where("trnx_date > '2024-01-24' and trnx_date <= '2025-01-24'").select("account_id").distinct().count()
    assert len(out) == pytest.approx(spenders / 5, rel=0.02)
    assert abs(forecast.sum() / truth.sum() - 1) < 0.1 < past.sum() / truth.sum() - 1
    assert ((forecast - truth) ** 2).mean() < 0.8 * ((past - truth) ** 2).mean()
    assert models.baseline_spend_forecast(Spend(fact.limit(0), accounts, accounts)).collect() == []


def test_cluster_profile_matches_brute_force(spark):
    from decimal import Decimal

    # Made-up customers: two clusters, one customer without a segment row.
    assigned = spark.createDataFrame(
        [("a", 0, 10, 3, Decimal("100.00")), ("b", 0, 20, 5, Decimal("300.01")), ("c", 1, 200, 1, Decimal("5.00")),
         ("d", 1, 100, 2, Decimal("7.50")), ("e", 1, 300, 1, None)],
        "customer_id string, cluster int, recency_days int, frequency long, monetary decimal(18,2)",
    )
    segments = spark.createDataFrame([("a", "high"), ("b", "high"), ("c", "low"), ("d", "high")], "customer_id string, segment string")
    got = {r.cluster: r for r in models.cluster_profile(assigned, segments).collect()}
    assert (got[0].customers, got[0].mean_recency_days, got[0].mean_frequency, str(got[0].mean_monetary)) == (2, 15.0, 4.0, "200.01")
    assert (got[0].high_value_customers, got[0].high_value_share) == (2, 1.0)
    assert (got[1].customers, got[1].mean_recency_days, str(got[1].mean_monetary)) == (3, 200.0, "6.25")
    assert (got[1].high_value_customers, got[1].high_value_share) == (1, 0.3333)


def test_kmeans_profile_covers_every_scored_customer(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    profile = jobs.rfm_kmeans_profile(spark, path).collect()
    scored = jobs.rfm_metrics(spark, path).count()
    assert sum(r.customers for r in profile) == scored
    assert len(profile) <= 4 and all(0 <= r.high_value_share <= 1 for r in profile)
