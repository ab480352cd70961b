"""Offer planning and fraud screening: SQL statements of the reports, and the laws of the random draw."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from compare import assert_same
from spendscope import jobs
from spendscope.operators import integrity
from spendscope.plans import fraud, offers
from spendscope.schema import FACT

CASES = [
    (jobs.card_fraud_alerts, fraud.CARD_FRAUD_ALERTS_SQL),
    (jobs.merchant_affinity, offers.MERCHANT_AFFINITY_SQL),
    (jobs.spend_restatements, offers.SPEND_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), path, sql)


def test_offer_groups_are_balanced_and_repeatable(spark, sf001):
    rows = jobs.offer_test_groups(spark, sf001).collect()
    sizes = defaultdict(Counter)
    for r in rows:
        sizes[r.segment, r.heavy][r.test_group] += 1
    assert all(abs(n["offer"] - n["control"]) <= 1 for n in sizes.values())
    assert {(r.customer_id, r.segment) for r in rows} == {tuple(r) for r in jobs.value_segments(spark, sf001).collect()}
    heavy = {r.customer_id: (r.heavy, r.eligible_spend) for r in jobs.heavy_spenders(spark, sf001).collect()}
    assert all((r.heavy, r.eligible_spend) == heavy.get(r.customer_id, (False, Decimal("0.00"))) for r in rows)

    drawn = {r.customer_id: r.test_group for r in rows}
    assert drawn == {r.customer_id: r.test_group for r in jobs.offer_test_groups(spark, sf001).collect()}
    assert drawn != {r.customer_id: r.test_group for r in jobs.offer_test_groups(spark, sf001, seed="another").collect()}


def test_alerts_look_back_over_the_ends_of_spans_and_include_their_limits(spark):
    """Made-up charges around many midnights: each pair is exactly 24 hours apart, or a second more."""
    rows, day = [], dt.timedelta(days=1)
    for i in range(12):
        at = dt.datetime(2025, 3, 1, 0, 0, 1) + i * 3 * day
        gap = day if i % 2 == 0 else day + dt.timedelta(seconds=1)
        for k, t in enumerate((at, at + gap)):
            row = {"id": 2 * i + k, "account_id": "a", "trx_timestamp": t, "merchant_code": "9135", "status": "approved "}
            rows.append(row | {"trnx_amt": Decimal(i + 1), "batch_no": 1})
    fact = spark.createDataFrame([tuple(r.get(c) for c in FACT.names) for r in rows], FACT)
    found = fraud.card_fraud_alerts(fact).collect()
    assert sorted(r.id for r in found if r.repeated_charge) == [2 * i + 1 for i in range(0, 12, 2)]
    assert len(found) == 6


@pytest.mark.parametrize("limit", [0, 1000])
def test_orphans_are_the_same_by_broadcast_and_by_shuffle(spark, monkeypatch, limit):
    monkeypatch.setattr(integrity, "BROADCAST_KEYS", limit)
    child = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (None, "z"), (3, "x")], "id int, fk string")
    parent = spark.createDataFrame([("x",), (None,)], "pk string")
    found = integrity.orphan_rows(child, "fk", parent, "pk")
    assert found.columns == ["id", "fk"]
    assert Counter(map(tuple, found.collect())) == Counter([(2, "y"), (2, "y"), (None, "z")])
