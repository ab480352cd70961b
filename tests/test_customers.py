"""Clean customers equal a row-by-row reading of the rules; lapse probabilities are useful and never look ahead."""

import datetime as dt
import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.plans import cleaning, lapse
from spendscope.plans.spend import Spend
from spendscope.schema import CUSTOMERS, TEXT_LENGTHS
from spendscope.sources.tables import Star

AS_OF = dt.date(2026, 1, 24)
NAMES = CUSTOMERS.fieldNames()


def expected(rows):
    limits = TEXT_LENGTHS["dim_customers"]

    def text(row, c):
        v = row[c]
        v = v and unicodedata.normalize("NFC", v.lower() if c == "customer_email" else v).strip()
        return v if v and len(v) <= limits[c] else None

    tidy = [row | {c: text(row, c) for c in limits} for row in rows]
    for c in cleaning.LABELS:
        n = Counter(r[c] for r in tidy if r[c])
        best = {}
        for v in sorted(n, key=lambda v: (-n[v], v)):
            best.setdefault(v.lower(), v)
        for r in tidy:
            r[c] = r[c] and best[r[c].lower()]
    out = []
    for given, r in zip(rows, tidy, strict=True):
        b = r["customer_birthdate"]
        years = b and AS_OF.year - b.year - ((b.month, b.day) > (AS_OF.month, AS_OF.day))
        valid = b is not None and 21 <= years <= 120
        age = r["customer_age"]
        r["customer_age"] = years if valid else age if age is not None and 21 <= age <= 120 else None
        r["customer_birthdate"] = b if valid else None
        r["zipcode"] = r["zipcode"][:5] if r["zipcode"] and re.fullmatch(r"[0-9]{5}(-[0-9]{4})?", r["zipcode"]) else None
        dropped = ",".join(c for c in NAMES if given[c] is not None and r[c] is None)
        out.append(tuple(r[c] for c in NAMES) + (dropped or None,))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_clean_customers(spark, data_dir, size):
    path = os.path.join(data_dir, size)
    got = jobs.clean_customers(spark, path)
    assert got.columns == [*NAMES, "dropped"]
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == expected(pq.read_table(f"{path}/dim_customers.parquet").to_pylist())
    again = cleaning.clean_customers(got.drop("dropped")).drop("given")
    assert sorted(map(tuple, again.collect()), key=str) == [(*r[:-1], None) for r in rows]


def test_dropped_values_and_many_labels(spark, monkeypatch):
    """Made up for the test: one spelling per label, also when labels are too many to send to every task."""
    monkeypatch.setattr(cleaning, "BROADCAST_LABELS", 0)
    rows = [("a", 20, " new york", "x@Y.org"), ("b", None, "New York ", " "), ("c", 30, "New York", None), ("d", 40, "", None)]
    given = spark.createDataFrame(rows, "customer_id string, customer_age int, city string, customer_email string")
    customers = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in CUSTOMERS.fields])
    cleaned = cleaning.clean_customers(customers)
    assert [(r.city, r.customer_email, r.dropped) for r in cleaned.orderBy("customer_id").collect()] == [
        ("New York", "x@y.org", "customer_age"), ("New York", None, "customer_email"), ("New York", None, None), (None, None, "city")
    ]
    assert sorted(map(tuple, cleaning.dropped_values(cleaned).collect())) == [("a", "customer_age", "20"), ("b", "customer_email", " "), ("d", "city", "")]


def test_lapse_probabilities_beat_the_average(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    star = Star.read(spark, path)
    spend = Spend(star.fact, star.accounts, star.customers)
    scored = lapse.lapse_prediction(spend).toPandas()
    now = scored[scored.scored_on == AS_OF]
    assert len(now) and now.lapsed.isna().all() and scored.lapse_probability.between(0, 1).all()
    past = scored[scored.scored_on == dt.date(2025, 10, 26)]
    earlier = lapse.active_customers(lapse.daily_purchases(spend), dt.date(2025, 7, 28), 90)
    average = earlier.agg(F.avg(F.col("lapsed").cast("double"))).first()[0]
    lapsed = past.lapsed.astype(float)
    assert len(past) >= 1000
    assert ((past.lapse_probability - lapsed) ** 2).mean() < 0.95 * ((average - lapsed) ** 2).mean()


def test_later_purchases_change_no_probability(spark, sf001):
    star = Star.read(spark, sf001)
    score = lambda fact: sorted(
        (r.customer_id, r.lapse_probability)
        for r in lapse.lapse_prediction(Spend(fact, star.accounts, star.customers), ("2025-10-26",)).collect()
    )
    assert score(star.fact) == score(star.fact.where("trnx_date <= '2025-10-26'").repartition(7)) != []
    assert score(star.fact.limit(0)) == []
