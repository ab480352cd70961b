"""Load cycles: each is published or refused as a whole, and every refresh equals a full run over what had arrived."""

import datetime as dt
import os
import uuid
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from spendscope import jobs
from spendscope.operators import integrity
from spendscope.operators.logged_table import LoggedTable
from spendscope.plans import cashback, cycles, spend
from spendscope.plans.spend import Spend, owned_accounts
from spendscope.session import run_dir
from spendscope.sources.tables import Star


def expected(path, most=0.02):
    read = lambda t, *c: pq.read_table(f"{path}/{t}.parquet", columns=list(c)).to_pylist()
    accounts = {r["account_id"] for r in read("dim_accounts", "account_id")}
    products = {r["product_code"] for r in read("dim_products", "product_code")}
    by_cycle, seen, out = defaultdict(dict), set(), []
    for r in read("fact_transactions", "batch_no", "id", "account_id", "product_code", "trnx_id"):
        by_cycle[r["batch_no"]][r["id"]] = r
    for cycle, rows in sorted(by_cycle.items()):
        own, orphans, resent = set(), 0, 0
        for _, r in sorted(rows.items()):
            if r["account_id"] not in accounts | {None} or r["product_code"] not in products | {None}:
                orphans += 1
            elif r["trnx_id"] is not None and r["trnx_id"] in seen | own:
                resent += 1
            else:
                own.add(r["trnx_id"])
        accepted = orphans + resent <= most * len(rows)
        seen |= own if accepted else set()
        out.append((cycle, len(rows), orphans, resent, accepted, len(rows) - orphans - resent if accepted else 0))
    return out


def test_cycles_are_published_whole_or_not_at_all(spark, sf001):
    got = sorted(map(tuple, jobs.publish_load_cycles(spark, sf001).collect()))
    assert got == expected(sf001)
    assert {r[4] for r in got} == {True, False}


def test_cycles_with_more_keys_than_can_be_sent_around(spark, sf0001, monkeypatch):
    monkeypatch.setattr(integrity, "BROADCAST_KEYS", 0)
    assert sorted(map(tuple, jobs.publish_load_cycles(spark, sf0001).collect())) == expected(sf0001)


def test_publishing_resumes_after_a_stop(spark, data_dir, monkeypatch):
    path, name, folder = os.path.join(data_dir, "sf0.001"), f"published_{uuid.uuid4().hex[:8]}", run_dir(spark, "cycles")
    star = Star.read(spark, path)
    publish = lambda: cycles.publish_cycles(spark, name, folder, star.fact, star.accounts, star.products, 0.05)
    commit, calls = LoggedTable.commit, []

    def stopping(self, *args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        commit(self, *args)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(LoggedTable, "commit", stopping)
        publish()
    log = sorted(map(tuple, publish().collect()))
    assert log == expected(path, 0.05)
    published = spark.table(name)
    assert published.count() == published.select("id").distinct().count() == sum(r[5] for r in log)
    assert spark.table(f"{name}_held_back").count() == sum(r[2] + r[3] for r in log)


def test_every_edition_equals_a_full_run(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    star = Star.read(spark, path)
    editions = defaultdict(set)
    for r in jobs.refresh_baseline_spend(spark, path).collect():
        editions[r.batch_no, r.as_of].add(tuple(r)[1:2] + tuple(r)[3:])
    days = sorted((r.batch_no, r.trnx_date) for r in star.fact.select("batch_no", "trnx_date").distinct().where("trnx_date is not null").collect())
    assert sorted(b for b, _ in editions) == sorted({b for b, _ in days})
    for (batch, as_of), rows in editions.items():
        assert as_of == min(dt.date(2026, 1, 24), max(d for b, d in days if b <= batch))
        if batch % 5 == 0:
            so_far = Spend(star.fact.where(star.fact.batch_no <= batch), star.accounts, star.customers, as_of=str(as_of))
            assert rows == set(map(tuple, cashback.baseline_spend(so_far).collect()))


def test_a_cycle_without_dates_has_an_edition(spark, data_dir):
    star = Star.read(spark, os.path.join(data_dir, "sf0.001"))
    undated = star.fact.where("batch_no = 1").selectExpr("* except (trnx_date)", "cast(null as date) trnx_date")
    name, folder = f"undated_{uuid.uuid4().hex[:8]}", run_dir(spark, "undated")
    got = cycles.refresh_baseline(spark, name, folder, undated, star.accounts, star.customers)
    assert sorted(map(tuple, got.collect())) == [(1, c, None, 0, 0, 0) for c in ("shopping", "travel")]


def test_only_ids_sent_more_than_once_are_looked_for(spark, sf001, monkeypatch):
    """A cycle has more rows than can be sent around here; those that share their id with others are few."""
    monkeypatch.setattr(integrity, "BROADCAST_KEYS", 300)
    monkeypatch.setattr(integrity, "split_hot_join", lambda *_: pytest.fail("all rows were shuffled"))
    assert sorted(map(tuple, jobs.publish_load_cycles(spark, sf001).collect())) == expected(sf001)


def test_owners_are_found_once_for_all_cycles(spark, sf0001, monkeypatch):
    calls = []

    def counted(*tables):
        calls.append(tables)
        return owned_accounts(*tables)

    for module in (cycles, spend):
        monkeypatch.setattr(module, "owned_accounts", counted, raising=False)
    assert jobs.refresh_baseline_spend(spark, sf0001).count() > 2
    assert len(calls) == 1
