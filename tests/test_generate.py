"""Generated transactions equal a brute-force Python evaluation of the same rules."""

import datetime as dt
import hashlib
import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.operators.ranking import number_rows
from spendscope.plans import generate
from spendscope.schema import MERCHANT_DESCRIPTIONS
from spendscope.sources.tables import Star

SEED = generate.SEED
NOW = dt.datetime.fromisoformat(generate.NOW)
FIRST = dt.date.fromisoformat(generate.FIRST_DAY)


def h32(salt, text):
    return int(hashlib.md5(f"{SEED}:{salt}:{text}".encode()).hexdigest()[:8], 16)


def h(text):
    return h32("h", text)


def cents(salt, key, lo, hi):
    return Decimal(lo + h32(salt, key) % (hi - lo + 1)) / 100


def uuid_of(key):
    m = hashlib.md5(f"{SEED}:trnx_id:{key}".encode()).hexdigest()
    return f"{m[:8]}-{m[8:12]}-{m[12:16]}-{m[16:20]}-{m[20:32]}"


def zip_of(key, n):
    r = h32("zip", key) / float(1 << 32)
    pick = n % 5
    if pick == 0:
        return str(math.floor(10001 + r * 483))
    if pick == 1:
        return str(math.floor(27001 + r * 800))
    if pick == 2:
        return str(math.floor(75001 + r * 999))
    if pick == 3:
        return "0" + str(math.floor(1001 + r * 1200))
    return str(math.floor(85001 + r * 500))


def row(pass_name, acct, n, offset):
    account_id, number, product = acct
    key = f"{pass_name}:{account_id}:{n}"
    status = (
        "DUPLICATE_BATCH" if n % 50 == 0 else "CHARGEBACK_PROCESSED" if n % 20 == 0
        else "DECLINED" if n % 5 == 0 else "APPROVED"
    )
    return (
        n, account_id, product, str(9135 + n % 16), MERCHANT_DESCRIPTIONS[n % 16],
        "37" + str(h(f"{number}{n}")).rjust(13, "0"), uuid_of(key), cents("amount", key, 1000, 150000),
        FIRST + dt.timedelta(days=offset), NOW - dt.timedelta(minutes=n % 525600), zip_of(key, n),
        f"192.168.{n % 255}.{(7 * n) % 255}", "Credit_card",
        Decimal("39.00") if n % 10 == 0 else Decimal("0.00"),
        cents("interest", key, 0, 5000) if n % 8 == 0 else Decimal("0.00"),
        cents("credits", key, 0, 20000) if n % 4 == 0 else Decimal("0.00"),
        cents("balance", key, 0, 300000), status,
    )


def owned_accounts(path):
    customers = {r["customer_id"] for r in pq.read_table(f"{path}/dim_customers.parquet").to_pylist()}
    accts = pq.read_table(f"{path}/dim_accounts.parquet").to_pylist()
    return sorted(
        ((a["account_id"], a["account_number"], a["product_code"]) for a in accts if a["customer_id"] in customers),
        key=lambda a: a[0].encode(),
    )


def day(parity_hash, n):
    return h(str(n)) % 14 if parity_hash % 2 == 0 else 15 + h(str(n)) % 15


def norm(r):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in r)


def test_pass_one_matches_brute_force(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    want = []
    for acct in owned_accounts(path):
        if acct[1] is None:
            continue
        hk = h(acct[1])
        for n in range(1, 5 + hk % 11 + 1):
            want.append(row("pass1", acct, n, 30 * (hk % 14) + day(h(f"{acct[1]}{n}"), n)))
    got = jobs.generate_transactions_per_account(spark, path).collect()
    assert sorted(map(norm, got)) == sorted(map(norm, want))


def test_pass_two_matches_brute_force(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    accts = owned_accounts(path)
    a = len(accts)
    stride = next(s for s in (17, 19, 23, 29, 31) if math.gcd(s, a) == 1)
    want = []
    for n in range(1, 3001):
        acct = accts[(stride * n) % a]
        g = h(f"{acct[1]}{n}")
        want.append(row("pass2", acct, n, 30 * (g % 14) + day(g, n)))
    got = jobs.generate_transactions_fixed(spark, path, rows=3000, stride=stride).collect()
    assert sorted(map(norm, got)) == sorted(map(norm, want))


def test_stride_sharing_a_factor_is_rejected(spark, data_dir):
    star = Star.read(spark, os.path.join(data_dir, "sf0.001"))
    a = generate.owned(star.accounts, star.customers).count()
    with pytest.raises(ValueError):
        generate.transactions_fixed(star.accounts, star.customers, rows=10, stride=a * 2)


def test_fixed_pass_deals_evenly_and_counts_statuses(spark, data_dir):
    df = jobs.generate_transactions_fixed(spark, os.path.join(data_dir, "sf0.01"))
    per = {r["count"] for r in df.groupBy("account_id").count().collect()}
    assert max(per) - min(per) <= 1
    st = {r.status: r["count"] for r in df.groupBy("status").count().collect()}
    assert st == {"APPROVED": 640000, "DECLINED": 112000, "CHARGEBACK_PROCESSED": 32000, "DUPLICATE_BATCH": 16000}
    fees = df.where(F.col("fees") > 0)
    assert fees.count() == 80000 and fees.where(F.col("status") == "APPROVED").count() == 0
    assert str(fees.agg(F.sum("fees")).first()[0]) == "3120000.00"


def test_populate_ids_checks_and_rerun(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    first = jobs.populate_fact_transactions(spark, path, rows=5000)
    ids = [r.id for r in first.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert first.select("trnx_id").distinct().count() == len(ids)
    products = {r.product_code for r in Star.read(spark, path).products.collect()}
    assert {r.product_code for r in first.select("product_code").distinct().collect()} <= products | {None}
    again = jobs.populate_fact_transactions(spark, path, rows=5000)
    assert sorted(again.collect()) == sorted(first.collect())


@pytest.mark.parametrize("single_task_rows", [10, 200_000])
def test_populate_ids_follow_account_and_sequence_order(spark, data_dir, monkeypatch, single_task_rows):
    from spendscope.operators import ranking

    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", single_task_rows)
    path = os.path.join(data_dir, "sf0.001")
    star = Star.read(spark, path)
    pass1 = generate.transactions_per_account(star.accounts, star.customers).select("account_id", "seq_n", "trnx_id").collect()
    expected = {r.trnx_id: i for i, r in enumerate(sorted(pass1, key=lambda r: (r.account_id, r.seq_n)), start=1)}
    fixed = generate.transactions_fixed(star.accounts, star.customers, rows=700).select("seq_n", "trnx_id").collect()
    expected.update({r.trnx_id: len(pass1) + r.seq_n for r in fixed})
    written = jobs.populate_fact_transactions(spark, path, rows=700).select("trnx_id", "id").collect()
    assert written and all(expected[r.trnx_id] == r.id for r in written)


@pytest.mark.parametrize("single_task_rows", [1_000, 200_000])
def test_row_numbers_exact_over_many_ranges(spark, monkeypatch, single_task_rows):
    from spendscope.operators import ranking

    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", single_task_rows)
    df = spark.range(0, 50_000, numPartitions=13).select(
        F.sha2(F.col("id").cast("string"), 256).alias("k"), F.col("id")
    )
    out = number_rows(df, ["k"], out="rn").collect()
    by_key = sorted(out, key=lambda r: r.k.encode())
    assert [r.rn for r in by_key] == list(range(1, 50_001))


@pytest.mark.parametrize("single_task_rows", [10, 200_000])
def test_tie_ranks_on_both_paths(spark, monkeypatch, single_task_rows):
    from spendscope.operators import ranking

    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", single_task_rows)
    # Made-up values for the test: a hot value held by a third of the rows, and ties.
    values = [7] * 300 + [v % 97 for v in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long")
    got = {r.k: (r.r, r.n) for r in ranking.rank_values(df, "v", rank="r", total="n").collect()}
    for i, v in enumerate(values):
        assert got[i] == (1 + sum(1 for w in values if w < v), len(values))
