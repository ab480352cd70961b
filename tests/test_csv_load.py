"""The CSV line checks and the load agree with a brute-force Python reading of the same lines."""

import csv
import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from spendscope import jobs
from spendscope.schema import FACT_CORE, FACT_TEXT_LENGTHS

INT_RE = re.compile(r"^-?[0-9]+$")
DEC_RE = re.compile(r"^-?([0-9]+)(?:\.([0-9]+))?$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
LIMITS = {"id": 2**63 - 1, "product_code": 2**31 - 1}


def field_reason(name, kind, v):
    if v is None:
        return None
    if kind in ("bigint", "int"):
        ok = INT_RE.match(v) and -LIMITS[name] - 1 <= int(v) <= LIMITS[name]
        return None if ok else f"type:{name}"
    if kind.startswith("decimal"):
        m = DEC_RE.match(v)
        if not m:
            return f"type:{name}"
        p, s = [int(x) for x in kind[8:-1].split(",")]
        whole = m.group(1).lstrip("0") or "0"
        frac = m.group(2) or ""
        return None if len(whole) <= p - s and len(frac) <= s else f"precision:{name}"
    if kind == "date":
        try:
            if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
                raise ValueError
            dt.date.fromisoformat(v)
            return None
        except ValueError:
            return f"type:{name}"
    if kind == "timestamp_ntz":
        if not TS_RE.match(v):
            return f"type:{name}"
        try:
            dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
            return None
        except ValueError:
            return f"type:{name}"
    limit = FACT_TEXT_LENGTHS.get(name)
    return f"length:{name}" if limit is not None and len(v) > limit else None


def brute_force(lines):
    out = {}
    for file_name, line_no, line in lines:
        if line_no <= 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            continue
        well_formed = re.fullmatch(r'(?:,("(?:[^"]|"")*"|[^,"][^,]*|))*', "," + text)
        fields = next(csv.reader([text])) if well_formed else None
        if fields is None or len(fields) != 18:
            out[(file_name, line_no)] = "field_count"
            continue
        reason = None
        for f, v in zip(FACT_CORE.fields, fields):
            reason = field_reason(f.name, f.dataType.simpleString(), v if v != "" else None)
            if reason:
                break
        out[(file_name, line_no)] = reason
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = pq.read_table(f"{path}/fact_csv_lines.parquet").to_pylist()
    expected = brute_force((r["file_name"], r["line_no"], r["line"]) for r in rows)
    got = {(r.file_name, r.line_no): r.reason for r in jobs.conform_csv_lines(spark, path).collect()}
    assert got == expected


def test_assigned_ids_are_consecutive_and_new(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    ids = sorted(r.id for r in jobs.assign_surrogate_ids(spark, path).collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    given = {r["id"] for r in pq.read_table(f"{path}/fact_transactions.parquet", columns=["id"]).to_pylist()}
    assert not given.intersection(ids)


def test_lines_are_parsed_once_to_assign_ids(spark, sf001):
    plan = jobs.assign_surrogate_ids(spark, sf001)._jdf.queryExecution().toString()
    assert "regexp_extract_all" not in plan
