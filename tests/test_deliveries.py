"""Deliveries of CSV files into a lasting table: same rows as one load of all files, whatever stops in between."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.operators.logged_table import LoggedTable
from spendscope.plans import deliveries
from spendscope.session import run_dir
from spendscope.sources.tables import read_table, table_path


def open_table(spark, path, name, folder):
    return deliveries.fact_table(spark, name, folder, table_path(path, "fact_transactions"))


@pytest.fixture
def place(spark):
    return f"facts_{uuid.uuid4().hex[:8]}", run_dir(spark, "deliveries")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_deliveries_append_what_one_load_of_all_files_appends(spark, data_dir, place, size):
    path, (name, folder) = os.path.join(data_dir, size), place
    log = jobs.load_into_named_table(spark, path, name, folder).orderBy("file_name").collect()
    whole = {r.file_name: r for r in jobs.bulk_load_csv_chunks(spark, path).collect()}
    assert [(r.file_name, r.data_lines, r.rejected, r.appended) for r in log] == [
        (n, whole[n].data_lines, whole[n].rejected, whole[n].appended) for n in sorted(whole)
    ]
    given = read_table(spark, path, "fact_transactions")
    first, rows = given.agg(F.max("batch_no"), F.count("*")).first()
    assert [r.batch_no for r in log] == [first + 1 + i for i in range(len(log))]
    for r in log:
        rows += r.appended
        assert r.target_rows == rows
    stored = spark.table(name)
    assert stored.count() == rows and stored.where("load_no = 0").drop("load_no").exceptAll(given).isEmpty()
    new = stored.where("load_no > 0")
    assert new.join(given, "id", "left_semi").isEmpty() and new.select("id").distinct().count() == new.count()
    assert spark.table(f"{name}_rejected").count() == sum(r.rejected for r in log)
    assert sorted(jobs.load_into_named_table(spark, path, name, folder).collect()) == sorted(log)


@pytest.mark.parametrize("stop", ["before its entry", "after its entry", "between two tables"])
def test_a_stopped_load_ends_as_a_complete_one(spark, sf001, place, monkeypatch, stop):
    name, folder = place
    table, lines = open_table(spark, sf001, name, folder), read_table(spark, sf001, "fact_csv_lines")
    add, calls = LoggedTable._add, []

    def stopping(self, table_name, *rest):
        if len(calls) == ["before its entry", "after its entry", "between two tables"].index(stop):
            raise KeyboardInterrupt
        calls.append(table_name)
        add(self, table_name, *rest)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(LoggedTable, "_add", stopping)
        deliveries.load_files(table, lines)
    again = open_table(spark, sf001, name, folder)
    deliveries.load_files(again, lines)
    appended = deliveries.load_log(again).agg(F.sum("appended")).first()[0]
    assert again.rows().count() == read_table(spark, sf001, "fact_transactions").count() + appended
    assert appended == sum(r.appended for r in jobs.bulk_load_csv_chunks(spark, sf001).collect())
    assert again.loads() == again.loads(name) == [0, 1]


def test_of_two_loads_at_once_only_one_counts(spark, sf001, place):
    name, folder = place
    table = open_table(spark, sf001, name, folder)
    begun = table.next_load()
    deliveries.load_files(table, read_table(spark, sf001, "fact_csv_lines"))
    with pytest.raises(Exception, match="already exist"):
        table.commit(begun, {}, table.log().drop("load_no"))
