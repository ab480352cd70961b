"""What happens to each load cycle of transactions as it arrives: a check before it is published, and a refresh of reports.

Both jobs keep their results in tables with a log of the cycles they hold. They handle the cycles
that the log lacks in ascending order, so a job that stopped is simply started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators.integrity import orphan_values, with_match
from spendscope.operators.logged_table import LoggedTable
from spendscope.plans.spend import Spend, owned_accounts
from spendscope.schema import DEFAULT_AS_OF, ELIGIBLE_CATEGORIES, FACT, TOTAL
from spendscope.session import materialize


def _long(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.LongType()) for name in names]


CYCLE = T.StructField("batch_no", T.IntegerType())
HELD_BACK = T.StructType([*FACT.fields, T.StructField("reason", T.StringType())])
CHECKED = T.StructType([CYCLE, *_long("row_count", "orphans", "resent"), T.StructField("accepted", T.BooleanType()), *_long("published")])


def new_cycles(fact: DataFrame, table: LoggedTable) -> list[int]:
    """The load cycles of ``fact`` that the log of ``table`` lacks, in order."""
    cycles = fact.select("batch_no").distinct().join(table.log().select("batch_no"), "batch_no", "left_anti")
    return sorted(r.batch_no for r in cycles.collect())


def _with_orphans(rows: DataFrame, lost: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``orphan``. ``lost`` has the unknown values of each foreign key."""
    for key, values in lost.items():
        rows = with_match(rows, values, key)
    return rows.withColumn("orphan", F.coalesce(*[f"lost_{key}" for key in lost]).isNotNull()).drop(*[f"lost_{key}" for key in lost])


def _shared_ids(waiting: DataFrame, lost: dict[str, DataFrame], published: DataFrame) -> DataFrame:
    """The waiting rows that are no orphans and share their ``trnx_id`` with other rows: (trnx_id, batch_no, id, found).

    ``found`` says that a published row has it. Only these rows can be resent or make others so, and they are
    found for all cycles at once; no cycle needs to look through the published rows again.
    """
    sent = waiting.select("trnx_id", F.lit(False).alias("found")).unionByName(published.select("trnx_id", F.lit(True).alias("found")))
    counts = sent.where("trnx_id is not null").groupBy("trnx_id").agg(F.count(F.lit(1)).alias("n"), F.max("found").alias("found"))
    shared = materialize(counts.where("n > 1").select("trnx_id", "found"))
    keys = waiting.select("trnx_id", "batch_no", "id", "account_id", "product_code").where("trnx_id is not null")
    rows = with_match(keys, shared, "trnx_id").where("found is not null")
    return materialize(_with_orphans(rows, lost).where("not orphan").select("trnx_id", "batch_no", "id", "found").distinct())


def _resent(shared: DataFrame, cycle: int, accepted: list[int]) -> DataFrame:
    """The ids of the resent rows of ``cycle``, given the cycles ``accepted`` before it."""
    place = F.struct("batch_no", "id")
    own = shared.where(F.col("batch_no") == cycle)
    first = shared.where(F.col("batch_no").isin([*accepted, cycle])).groupBy("trnx_id").agg(F.min(place).alias("first"))
    again = own.join(first, "trnx_id").where(F.col("found") | (place != F.col("first")))
    return materialize(again.select("id", F.lit(True).alias("resent")))


def publish_cycles(
    spark: SparkSession, name: str, folder: str, fact: DataFrame, accounts: DataFrame, products: DataFrame, most: float = 0.02
) -> DataFrame:
    """Publish the new load cycles of ``fact`` in the table ``name``, each whole or not at all; returns the log.

    A row is an orphan if its account or product is given but unknown. Any other row is resent if its ``trnx_id``
    is that of a published row, or of a row with a smaller id in its cycle that is no orphan. These rows go to
    ``name``_held_back with the reason. A cycle is accepted if they are at most the share ``most`` of
    its rows; then its other rows are published. Rows that repeat an id count once.
    """
    table = LoggedTable(spark, name, folder, FACT, CHECKED, {"held_back": HELD_BACK})
    table.create()
    new = new_cycles(fact, table)
    waiting, lost = fact.where(F.col("batch_no").isin(new)), {}
    for key, parent in (("account_id", accounts), ("product_code", products)):
        values = orphan_values(waiting, key, parent, key)
        lost[key] = materialize(values.select(F.col("_fk").alias(key), F.lit(True).alias(f"lost_{key}")))
    table.catch_up()
    shared, taken = _shared_ids(waiting, lost, table.rows()), []
    for cycle in new:
        load_no, attempt = table.next_load(), table.new_folder()
        rows = _with_orphans(fact.where(F.col("batch_no") == cycle).dropDuplicates(["id"]), lost)
        reason = F.when(F.col("orphan"), "orphan").when(F.col("resent"), "resent")
        judged = with_match(rows, _resent(shared, cycle, taken), "id").select(*FACT.fieldNames(), reason.alias("reason"))
        judged.withColumn("held", F.col("reason").isNotNull()).write.partitionBy("held").parquet(attempt)
        counts = [F.count_if(F.col("reason") == r) for r in ("orphan", "resent")]
        n, orphans, resent = spark.read.schema(HELD_BACK).parquet(attempt).agg(F.count("*"), *counts).first()
        good = n - orphans - resent
        accepted = orphans + resent <= most * n
        paths = {"held_back": f"{attempt}/held=true"} if good < n else {}
        if accepted and good:
            paths[""] = f"{attempt}/held=false"
            taken.append(cycle)
        entry = (cycle, n, orphans, resent, accepted, good if accepted else 0)
        table.commit(load_no, paths, spark.createDataFrame([entry], CHECKED))
    return table.log().drop("load_no")


PART = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("trnx_date", T.DateType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("spend", TOTAL),
    ]
)
EDITION = T.StructType(
    [CYCLE, T.StructField("category", T.StringType()), T.StructField("as_of", T.DateType())]
    + [*_long("transactions", "customers"), T.StructField("baseline_spend", TOTAL)]
)


def refresh_baseline(
    spark: SparkSession, name: str, folder: str, fact: DataFrame, accounts: DataFrame, customers: DataFrame, latest: str = DEFAULT_AS_OF
) -> DataFrame:
    """Bring the baseline spend report up to date after each new load cycle of ``fact``; returns all editions.

    The table ``name`` keeps spend per customer, category and day for each cycle. A refresh reads the
    transactions of its own cycle and adds these sums up over the 12 months to ``as_of``: the latest transaction
    date so far, but at most ``latest``. Editions are never changed afterwards.
    """
    table = LoggedTable(spark, name, folder, PART, EDITION, {})
    table.create()
    # The owners are found once. They are joined by a shuffle, so that no copy of them passes through the driver for each cycle.
    owners = materialize(owned_accounts(accounts, customers.hint("merge"))).hint("merge")
    for cycle in new_cycles(fact, table):
        load_no = table.next_load()
        rows = fact.where(F.col("batch_no") == cycle)
        spend = Spend(rows, accounts, customers, windowed=False)
        eligible = spend.rows().where(F.col("category").isin(*ELIGIBLE_CATEGORIES))
        path = f"{table.new_folder()}/rows"
        sums = F.count(F.lit(1)).alias("transactions"), F.sum("trnx_amt").alias("spend")
        by_account = eligible.groupBy("account_id", "category", "trnx_date").agg(*sums)
        daily = by_account.join(owners, "account_id").groupBy("customer_id", "category", "trnx_date")
        daily.agg(F.sum("transactions").alias("transactions"), F.sum("spend").cast(TOTAL).alias("spend")).write.parquet(path)
        newest = rows.agg(F.max("trnx_date")).first()[0]
        newest = newest and min(newest, dt.date.fromisoformat(latest))
        as_of = max(filter(None, [newest, table.log().agg(F.max("as_of")).first()[0]]), default=None)
        parts = table.rows().unionByName(spark.read.schema(PART).parquet(path))
        table.commit(load_no, {"": path}, _edition(parts, cycle, as_of))
    return table.log().drop("load_no")


def _edition(parts: DataFrame, cycle: int, as_of: dt.date | None) -> DataFrame:
    end = F.lit(as_of).cast("date")
    held = parts.where((F.col("trnx_date") <= end) & (F.col("trnx_date") > F.add_months(end, -12)))
    sums = held.groupBy("category").agg(
        F.sum("transactions").alias("transactions"), F.count_distinct("customer_id").alias("customers"), F.sum("spend").alias("baseline_spend")
    )
    both = parts.sparkSession.createDataFrame([(c,) for c in ELIGIBLE_CATEGORIES], "category string")
    known: dict[str, Column] = {c: F.coalesce(c, F.lit(0)) for c in ("transactions", "customers", "baseline_spend")}
    return both.join(sums, "category", "left").withColumns({**known, "batch_no": F.lit(cycle), "as_of": end})
