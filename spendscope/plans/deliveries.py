"""Loading CSV chunk files, delivery by delivery, into one lasting fact table.

The table starts from rows that are already stored and keeps them where they are. Its log
knows every file that was loaded, the largest load cycle, the range of ids in each load and
the last id that was handed out. So a load reads its own lines, the log and those stored ids
that its lines can repeat, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators.logged_table import LoggedTable
from spendscope.plans.load import ASSIGNED_IDS, LineIds, load_report, with_outcomes
from spendscope.schema import FACT
from spendscope.session import is_folder, materialize, path_exists, write_once
from spendscope.sources.csv_lines import parse_lines

REJECTED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

#: A load's lines as they are written, in one folder per outcome. The tables read their own columns there.
PLANNED = T.StructType([*REJECTED.fields, *FACT.fields, T.StructField("outcome", T.StringType())])

#: One entry per file. The rows that a table starts from have an entry without a file.
ENTRY = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("batch_no", T.IntegerType())]
    + [
        T.StructField(name, T.LongType())
        for name in ("data_lines", "rejected", "appended", "target_rows", "first_id", "last_id", "last_assigned")
    ]
)


def _id_ranges(rows: DataFrame) -> DataFrame:
    """In one row: the largest load cycle, the number of rows, the range of received ids and the last assigned one."""
    received, assigned = (F.when(cond, F.col("id")) for cond in (F.col("id") <= ASSIGNED_IDS, F.col("id") > ASSIGNED_IDS))
    return rows.agg(
        F.max("batch_no").alias("batch_no"),
        F.count("*").alias("target_rows"),
        F.min(received).alias("first_id"),
        F.max(received).alias("last_id"),
        F.max(assigned).alias("last_assigned"),
    )


def fact_table(spark: SparkSession, name: str, folder: str, stored: str) -> LoggedTable:
    """The fact table ``name``, made from the Parquet rows at ``stored`` if the catalog doesn't have it.

    A folder of files becomes part of the table where it lies; a single file is copied, as the catalog takes folders only.
    Loads write to ``folder``. Rejected lines are in ``name``_rejected, with their reason.
    """
    table = LoggedTable(spark, name, folder, FACT, ENTRY, {"rejected": REJECTED})
    table.create()
    if table.next_load() == 0:
        if not is_folder(spark, stored):
            stored = write_once(spark.read.schema(FACT).parquet(stored), f"{folder}/stored")
        nothing = {c: F.lit(None) for c in ("file_name", "data_lines", "rejected", "appended")}
        table.commit(0, {"": stored}, _id_ranges(spark.read.schema(FACT).parquet(stored)).withColumns(nothing))
    return table


def load_files(table: LoggedTable, lines: DataFrame, parsed: DataFrame | None = None) -> None:
    """Append the new rows of all files in ``lines`` that the table's log doesn't have.

    Lines are judged as in ``plans.load``. The rows of one call share a load cycle, the one after the largest so far.
    Lines without an id get ids above ``ASSIGNED_IDS``, which no received line may use. Without new files nothing changes.
    A call that stopped anywhere can simply be repeated. ``parsed`` may hold the same lines parsed and written, once for many calls.
    """
    load_no, spark = table.next_load(), table.spark
    log = table.known_log()
    batch, rows, assigned, loaded = log.agg(
        F.max("batch_no"), F.max("target_rows"), F.max("last_assigned"), F.collect_set("file_name")
    ).first()
    new = [r.file_name for r in lines.select("file_name").distinct().collect() if r.file_name not in loaded]
    if not new:
        return
    received = F.col("file_name").isin(new)
    parsed = materialize(parse_lines(lines.where(received))) if parsed is None else parsed.where(received)
    ids = LineIds.of(parsed)
    stored = ids.among(table.rows(loads=_loads_with(log, ids.low, ids.high)))
    plan = with_outcomes(parsed, stored, assigned or ASSIGNED_IDS, (batch or 0) + 1, ids.few)

    attempt = table.new_folder()
    plan.select(*[F.col(f.name).cast(f.dataType) for f in PLANNED.fields]).write.partitionBy("outcome").parquet(attempt)
    plan = spark.read.schema(PLANNED).parquet(attempt)
    written = _id_ranges(plan.where("outcome = 'append'")).first()
    facts = {
        "batch_no": (batch or 0) + 1,
        "target_rows": rows + written.target_rows,
        "first_id": written.first_id,
        "last_id": written.last_id,
        "last_assigned": written.last_assigned or assigned,
    }
    entries = load_report(spark.createDataFrame([(n,) for n in new], "file_name string"), plan)
    folders = {"": f"{attempt}/outcome=append", "rejected": f"{attempt}/outcome=rejected"}
    held = {ending: path for ending, path in folders.items() if path_exists(spark, path)}
    table.commit(load_no, held, entries.withColumns({c: F.lit(v) for c, v in facts.items()}))


def _loads_with(log: DataFrame, low: int | None, high: int | None) -> list[int]:
    """The loads whose ids can lie between ``low`` and ``high``."""
    if low is None:
        return []
    within = (F.col("first_id") <= high) & (F.col("last_id") >= low)
    if high > ASSIGNED_IDS:
        within |= F.col("last_assigned") >= low
    return [r.load_no for r in log.where(within).select("load_no").distinct().collect()]


def load_log(table: LoggedTable) -> DataFrame:
    """One row per loaded file: its load cycle, counts, and the rows of the table after its load."""
    return table.log().where("file_name is not null").select("file_name", "batch_no", "data_lines", "rejected", "appended", "target_rows")
