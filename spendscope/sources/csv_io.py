"""Lossless headed CSV: the options that make a write read back exactly.

Spark's CSV defaults lose data: they trim spaces, escape quotes with a
backslash and cut timestamps to milliseconds. These options keep padding,
double embedded quotes, write every microsecond and write dates and money in
their plain forms. Null is an empty field; an empty string is written quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Chunk size of the warehouse loader: at most this many data rows per file.
CHUNK_ROWS = 275_039


def write_csv(df: DataFrame, path: str, max_rows: int | None = None) -> None:
    """Write ``df`` as a directory of headed CSV files (at most ``max_rows`` data rows each).

    With ``max_rows``, rows are first rebalanced: an empty first task would write a file without rows.
    """
    w = (df if max_rows is None else df.hint("rebalance")).write.options(**CSV_OPTIONS)
    if max_rows is not None:
        w = w.option("maxRecordsPerFile", max_rows)
    w.csv(path)


# On read, an unquoted empty field becomes this marker inside the parser and then
# null, while a quoted empty field ("") stays an empty string.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV directory with a declared schema; malformed input fails the read.

    Quoted values may hold line breaks, so records are parsed across lines
    (``multiLine``): each file is read by one task, which the writer keeps
    bounded (one file per write task, optionally capped in rows).
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", READ_NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


def file_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Per written file: file_name, data_rows (parsed records) and header_ok.

    Data rows come from the CSV reader grouped by source file. The header check
    streams each file's lines: a file's first line is the line with the smallest
    ``monotonically_increasing_id`` in the split starting at byte 0 (lines of a
    split are read in file order, within one task), picked with ``min_by``,
    which aggregates partially before any shuffle. No file is held as one value.
    """
    rows = (
        read_csv(spark, path, schema)
        .select(F.col("_metadata.file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("data_rows"))
    )
    header = ",".join(f.name for f in schema.fields)
    first = (
        spark.read.text(path)
        .where(F.col("_metadata.file_name").endswith(".csv") & (F.col("_metadata.file_block_start") == 0))
        .select(F.col("_metadata.file_name").alias("file_name"), "value", F.monotonically_increasing_id().alias("_pos"))
        .groupBy("file_name")
        .agg((F.min_by("value", "_pos") == F.lit(header)).alias("header_ok"))
    )
    return first.join(rows, "file_name", "left").select(
        "file_name", F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"), "header_ok"
    )
