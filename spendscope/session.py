"""Where jobs keep what they write, and how they cut long lineages.

Jobs never choose a machine-local folder: they write under the shared folder
the session names as its checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), each run in a fresh sub-folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster session must name one (``spark.checkpoint.dir``). Only a
    single-machine session (``local`` master) without one gets a fresh
    temporary folder of its own, as tests and local runs do.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their tables and checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendscope-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/spendscope/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage: write it once as a Parquet table in the shared folder and read it back.

    Used before a DataFrame is read more than once (a driver-side statistic
    and the main plan, or two branches), so the upstream work runs once and
    survives executor loss. Unlike an RDD checkpoint, the write computes the
    rows a single time and keeps them columnar.
    """
    path = run_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or folder) exists: one metadata call to its file
    system, so a folder holding a large table is not listed."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, not a single file."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet under ``path``, once; returns the folder that holds it.

    For steps whose output is a pure function of their inputs: when a rerun finds a finished
    write under ``path`` it keeps it. Every attempt has a folder of its own, so one that
    stopped at any point, its commit included, is never read and never in the way.
    """
    spark = df.sparkSession
    if done := finished_writes(spark, path):
        return done[0]
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}")
    return finished_writes(spark, path)[0]


def finished_writes(spark: SparkSession, path: str) -> list[str]:
    """For every folder that fits ``path`` (which may hold ``*``), what ``write_once`` finished there."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = sorted(f.getPath().getParent().toString() for f in found)
    return list({a.rpartition("/")[0]: a for a in reversed(attempts)}.values())[::-1]


def read_writes(spark: SparkSession, folder: str, key: str, schema: T.StructType | None = None) -> DataFrame:
    """All finished writes in the folders ``key=...`` of ``folder`` as one table with the column ``key``.

    With their ``schema``, no file is opened before the table is read.
    """
    found = finished_writes(spark, f"{folder.rstrip('/')}/{key}=*")
    reader = spark.read.option("basePath", folder)
    if schema:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(key, T.StringType())]))
    return reader.parquet(*found).drop("attempt")
