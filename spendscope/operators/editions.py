"""Folders of tables that are published together, or not at all.

An edition is a folder with any number of tables. Readers ask for the latest one; which
that is changes with the name of a single empty file, however many tables it has. A run
that stopped before leaves the edition before it as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _markers(spark: SparkSession, target: str):
    """The file system of ``target`` and the names of its published editions, in order."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/published-*")
    fs = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs, sorted(f.getPath().getName() for f in fs.globStatus(pattern) or [])


def new_edition(target: str) -> str:
    """A folder for the tables of an edition; nobody reads it before it is published."""
    return f"{target.rstrip('/')}/edition-{uuid.uuid4().hex}"


def publish(spark: SparkSession, target: str, edition: str) -> None:
    """Make ``edition``, from ``new_edition``, the one that readers of ``target`` get."""
    fs, names = _markers(spark, target)
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    marker = f"{target.rstrip('/')}/published-{number:08d}-{edition.rpartition('-')[2]}"
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker), False).close()


def latest_edition(spark: SparkSession, target: str) -> str | None:
    """The folder of the edition that was published last, if any."""
    _, names = _markers(spark, target)
    return f"{target.rstrip('/')}/edition-{names[-1].rpartition('-')[2]}" if names else None
