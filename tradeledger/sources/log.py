"""A log of small entries in a folder: the last complete one is in force.

Jobs write their data to fresh folders and then add one entry that names them.  An entry counts
once Spark has marked its write as complete, and no entry is ever changed, so a job stopped at any
point leaves the old state or the new one.  Any file system that Spark reads will do.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

LOG = "_log"


def _place(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system."""
    files, where = _place(spark, path)
    return files.exists(where)


def _numbers(spark: SparkSession, root: str) -> list[int]:
    files, where = _place(spark, os.path.join(root, LOG))
    if not files.exists(where):
        return []
    return sorted(int(f.getPath().getName()) for f in files.listStatus(where) if f.getPath().getName().isdigit())


def _entry_path(root: str, number: int) -> str:
    return os.path.join(root, LOG, f"{number:012d}")


def latest(spark: SparkSession, root: str, number: int | None = None) -> tuple[int, dict] | None:
    """Number and content of the last complete entry, or of the last up to ``number``; None before the first."""
    for n in reversed(_numbers(spark, root)):
        path = _entry_path(root, n)
        if (number is None or n <= number) and exists(spark, os.path.join(path, "_SUCCESS")):
            return n, json.loads(spark.read.text(path, wholetext=True).first()[0])
    return None


def append(spark: SparkSession, root: str, entry: dict) -> int:
    """Adds an entry and returns its number.  It fails if another job took the number meanwhile."""
    number = max(_numbers(spark, root), default=0) + 1
    (spark.createDataFrame([(json.dumps(entry),)], "entry string").coalesce(1)
     .write.mode("errorifexists").text(_entry_path(root, number)))
    return number
