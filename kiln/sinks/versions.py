"""Folders that hold complete versions of a table, one sub-folder each.

Spark puts a ``_SUCCESS`` marker into a folder when everything else of a write is there.
So a version exists for readers from that moment on, whole, and a write that fails leaves
the last complete version in place. Old versions stay readable until the storage's own
lifecycle rules remove them; nothing here deletes files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def absent(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing to read."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _filesystem(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def numbers(spark: SparkSession, path: str, prefix: str, complete: bool = True) -> list[int]:
    """Numbers of the folders ``<path>/<prefix><number>``, ascending; with ``complete`` only finished writes."""
    filesystem, folder = _filesystem(spark, path)
    if not filesystem.exists(folder):
        return []
    found = []
    for status in filesystem.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix) :].isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if not complete or filesystem.exists(marker):
                found.append(int(name[len(prefix) :]))
    return sorted(found)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    filesystem, folder = _filesystem(spark, path)
    if not filesystem.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in filesystem.listStatus(folder) if s.isDirectory())


def save(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a folder, whose marker appears last whatever the cluster's default is."""
    compressed = {"compression": "zstd"} if fmt == "parquet" else {}  # a fifth smaller than Spark's default
    df.write.format(fmt).options(**compressed).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode("overwrite").save(path)
