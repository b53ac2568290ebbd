"""Shared inputs of the jobs: the landed tables of a landing folder and the check time."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import retail
from kiln.session import new_run_dir
from kiln.sinks.store import LayerStore
from kiln.sources.landing import read_landed

# Fixed check time of the reports, so that rerunning a report gives the same
# answer. A production run passes its own ``as_of`` (usually the run's start).
DEFAULT_AS_OF = _dt.datetime(2025, 7, 1, 0, 0, 0)


def landed_path(folder: str, table: str) -> str:
    """Consolidated landed copy of a source table inside ``folder``."""
    return f"{folder.rstrip('/')}/landing_{table}.parquet"


def landed_tables(spark: SparkSession, folder: str, tables=retail.TABLES) -> dict[str, DataFrame]:
    """The landed tables of ``folder`` with their declared types; tables never landed are left out."""
    found = {}
    for table in tables:
        try:
            found[table] = read_landed(spark, landed_path(folder, table), table)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def fresh_store(spark: SparkSession, purpose: str) -> LayerStore:
    """An empty layer store in a new folder under the shared lake root."""
    return LayerStore(spark, new_run_dir(spark, purpose))


def arrivals(tables: Iterable[DataFrame], times: int) -> list[Column]:
    """Conditions on landed rows for what had landed after each of ``times`` equal parts of all loads; the last is all."""
    stamp = F.regexp_extract("landed_file", "load=([^/]*)", 1)
    stamps = sorted({r[0] for df in tables for r in df.select(stamp).distinct().collect()})  # one a load
    ends = [stamps[len(stamps) * n // times - 1] for n in range(1, times)] if len(stamps) >= times else []
    return [*[stamp <= end for end in ends], F.lit(True)]
