"""Layer tables on shared storage: ``<root>/<layer>/<table>/version-<n>`` Parquet folders.

* A run replaces a layer table with a new version, in one step at the end of
  its write. Earlier versions stay readable, and a failed write changes nothing.
* A layer's quarantine keeps one folder per source table, so rejected rows of
  differently shaped tables sit side by side; reading it unions them by
  column name, NULL where a table lacks a column. Bronze appends one
  sub-folder per run (``run=<stamp>``, replaced if that run is retried, so a
  retry never doubles rows); silver replaces its quarantine on every run.
  Runs appended after a replacement lie in a folder of their own (``after-<n>``).
* A table belongs either to runs or to a stream, which keeps its own folders.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.checks import TAG_COLUMNS
from kiln.sinks import versions
from kiln.sinks.versions import absent

VERSION = "version-"


def union_rejects(parts: list[DataFrame | None]) -> DataFrame | None:
    """Rejects of several tables as one table, tags last; None when there are none.

    A column two tables both carry with different types is read as text.
    """
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    types: dict[str, set] = {}
    for p in parts:
        for f in p.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    clash = {n for n, ts in types.items() if len(ts) > 1}
    if clash:
        parts = [p.select(*[F.col(c).cast("string").alias(c) if c in clash else F.col(c) for c in p.columns]) for p in parts]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    data_cols = [c for c in out.columns if c not in TAG_COLUMNS]
    return out.select(*data_cols, *TAG_COLUMNS)


class LayerStore:
    """Bronze, silver and gold tables and the two quarantines under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # -- layer tables -------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _replace(self, path: str, df: DataFrame) -> str:
        known = versions.numbers(self.spark, path, VERSION, complete=False)
        folder = f"{path}/{VERSION}{(known[-1] if known else 0) + 1:06d}"
        versions.save(df, folder, self.fmt)
        return folder

    def _version_folder(self, path: str, back: int = 0) -> str | None:
        known = versions.numbers(self.spark, path, VERSION)
        return f"{path}/{VERSION}{known[-1 - back]:06d}" if len(known) > back else None

    def write_table(self, layer: str, table: str, df: DataFrame) -> None:
        """Replace ``<layer>.<table>`` with ``df``, schema included; the version before stays readable."""
        self._replace(self.path(layer, table), df)

    def read_table(self, layer: str, table: str, back: int = 0) -> DataFrame | None:
        """The table as ``back`` complete versions ago, or None when there is no such version."""
        folder = self._version_folder(self.path(layer, table), back)
        return None if folder is None else self.spark.read.format(self.fmt).load(folder)

    def table(self, layer: str, table: str, back: int = 0) -> DataFrame:
        df = self.read_table(layer, table, back)
        if df is None:
            raise FileNotFoundError(f"table {layer}.{table} does not exist under {self.root}{f' {back} versions ago' if back else ''}")
        return df

    # -- quarantine ---------------------------------------------------------
    def quarantine_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/quarantine/{table}"

    def _runs_path(self, layer: str, table: str) -> str:
        """Folder of the runs that the last replacement of this quarantine doesn't cover."""
        path = self.quarantine_path(layer, table)
        known = versions.numbers(self.spark, path, VERSION)
        return f"{path}/after-{known[-1]:06d}" if known else path

    def append_quarantine(self, layer: str, table: str, rejects: DataFrame, run_stamp: str) -> str:
        """Add one run's rejects of ``table``; a retried run replaces its own folder. Returns that folder."""
        path = f"{self._runs_path(layer, table)}/run={run_stamp}"
        versions.save(rejects, path, self.fmt)
        return path

    def replace_quarantine(self, layer: str, table: str, rejects: DataFrame) -> str:
        """Replace every earlier run's rejects of ``table`` with this run's. Returns the folder."""
        return self._replace(self.quarantine_path(layer, table), rejects)

    def read_quarantine_of(self, layer: str, table: str) -> DataFrame | None:
        """One table's rejects: the last replacement, if there is one, and every run appended since."""
        replaced = self._version_folder(self.quarantine_path(layer, table))
        parts = [self.spark.read.format(self.fmt).load(replaced)] if replaced else []
        try:
            parts.append(self.spark.read.format(self.fmt).option("mergeSchema", "true").load(f"{self._runs_path(layer, table)}/run=*"))
        except AnalysisException as exc:
            if not absent(exc):
                raise
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None

    def read_quarantine(self, layer: str, tables) -> DataFrame | None:
        """The layer's quarantine: every table's rejects, unioned by column name."""
        return union_rejects([self.read_quarantine_of(layer, t) for t in tables])

    # -- catalog ------------------------------------------------------------
    def register(self, layer: str, tables) -> None:
        """Make ``<layer>.<table>`` resolvable in SQL for the written tables.

        Creates the layer's namespace if missing and (re)defines each table
        over its current version; call it again after a run to show the new one.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for t in tables:
            folder = self._version_folder(self.path(layer, t))
            if folder is None:
                continue
            self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{t}")
            self.spark.sql(f"CREATE TABLE {layer}.{t} USING {self.fmt} LOCATION '{folder}'")

    def register_quarantine(self, layer: str, tables) -> None:
        """Make ``<layer>.quarantine`` resolvable in SQL: the rejects of all tables, as they are now.

        Each call writes them to a folder of its own and points the table there.
        """
        rejects = self.read_quarantine(layer, tables)
        if rejects is None:
            return
        path = f"{self.root}/{layer}/quarantine_tables/{uuid.uuid4().hex}"
        rejects.write.format(self.fmt).save(path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.quarantine")
        self.spark.sql(f"CREATE TABLE {layer}.quarantine USING {self.fmt} LOCATION '{path}'")

    # -- reports ------------------------------------------------------------
    def quarantine_rows(self, layer: str, tables) -> int | None:
        """Rows of the layer's quarantine, or None when nothing was ever written there."""
        parts = [q for q in (self.read_quarantine_of(layer, t) for t in tables) if q is not None]
        return sum(q.count() for q in parts) if parts else None

    def row_count(self, layer: str, table: str) -> int | None:
        df = self.read_table(layer, table)
        return None if df is None else df.count()
