"""Current-state tables: merge landed versions into one row per key, latest version wins.

A merge only recomputes keys the new batch touches: current rows of other
keys pass through a join against the batch's distinct keys (broadcast when
the batch is small, as AQE decides), and the touched keys keep their greatest
version by a map-side-combined ``max_by``. Merging the same batch again
changes nothing, and merging batches one at a time in landing order gives
the same table as one pass over all of them.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.checks import latest_rows

VERSION = ("updated_at", "landed_file", "landed_row")


def merge_latest(
    current: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = VERSION,
) -> DataFrame:
    """The current table after merging ``batch`` into ``current`` by ``keys``.

    Rows with a NULL key are ignored. For each key the row with the greatest
    ``version`` is kept; NULL ``updated_at`` counts as oldest.
    """
    batch = batch.where(~functools.reduce(operator.or_, [F.col(k).isNull() for k in keys]))
    if current is None:
        return latest_rows(batch, keys, version)
    batch = batch.select(*current.columns)
    touched = batch.select(*keys).distinct()
    untouched = current.join(touched, list(keys), "left_anti")
    recomputed = latest_rows(current.join(touched, list(keys), "left_semi").unionByName(batch), keys, version)
    return untouched.unionByName(recomputed)


class CurrentTable:
    """A current-state table stored as numbered versions under ``<root>/<name>``.

    Each merge writes a new version folder and then appends its number to a
    small log; readers take the highest logged version. A version written by
    a merge that failed before logging is never read, so a retry is safe and
    the table being read is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str], version=VERSION):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{name}"
        self.keys = list(keys)
        self.version = tuple(version)

    def merged(self, current: DataFrame | None, batch: DataFrame) -> DataFrame:
        """What the table holds after taking in ``batch``."""
        return merge_latest(current, batch, self.keys, self.version)

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/_versions")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def latest_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.spark.read.parquet(f"{self.base}/v={v}")

    def merge(self, batch: DataFrame) -> int:
        """Merge one batch; returns the new version number."""
        v = self.latest_version()
        current = None if v is None else self.spark.read.parquet(f"{self.base}/v={v}")
        nxt = 0 if v is None else v + 1
        self.merged(current, batch).write.mode("overwrite").parquet(f"{self.base}/v={nxt}")
        self.spark.createDataFrame([(nxt,)], "version bigint").write.mode("append").parquet(f"{self.base}/_versions")
        return nxt


class HistoryTable(CurrentTable):
    """Every version of a record, with the period in which it was valid.

    All landed rows are kept, so that a version which lands late finds its place between
    earlier ones, and one that repeated its neighbour can come to count. A merge only
    recomputes keys that the batch touches; their versions are ordered by a window, which
    streams through one task a key.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str], tracked: Sequence[str], version=VERSION):
        super().__init__(spark, root, name, keys, version)
        self.tracked = list(tracked)

    def merged(self, current: DataFrame | None, batch: DataFrame) -> DataFrame:
        since, *position = self.version
        cols = [*self.keys, *self.tracked, *self.version]
        batch = batch.select(*cols).where(~functools.reduce(operator.or_, [F.col(k).isNull() for k in self.keys]))
        if current is None:
            return self._versions(batch.dropDuplicates(position))
        touched = batch.select(*self.keys).distinct()
        rows = current.join(touched, self.keys, "left_semi").select(*cols).unionByName(batch).dropDuplicates(position)
        return current.join(touched, self.keys, "left_anti").unionByName(self._versions(rows))

    def _versions(self, rows: DataFrame) -> DataFrame:
        """Rows with ``number`` (NULL where nothing tracked changed), ``valid_to`` and ``is_current``."""
        since = self.version[0]
        ordered = Window.partitionBy(*self.keys).orderBy(*self.version)
        tracked = F.struct(*self.tracked)
        changed = rows.withColumn("_changed", ~F.coalesce(tracked.eqNullSafe(F.lag(tracked).over(ordered)), F.lit(False)))
        kept = Window.partitionBy(*self.keys, "_changed").orderBy(*self.version)
        return changed.select(
            *rows.columns,
            F.when(F.col("_changed"), F.row_number().over(kept)).alias("number"),
            F.when(F.col("_changed"), F.lead(since).over(kept)).alias("valid_to"),
            F.when(F.col("_changed"), F.lead(F.lit(True)).over(kept).isNull()).alias("is_current"),
        )

    def history(self) -> DataFrame:
        """The versions that differ from the one before: keys, version (1, 2, ...), tracked columns,
        valid_from, valid_to (NULL for the last) and is_current."""
        return self.read().where("number IS NOT NULL").select(*self.keys, F.col("number").alias("version"), *self.tracked, F.col(self.version[0]).alias("valid_from"), "valid_to", "is_current")
