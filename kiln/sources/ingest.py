"""Copying source tables into the landing area: full and incremental loads with high-water marks.

A run has one stamp. For each source table it selects the rows updated after
the table's stored mark (every row when there is no mark), writes them as
Parquet under ``<landing>/<table>/load=<stamp>/``, and only then stores the
table's new mark: the greatest ``updated_at`` written, or the old mark when
nothing was selected. The filter is a plain predicate, so it reaches the
source (JDBC ``WHERE``, Parquet row-group statistics).

A failed write stores no mark. Restarting with the same stamp replaces a
half-written batch folder and skips tables whose mark this stamp already
stored, so every table's batch lands exactly once and each mark advances once.

The strict ``updated_at > mark`` selection misses rows that commit later with
an older ``updated_at``, rows whose ``updated_at`` is NULL (only a full copy
takes those) and deletes; the source must be append/update-stamped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.values import ntz_literal
from kiln.plans.concurrent import in_parallel

MARK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("previous_mark", T.TimestampNTZType()),
        T.StructField("mark_at", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("updated_on", T.TimestampNTZType(), False),
    ]
)


def stamp_now() -> str:
    """Name of a new batch; microseconds keep two loads within a second apart."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


class MarkStore:
    """High-water marks as an append-only log; a table's mark is its latest entry.

    Appending (never overwriting) means the log can be read while a run
    stores a mark, and a failed run leaves earlier entries intact. Each table
    appends to its own sub-folder, so tables can load concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MARK_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def _append(self, table: str, rows) -> None:
        df = self.spark.createDataFrame(rows, MARK_LOG_SCHEMA).coalesce(1)
        df.write.mode("append").parquet(f"{self.path}/{table}")

    def seed(self, marks: DataFrame) -> None:
        """Start the log from a table of ``(table_name, mark_at, updated_on)``; a NULL mark means never loaded."""
        for r in marks.select("table_name", "mark_at", "updated_on").collect():
            self._append(r["table_name"], [(r["table_name"], None, r["mark_at"], None, None, r["updated_on"])])

    def entries(self) -> dict[str, dict]:
        """Latest entry per table (a handful of rows: one per table and run)."""
        log = self._log()
        if log is None:
            return {}
        latest = log.groupBy("table_name").agg(
            F.max_by(F.struct(*[c for c in log.columns]), F.col("updated_on")).alias("e")
        )
        return {r["table_name"]: r["e"].asDict() for r in latest.collect()}

    def store(self, table: str, previous, mark, rows_loaded: int, stamp: str) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        last = self.entries().get(table)
        if last and last["updated_on"] >= now:  # written by a clock that runs ahead: the new entry still comes last
            now = last["updated_on"] + _dt.timedelta(microseconds=1)
        self._append(table, [(table, previous, mark, rows_loaded, stamp, now)])


def jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A source table read over JDBC, split into ``num_partitions`` range reads on ``partition_column``.

    The incremental filter that :func:`select_changed` adds is pushed into
    each range query's ``WHERE``, so the database returns only changed rows
    and every executor reads its own slice.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def batch_path(landing_root: str, table: str, stamp: str) -> str:
    return f"{landing_root.rstrip('/')}/{table}/load={stamp}"


def select_changed(source: DataFrame, mark, updated_col: str = "updated_at") -> DataFrame:
    """Rows updated strictly after ``mark``; every row when ``mark`` is None."""
    if mark is None:
        return source
    return source.where(F.col(updated_col) > ntz_literal(mark))


def load_table(
    source: DataFrame,
    landing_root: str,
    table: str,
    stamp: str,
    mark,
    updated_col: str = "updated_at",
) -> tuple[int, object]:
    """Write one table's selected rows as the batch ``load=<stamp>``; return ``(rows, new mark)``.

    The row count and greatest ``updated_at`` are read back from the written
    batch (one column and the file footers), so they describe exactly what
    landed even if parts of the write were retried.
    """
    path = batch_path(landing_root, table, stamp)
    select_changed(source, mark, updated_col).write.mode("overwrite").parquet(path)
    written = source.sparkSession.read.schema(source.schema).parquet(path)
    got = written.agg(F.count(F.lit(1)).alias("rows"), F.max(updated_col).alias("max_updated")).first()
    newest = got["max_updated"]
    return int(got["rows"]), (newest if newest is not None else mark)


def run_load(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    landing_root: str,
    marks: MarkStore,
    stamp: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Copy each source table's changed rows into a new landing batch, then advance its mark.

    Returns one row per table: ``table_name, previous_mark, rows_loaded,
    new_mark``. Tables whose mark this stamp already stored (an earlier
    attempt of the same run) are reported from the log and not copied again.
    Tables are independent and load concurrently; each stores its mark only
    after its own batch is written.
    """
    stamp = stamp or stamp_now()
    known = marks.entries()

    def one(table):
        entry = known.get(table)
        if entry is not None and entry.get("stamp") == stamp:
            return (table, entry["previous_mark"], entry["rows_loaded"], entry["mark_at"])
        previous = entry["mark_at"] if entry else None
        rows, new_mark = load_table(sources[table], landing_root, table, stamp, previous)
        marks.store(table, previous, new_mark, rows, stamp)
        return (table, previous, rows, new_mark)

    out = in_parallel(one, tables or list(sources))
    return spark.createDataFrame(
        out, "table_name string, previous_mark timestamp_ntz, rows_loaded bigint, new_mark timestamp_ntz"
    )
