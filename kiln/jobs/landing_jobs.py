"""Jobs over the landing area: what was read, the folder listing, freshness, repeats, current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln import retail
from kiln.jobs.common import arrivals, fresh_store, landed_tables
from kiln.jobs.sqltext import lit
from kiln.operators import profiling
from kiln.operators.upsert import CurrentTable
from kiln.plans.concurrent import union_concurrently
from kiln.sources.landing import landing_summary


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed table read with its declared types: files read, rows read, first and last landing time."""
    landed = landed_tables(spark, folder)
    return union_concurrently(spark, [landing_summary({t: landed[t]}) for t in landed])


LANDING_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT {lit(t)} AS table_name, count(DISTINCT landed_file) AS files_read, count(*) AS rows_read, "
    f"min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at FROM landing_{t}"
    for t in retail.TABLES
)


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table of the landing listing: data, empty and other files, bytes, time range."""
    return profiling.manifest(spark.read.parquet(f"{folder.rstrip('/')}/landing_files.parquet"))


LANDING_MANIFEST_SQL = """
SELECT table_name,
       count(*) FILTER (WHERE size_bytes > 0 AND file_path LIKE '%.parquet') AS data_files,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       count(*) FILTER (WHERE size_bytes <> 0 AND NOT (size_bytes > 0 AND file_path LIKE '%.parquet')) AS other_files,
       sum(size_bytes)::BIGINT AS total_bytes, min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM landing_files GROUP BY table_name
"""


def landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table, consecutive landing batches more than a day apart (missed daily loads)."""
    return profiling.landing_gaps(spark.read.parquet(f"{folder.rstrip('/')}/landing_files.parquet"))


LANDING_GAPS_SQL = """
WITH b AS (
  SELECT DISTINCT table_name,
         strptime(regexp_extract(file_path, 'load=([0-9]{8}T[0-9]{6}Z)', 1), '%Y%m%dT%H%M%SZ') AS batch_at
  FROM landing_files WHERE regexp_matches(file_path, 'load=[0-9]{8}T[0-9]{6}Z')),
p AS (SELECT table_name, batch_at, lag(batch_at) OVER (PARTITION BY table_name ORDER BY batch_at) AS previous_batch_at FROM b)
SELECT table_name, previous_batch_at, batch_at, date_diff('microsecond', previous_batch_at, batch_at) / 3600000000.0 AS gap_hours
FROM p WHERE date_diff('microsecond', previous_batch_at, batch_at) > 24 * 3600000000
"""


def landing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed table: rows, latest landing and update times, rows landed over 48 hours late."""
    landed = landed_tables(spark, folder)
    return union_concurrently(spark, [profiling.freshness(landed[t], t) for t in landed])


LANDING_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT {lit(t)} AS table_name, count(*) AS rows, max(landed_at) AS last_landed_at, "
    f"max(updated_at) AS last_updated_at, "
    f"count(*) FILTER (WHERE landed_at > updated_at + INTERVAL 48 HOUR) AS late_rows FROM landing_{t}"
    for t in retail.TABLES
)


def repeated_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed table: rows, groups of rows with identical source values, and extra copies."""
    landed = landed_tables(spark, folder)
    return union_concurrently(spark, [profiling.repeated_landings(landed[t], t) for t in landed])


def _repeated_sql(t: str) -> str:
    cols = ", ".join(f.name for f in retail.SOURCE_SCHEMAS[t].fields)
    return (
        f"SELECT {lit(t)} AS table_name, sum(n)::BIGINT AS rows, count(*) FILTER (WHERE n > 1) AS repeated_groups, "
        f"sum(n - 1)::BIGINT AS extra_copies FROM (SELECT count(*) AS n FROM landing_{t} GROUP BY {cols})"
    )


REPEATED_LANDINGS_SQL = "\nUNION ALL\n".join(_repeated_sql(t) for t in retail.TABLES)


MERGES = 3


def _current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    landed = landed_tables(spark, folder, [table])[table]
    store = fresh_store(spark, f"current-{table}")
    current = CurrentTable(spark, store.root, table, [retail.ID_COLUMNS[table]])
    for arrived in arrivals([landed], MERGES):
        current.merge(landed.where(arrived))  # rows merged before change nothing
    cols = [f.name for f in retail.SOURCE_SCHEMAS[table].fields]
    return current.read().select(*cols)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed version of each order (greatest updated_at, then later landing)."""
    return _current(spark, folder, "orders")


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed version of each customer (greatest updated_at, then later landing)."""
    return _current(spark, folder, "customers")


def _current_sql(t: str) -> str:
    key = retail.ID_COLUMNS[t]
    cols = ", ".join(f.name for f in retail.SOURCE_SCHEMAS[t].fields)
    return (
        f"SELECT {cols} FROM landing_{t} WHERE {key} IS NOT NULL QUALIFY row_number() OVER ("
        f"PARTITION BY {key} ORDER BY updated_at DESC NULLS LAST, landed_file DESC, landed_row DESC) = 1"
    )


CURRENT_ORDERS_SQL = _current_sql("orders")
CURRENT_CUSTOMERS_SQL = _current_sql("customers")
