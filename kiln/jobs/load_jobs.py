"""Full and incremental copies of the source tables into a landing area.

The landed tables stand in for the source database here: each row of
``landing_<t>`` is one source row of table ``t`` (its landing columns are
dropped). Batches go to a fresh landing folder under the shared lake root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import retail
from kiln.jobs.common import landed_tables
from kiln.jobs.sqltext import lit
from kiln.plans.concurrent import in_parallel
from kiln.session import new_run_dir, written
from kiln.sources.ingest import MarkStore, batch_path, load_table, run_load, stamp_now
from kiln.sources.missed import land_missed, passed_by, with_latest


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    landed = landed_tables(spark, folder)
    return {t: df.select(*[f.name for f in retail.SOURCE_SCHEMAS[t].fields]) for t, df in landed.items()}


def _marks_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/load_marks.parquet")


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every source row into a new landing batch; per table the rows copied and the new mark."""
    run = new_run_dir(spark, "full-load")
    report = run_load(spark, _sources(spark, folder), f"{run}/landing", MarkStore(spark, f"{run}/marks"))
    return report.select("table_name", "rows_loaded", "new_mark")


FULL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT {lit(t)} AS table_name, count(*) AS rows_loaded, max(updated_at) AS new_mark FROM landing_{t}"
    for t in retail.TABLES
)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows updated after each table's stored mark into a new batch, then advance the marks."""
    run = new_run_dir(spark, "incremental-load")
    marks = MarkStore(spark, f"{run}/marks")
    marks.seed(_marks_table(spark, folder))
    sources = _sources(spark, folder)
    return run_load(spark, sources, f"{run}/landing", marks, tables=list(sources))


def _incremental_sql(t: str) -> str:
    mark = f"(SELECT max(mark_at) FROM load_marks WHERE table_name = {lit(t)})"
    sel = f"(SELECT * FROM landing_{t} WHERE {mark} IS NULL OR updated_at > {mark})"
    return (
        f"SELECT {lit(t)} AS table_name, {mark} AS previous_mark, (SELECT count(*) FROM {sel}) AS rows_loaded, "
        f"coalesce((SELECT max(updated_at) FROM {sel}), {mark}) AS new_mark"
    )


INCREMENTAL_LOAD_SQL = "\nUNION ALL\n".join(_incremental_sql(t) for t in retail.TABLES)


def incremental_load_retry(spark: SparkSession, folder: str) -> DataFrame:
    """An incremental load stopped after landing some tables, restarted with the same stamp.

    The first attempt lands customers, categories and products and stores
    their marks, then lands orders but stops before storing its mark. The
    restart replaces the orders batch, lands order_items, and leaves the
    three finished tables alone. Reported per table: rows in this stamp's
    batch folder and the stored mark afterwards.
    """
    run = new_run_dir(spark, "incremental-retry")
    landing = f"{run}/landing"
    marks = MarkStore(spark, f"{run}/marks")
    marks.seed(_marks_table(spark, folder))
    sources = _sources(spark, folder)
    stamp = stamp_now()
    known = marks.entries()
    for t in ("customers", "categories", "products"):
        prev = known[t]["mark_at"] if t in known else None
        rows, new = load_table(sources[t], landing, t, stamp, prev)
        marks.store(t, prev, new, rows, stamp)
    # The stop: the orders batch is written but its mark is never stored.
    load_table(sources["orders"], landing, "orders", stamp, known["orders"]["mark_at"] if "orders" in known else None)
    run_load(spark, sources, landing, marks, stamp, tables=list(retail.TABLES))
    after = marks.entries()
    out = []
    for t in retail.TABLES:
        n = spark.read.schema(retail.SOURCE_SCHEMAS[t]).parquet(batch_path(landing, t, stamp)).count()
        out.append((t, n, after[t]["mark_at"]))
    return spark.createDataFrame(out, "table_name string, rows_in_batch bigint, mark_after timestamp_ntz")


INCREMENTAL_LOAD_RETRY_SQL = "\nUNION ALL\n".join(
    f"SELECT table_name, rows_loaded AS rows_in_batch, new_mark AS mark_after FROM ({_incremental_sql(t)})"
    for t in retail.TABLES
)


def missed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that the daily loads passed by because they were committed late, landed in a batch of their own."""
    landing, stamp, landed = f"{new_run_dir(spark, 'missed-updates')}/landing", stamp_now(), landed_tables(spark, folder)

    def one(table: str) -> DataFrame:
        columns, key = retail.SOURCE_SCHEMAS[table].names, retail.ID_COLUMNS[table]
        seen = landed[table].withColumn("load", F.regexp_extract("landed_file", "^(.*)/", 1))
        missed = passed_by(seen, columns, "load", ("landed_file", "landed_row"))
        missed = land_missed(written(missed, f"missed-{table}"), columns, landing, table, stamp)
        report = with_latest(missed, landed[table], key)
        return written(report.select(F.lit(table).alias("source_table"), "landed_file", "landed_row", F.col(key).alias("record_id"), "updated_at", "is_latest"), f"missed-report-{table}")

    return reduce(DataFrame.unionByName, in_parallel(one, landed))


def _missed_sql(t: str) -> str:
    key, columns = retail.ID_COLUMNS[t], ", ".join(retail.SOURCE_SCHEMAS[t].names)
    return f"""
SELECT {lit(t)} AS source_table, landed_file, landed_row, {key} AS record_id, updated_at,
       CASE WHEN {key} IS NOT NULL THEN updated_at IS NOT DISTINCT FROM newest END AS is_latest
FROM (SELECT *, max(updated_at) OVER (PARTITION BY {key}) AS newest,
             max(updated_at) OVER (ORDER BY load RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS mark
      FROM (SELECT *, regexp_extract(landed_file, '^(.*)/', 1) AS load FROM landing_{t}
            QUALIFY row_number() OVER (PARTITION BY {columns} ORDER BY landed_file, landed_row) = 1))
WHERE mark IS NOT NULL AND (updated_at IS NULL OR updated_at <= mark)"""


MISSED_UPDATES_SQL = "\nUNION ALL\n".join(_missed_sql(t) for t in retail.TABLES)


def landed_batch(spark: SparkSession, landing_root: str, table: str, stamp: str) -> DataFrame:
    """Rows of one landed batch with the table's declared types."""
    return spark.read.schema(retail.SOURCE_SCHEMAS[table]).parquet(batch_path(landing_root, table, stamp)).select(
        *[F.col(f.name) for f in retail.SOURCE_SCHEMAS[table].fields]
    )
