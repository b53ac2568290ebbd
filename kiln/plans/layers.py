"""Bronze, silver and gold as Spark jobs over a :class:`~kiln.sinks.store.LayerStore`.

Each table is checked in one pass: the annotated DataFrame (rows plus their
reason) is persisted once, then the kept rows replace the layer table and the
rejected rows go to the layer's quarantine, and the per-reason counts come
from the same cached rows. Only those counts reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import retail
from kiln.operators import marts
from kiln.operators.checks import REASON, ReferentialIntegrity, annotate, reasons_of, split, tag_rejects
from kiln.plans.concurrent import in_parallel
from kiln.session import utc_now, written
from kiln.sinks.store import LayerStore
from kiln.sources.landing import scan_landing

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def stamp_of(run_at: _dt.datetime) -> str:
    return run_at.strftime("%Y%m%dT%H%M%S%fZ")


def reason_counts(annotated: DataFrame) -> dict[str | None, int]:
    """Rows per reason (None = kept) of an annotated DataFrame; one small aggregate."""
    return {r[REASON]: r["n"] for r in annotated.groupBy(REASON).agg(F.count(F.lit(1)).alias("n")).collect()}


def _check_table(
    store: LayerStore,
    layer: str,
    table: str,
    rows: DataFrame,
    checks,
    run_at: _dt.datetime,
    append_quarantine: bool,
) -> tuple[list[tuple[str, str]], dict[str | None, int]]:
    """Annotate once, write kept rows and rejects, and count rows per reason.

    The annotated rows are persisted so both writes and the count share one
    computation. Every check is deterministic, so if a lost executor's cached
    blocks are recomputed they come back identical and the counts stay exact.
    """
    named = reasons_of(rows, checks)
    annotated = annotate(rows, checks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        good, bad = split(annotated)
        store.write_table(layer, table, good)
        rejects = tag_rejects(bad, table, layer.upper(), run_at)
        if append_quarantine:
            store.append_quarantine(layer, table, rejects, stamp_of(run_at))
        else:
            store.replace_quarantine(layer, table, rejects)
        counts = reason_counts(annotated)
    finally:
        annotated.unpersist()
    counts.setdefault(None, 0)
    return named, counts


# -- bronze -----------------------------------------------------------------

BRONZE_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("landed_rows", T.LongType()),
        T.StructField("null_id_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("bronze_rows", T.LongType()),
    ]
)


def run_bronze(
    spark: SparkSession,
    landed: Mapping[str, DataFrame | None],
    store: LayerStore,
    run_at: _dt.datetime | None = None,
    keep_last: bool = False,
    ids: Mapping[str, str] = retail.ID_COLUMNS,
) -> DataFrame:
    """Per landed table: reject missing ids, then later rows of an id; write bronze and quarantine.

    With ``keep_last`` the latest landed row of an id is kept instead of the first.
    ``ids`` names the tables to run and the id column of each.

    Tables that are absent or have no landed rows are skipped. The bronze
    quarantine is appended (one folder per run), never cleared. Returns one
    report row per processed table.
    """
    run_at = run_at or utc_now()

    def one(table):
        df = landed.get(table)
        if df is None or df.isEmpty():
            return None
        checks = retail.bronze_checks(table, keep_last, ids[table])
        named, counts = _check_table(store, BRONZE, table, df, checks, run_at, append_quarantine=True)
        by_name = {name: counts.get(reason, 0) for name, reason in named}
        kept = counts.get(None, 0)
        return (table, sum(counts.values()), by_name["null_ids"], by_name["duplicates"], kept)

    rows = [r for r in in_parallel(one, ids) if r is not None]
    return spark.createDataFrame(rows, BRONZE_REPORT)


# -- silver -----------------------------------------------------------------

SILVER_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("bronze_rows", T.LongType()),
        T.StructField("required_rejects", T.LongType()),
        T.StructField("email_rejects", T.LongType()),
        T.StructField("positive_rejects", T.LongType()),
        T.StructField("future_rejects", T.LongType()),
        T.StructField("orphan_rejects", T.LongType()),
        T.StructField("silver_rows", T.LongType()),
    ]
)

TAG_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField(REASON, T.StringType()),
        T.StructField("quarantined_at", T.TimestampNTZType()),
        T.StructField("pipeline_layer", T.StringType()),
    ]
)

_REPORT_COLUMN = {
    "required_fields": "required_rejects",
    "email_format": "email_rejects",
    "positive_values": "positive_rejects",
    "future_dates": "future_rejects",
    "referential_integrity": "orphan_rejects",
}


def run_silver(
    spark: SparkSession,
    store: LayerStore,
    as_of: _dt.datetime,
    run_at: _dt.datetime | None = None,
    parents_from: str = BRONZE,
    tables=retail.TABLES,
    rules: Mapping[str, retail.SilverRules] | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply the configured rules to each bronze table; write silver and a fresh quarantine.

    Parents of the orphan rule come from bronze (``parents_from='bronze'``,
    so a rejection does not cascade) or from this run's silver tables
    (``'silver'``, processed parents first). ``parents`` supplies parent
    tables directly instead (only their key column is read). A table whose
    bronze table is absent is skipped (and its old quarantine cleared).
    """
    run_at = run_at or utc_now()
    rules = dict(rules or retail.SILVER_RULES)
    # the quarantine holds this run only; cleared whole first, so that a run that fails leaves no older rejects
    in_parallel(lambda table: store.replace_quarantine(SILVER, table, spark.createDataFrame([], TAG_SCHEMA)), rules)

    def one(table):
        r = rules[table]
        bronze = store.read_table(BRONZE, table)
        if bronze is None:
            return None
        found = {}
        if r.ref_table:
            parent = (parents or {}).get(r.ref_table)
            if parent is None:
                parent = store.read_table(parents_from, r.ref_table)
            if parent is not None:
                found[r.ref_table] = parent
        checks = [
            c.looked_up(bronze, lambda keys: written(keys, f"no-parent-{table}")) if isinstance(c, ReferentialIntegrity) else c
            for c in retail.silver_checks(table, as_of, found, r)
        ]
        named, counts = _check_table(store, SILVER, table, bronze, checks, run_at, append_quarantine=False)
        by_name = {name: counts.get(reason, 0) for name, reason in named}
        configured = retail.configured_silver_checks(table, r)
        report = {col: (by_name.get(name, 0) if name in configured else None) for name, col in _REPORT_COLUMN.items()}
        return (
            table, sum(counts.values()), report["required_rejects"], report["email_rejects"],
            report["positive_rejects"], report["future_rejects"], report["orphan_rejects"],
            counts.get(None, 0),
        )

    if parents_from == SILVER:
        # parents must be written before their children look them up
        done = [one(t) for t in tables]
    else:
        done = in_parallel(one, tables)
    rows = [r for r in done if r is not None]
    return spark.createDataFrame(rows, SILVER_REPORT)


# -- gold -------------------------------------------------------------------

def run_gold(spark: SparkSession, store: LayerStore, ordered: bool = False) -> DataFrame:
    """Rebuild the five marts from silver and report their row counts.

    All silver inputs are resolved before any mart is replaced, so a missing
    input leaves every old mart in place. Each mart is replaced whole; row
    counts are read from the written files. Marts are unordered tables unless
    ``ordered`` asks for the presentation order (one extra sampling pass each).
    """
    silver = {t: store.table(SILVER, t) for t in retail.TABLES}
    built = marts.gold_marts(silver)

    def one(name):
        df = built[name]
        out = marts.sorted_mart(name, df) if ordered else df
        store.write_table(GOLD, name, out)
        return (name, store.table(GOLD, name).count())

    rows = in_parallel(one, list(built))
    return spark.createDataFrame(rows, "mart_name string, row_count bigint")


# -- raw landing folders ------------------------------------------------------

def run_landing_folder(
    spark: SparkSession,
    root: str,
    store: LayerStore,
    as_of: _dt.datetime,
    schemas: Mapping[str, T.StructType] = retail.SOURCE_SCHEMAS,
    ids: Mapping[str, str] = retail.ID_COLUMNS,
    rules: Mapping[str, retail.SilverRules] = retail.SILVER_RULES,
) -> DataFrame:
    """Bronze and silver straight from the files under ``<root>/<table>/``; reports every configured table.

    A configured table may have no folder yet, or only empty files: it is left out of the
    layers and has no row count in the report. Columns in the files that no schema names are
    carried into the layers and their quarantines.
    """
    landed = dict(zip(schemas, in_parallel(lambda t: scan_landing(spark, root, t, schemas[t]), schemas)))
    run_at = utc_now()
    run_bronze(spark, landed, store, run_at, ids=ids)
    run_silver(spark, store, as_of, run_at, tables=list(rules), rules=rules)
    return layer_row_counts(spark, store, (BRONZE, SILVER), list(schemas))


# -- reports ----------------------------------------------------------------

def layer_row_counts(spark: SparkSession, store: LayerStore, layers=(BRONZE, SILVER, GOLD), tables=retail.TABLES) -> DataFrame:
    """Rows of every table per layer; bronze and silver also report 'quarantine'.

    A table that was never written is reported with a NULL count. Row counts of
    Parquet come from file footers; the tables are counted concurrently.
    """
    items = []
    for layer in layers:
        items += [(layer, t) for t in (marts.MART_ORDER if layer == GOLD else tables)]
        if layer != GOLD:
            items += [(layer, "quarantine")]

    def count(item):
        layer, name = item
        return store.quarantine_rows(layer, tables) if name == "quarantine" else store.row_count(layer, name)

    rows = [(*item, n) for item, n in zip(items, in_parallel(count, items))]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def run_all(
    spark: SparkSession,
    landed: Mapping[str, DataFrame | None],
    store: LayerStore,
    as_of: _dt.datetime,
    run_at: _dt.datetime | None = None,
    keep_last: bool = False,
) -> DataFrame:
    """Bronze, silver and gold in order; a failing layer raises and stops the later ones.

    ``keep_last`` makes bronze keep the latest landed version of each id.
    """
    run_at = run_at or utc_now()
    run_bronze(spark, landed, store, run_at, keep_last=keep_last)
    run_silver(spark, store, as_of, run_at)
    run_gold(spark, store)
    return layer_row_counts(spark, store)
