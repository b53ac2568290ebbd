"""Bronze, silver and gold kept up to date from newly landed files alone.

A full run reads all of landing again. A refresh reads only files that landed since the
last one and gives the same tables:

* Bronze and its quarantine grow: a new row is kept unless its id is missing or known.
* Silver grows by the new bronze rows that pass. Rows rejected for a missing parent or
  a future date wait, and are checked again at every refresh. All others stay rejected.
* The marts follow from running totals, to which only the new silver rows are added, and
  from the silver customers, products and categories.

What a refresh writes goes to folders ``refresh=<n>``. The ledger's folder comes last, and
readers only see refreshes that the ledger has. So a refresh appears as a whole, one that
fails leaves everything as it was, and the next one takes its number and its folders.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import retail
from kiln.functions.values import py_list_text
from kiln.operators import marts
from kiln.operators.checks import REASON, TAG_COLUMNS, Check, Duplicates, NullIds, annotate, reasons_of, split, tag_rejects
from kiln.plans.concurrent import in_parallel
from kiln.plans.layers import BRONZE, GOLD, SILVER
from kiln.session import utc_now
from kiln.sinks import versions
from kiln.sinks.store import union_rejects

REFRESH = "refresh"
WAITING_CHECKS = ("referential_integrity", "future_dates")


@dataclass(frozen=True)
class KnownIds(Check):
    """Reject rows whose id an earlier refresh has kept."""

    id_column: str
    known: DataFrame | None = field(default=None, compare=False, hash=False)
    name: str = "known_ids"

    def applies(self, df: DataFrame) -> bool:
        return self.known is not None

    def reason(self, df: DataFrame) -> str:
        return f"DUPLICATE on {py_list_text([self.id_column])}"

    def flag(self, df: DataFrame, alive: Column, out: str) -> DataFrame:
        known = self.known.select(F.col(self.id_column).alias(f"{out}_id")).distinct().withColumn(f"{out}_known", F.lit(True))
        joined = df.join(known, F.col(self.id_column) == F.col(f"{out}_id"), "left")
        return joined.select(*[F.col(c) for c in df.columns], (alive & F.col(f"{out}_known").isNotNull()).alias(out))


def mentioned(rows: DataFrame, column: str, by: DataFrame, by_column: str) -> DataFrame:
    """The values of ``column`` that ``by`` mentions.

    The new rows are few, so Spark can send their keys to the history instead of shuffling it.
    """
    wanted = by.select(F.col(by_column).alias(column)).distinct()
    return rows.select(column).join(wanted, column, "left_semi")


class RefreshedLayers:
    """The layers under one root folder, brought up to date by :meth:`refresh`.

    Files of a table must land in the order of their names, as ``load=<stamp>`` folders do.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading --------------------------------------------------------------
    def last(self) -> int:
        """Number of the last complete refresh, 0 before the first."""
        done = versions.numbers(self.spark, f"{self.root}/ledger", f"{REFRESH}=")
        return done[-1] if done else 0

    def _all(self, name: str, upto: int) -> DataFrame | None:
        """Rows of all refreshes up to a number."""
        known = [n for n in versions.numbers(self.spark, f"{self.root}/{name}", f"{REFRESH}=") if n <= upto]
        if not known:
            return None
        rows = self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/{name}")
        return rows.where(F.col(REFRESH) <= upto).drop(REFRESH)

    def _one(self, name: str, upto: int, exactly: bool = False) -> DataFrame | None:
        """Rows of the latest refresh up to a number that wrote this table, or of exactly that one."""
        known = [n for n in versions.numbers(self.spark, f"{self.root}/{name}", f"{REFRESH}=") if n == upto or (n < upto and not exactly)]
        return self.spark.read.parquet(f"{self.root}/{name}/{REFRESH}={known[-1]}") if known else None

    def table(self, layer: str, table: str) -> DataFrame | None:
        """A layer table as of the last refresh, None if it has never had a row."""
        return self._one(f"{GOLD}/{table}", self.last()) if layer == GOLD else self._all(f"{layer}/{table}", self.last())

    def quarantine(self, layer: str) -> DataFrame | None:
        """The layer's rejects; in silver those that wait for a parent or a date too."""
        last = self.last()
        parts = [self._all(f"{layer}_rejects/{t}", last) for t in retail.TABLES]
        if layer == SILVER:
            parts += [self._one(f"waiting/{t}", last) for t in retail.TABLES]
        return union_rejects(parts)

    # -- refreshing -----------------------------------------------------------
    def refresh(self, landed: Mapping[str, DataFrame], as_of: _dt.datetime, run_at: _dt.datetime | None = None) -> bool:
        """Take in the files of ``landed`` that no refresh has read yet; False if there was nothing to do."""
        run_at, last = run_at or utc_now(), self.last()
        ledger = {r.table_name: r for r in self._one("ledger", last).collect()} if last else {}
        fresh = {t: df.where(F.col("landed_file") > ledger[t].last_file) if t in ledger else df for t, df in landed.items()}
        ends = dict(zip(fresh, in_parallel(lambda t: fresh[t].agg(F.max("landed_file")).first()[0], fresh)))
        fresh = {t: df for t, df in fresh.items() if ends[t] is not None}
        if not fresh and all(r.as_of == as_of for r in ledger.values()):
            return False
        now = last + 1
        in_parallel(lambda t: self._bronze(t, fresh[t], now, run_at), fresh)
        in_parallel(lambda t: self._silver(t, t in fresh, now, as_of, run_at), retail.TABLES)
        self._gold(now)
        rows = [(t, ends.get(t) or ledger[t].last_file, as_of) for t in {**ledger, **fresh}]
        self._write("ledger", self.spark.createDataFrame(rows, "table_name string, last_file string, as_of timestamp_ntz").coalesce(1), now)
        return True

    def _write(self, name: str, df: DataFrame, now: int) -> None:
        versions.save(df, f"{self.root}/{name}/{REFRESH}={now}")

    def _bronze(self, table: str, rows: DataFrame, now: int, run_at: _dt.datetime) -> None:
        key = retail.ID_COLUMNS[table]
        history = self._all(f"{BRONZE}/{table}", now - 1)
        known = None if history is None else mentioned(history, key, rows, key)
        annotated = annotate(rows, [NullIds(key), KnownIds(key, known), Duplicates((key,))]).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        good, bad = split(annotated)
        self._write(f"{BRONZE}/{table}", good, now)
        self._write(f"{BRONZE}_rejects/{table}", tag_rejects(bad, table, "BRONZE", run_at), now)
        annotated.unpersist()

    def _silver(self, table: str, fresh: bool, now: int, as_of: _dt.datetime, run_at: _dt.datetime) -> None:
        waiting = self._one(f"waiting/{table}", now - 1)
        parts = [self._one(f"{BRONZE}/{table}", now, exactly=True)] if fresh else []
        if waiting is not None:
            parts.append(waiting.drop(*TAG_COLUMNS))
        if not parts:
            return
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
        rules, parents = retail.SILVER_RULES[table], {}
        if rules.ref_table:
            parent = self._all(f"{BRONZE}/{rules.ref_table}", now)
            if parent is not None:
                parents[rules.ref_table] = mentioned(parent, rules.ref_column, rows, rules.fk_column)
        checks = retail.silver_checks(table, as_of, parents)
        later = [reason for name, reason in reasons_of(rows, checks) if name in WAITING_CHECKS]
        annotated = annotate(rows, checks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        good, bad = split(annotated)
        bad = tag_rejects(bad, table, "SILVER", run_at)
        self._write(f"{SILVER}/{table}", good, now)
        self._write(f"waiting/{table}", bad.where(F.col(REASON).isin(later)), now)
        self._write(f"{SILVER}_rejects/{table}", bad.where(~F.col(REASON).isin(later)), now)
        annotated.unpersist()

    def _gold(self, now: int) -> None:
        def total(name: str) -> DataFrame:
            table, measure = marts.TOTALS[name]
            before, rows = self._one(f"totals/{name}", now - 1), self._one(f"{SILVER}/{table}", now, exactly=True)
            if rows is None and before is not None:
                return before
            new = measure(self._empty(table) if rows is None else rows)
            self._write(f"totals/{name}", new if before is None else marts.add_totals(before, new), now)
            return self._one(f"totals/{name}", now)

        totals = dict(zip(marts.TOTALS, in_parallel(total, marts.TOTALS)))
        silver = {t: self._all(f"{SILVER}/{t}", now) for t in ("customers", "categories", "products")}
        silver = {t: self._empty(t) if df is None else df for t, df in silver.items()}
        built = marts.marts_of_totals(silver, totals)
        in_parallel(lambda name: self._write(f"{GOLD}/{name}", built[name], now), built)

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], retail.landed_schema(table))
