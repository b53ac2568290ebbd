"""Taking records that their source has deleted out of the layers.

Loads by ``updated_at`` never see a deletion, so the ids in bronze are compared with those
that the source still has. The result is that of a full run without the deleted records,
but no rule runs again: of the rows that stay, only the children of deleted parents change sides.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln import retail
from kiln.operators.checks import REASON, ReferentialIntegrity, tag_rejects
from kiln.plans.concurrent import in_parallel
from kiln.plans.layers import BRONZE, SILVER, run_gold
from kiln.session import utc_now, written
from kiln.sinks.store import LayerStore, union_rejects

ORPHAN = "__orphan"


def _without(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among ``ids``; those without a value stay."""
    return rows.join(ids.select(F.col(ids.columns[0]).alias(column)), column, "left_anti").select(rows.columns)


def remove_deleted(store: LayerStore, source_ids: Mapping[str, DataFrame], run_at: _dt.datetime | None = None) -> dict[str, int]:
    """Remove the records whose id the source no longer has; the number of them per table that lost any.

    ``source_ids`` has one column of ids per table; tables that it leaves out keep their records. Rows without an
    id stay in quarantine. Silver rows whose parent was deleted go to the quarantine, and the marts are built
    again. Bronze is replaced last: a run that stops is simply run again, and one that finds nothing writes nothing.
    """
    run_at = run_at or utc_now()

    def missing(table: str) -> DataFrame | None:
        key, bronze = retail.ID_COLUMNS[table], store.read_table(BRONZE, table)
        return None if bronze is None else written(_without(bronze.select(key), key, source_ids[table]), f"deleted-{table}")

    gone = {t: ids for t, ids in zip(source_ids, in_parallel(missing, source_ids)) if ids is not None}
    counts = {t: n for t, n in zip(gone, in_parallel(lambda t: gone[t].count(), gone)) if n}
    if not counts:
        return {}

    def update(table: str) -> None:
        key, rules = retail.ID_COLUMNS[table], retail.SILVER_RULES[table]
        own = gone[table] if table in counts else None
        if own is not None:
            store.replace_quarantine(BRONZE, table, _without(store.read_quarantine_of(BRONZE, table), key, own))
        silver, rejects = store.read_table(SILVER, table), store.read_quarantine_of(SILVER, table)
        if silver is None or (own is None and rules.ref_table not in counts):
            return
        kept = rejects if own is None or key not in rejects.columns else _without(rejects, key, own)
        if rules.ref_table not in counts:
            store.replace_quarantine(SILVER, table, kept)
            store.write_table(SILVER, table, _without(silver, key, own))
            return
        # children of deleted parents are found by their ids alone, so whole rows are moved only once
        parents = gone[rules.ref_table]
        orphans = silver.select(key, rules.fk_column).join(parents.select(F.col(parents.columns[0]).alias(rules.fk_column)), rules.fk_column, "left_semi").select(key).distinct()
        orphans = written(orphans if own is None else _without(orphans, key, own), f"orphans-{table}")
        leaving = orphans.withColumn(ORPHAN, F.lit(True))
        if own is not None:
            leaving = leaving.union(own.select(key, F.lit(False)))
        marked = silver.join(leaving, key, "left").select(*silver.columns, ORPHAN).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            reason = ReferentialIntegrity(rules.fk_column, parent_column=rules.ref_column).reason(silver)
            moved = tag_rejects(marked.where(ORPHAN).drop(ORPHAN).withColumn(REASON, F.lit(reason)), table, "SILVER", run_at)
            # a run that stopped between the two writes has moved them already
            store.replace_quarantine(SILVER, table, union_rejects([_without(kept, key, orphans) if key in kept.columns else kept, moved]))
            store.write_table(SILVER, table, marked.where(F.col(ORPHAN).isNull()).drop(ORPHAN))
        finally:
            marked.unpersist()

    in_parallel(update, retail.TABLES)
    run_gold(store.spark, store)
    in_parallel(lambda t: store.write_table(BRONZE, t, _without(store.table(BRONZE, t), retail.ID_COLUMNS[t], gone[t])), counts)
    return counts
