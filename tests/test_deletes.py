"""Layers without deleted records against a full run that never had them."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kiln import retail
from kiln.jobs.common import landed_tables
from kiln.operators import marts
from kiln.plans import layers
from kiln.plans.deletes import remove_deleted
from kiln.sinks.store import LayerStore

AS_OF = dt.datetime(2025, 7, 1)


def rows_of(df):
    return sorted(tuple(str(r[c]) for c in sorted(df.columns) if c != "quarantined_at") for r in df.collect())


def contents(store):
    found = {(layer, t): rows_of(store.table(layer, t)) for layer in ("bronze", "silver") for t in retail.TABLES}
    found |= {(layer, "quarantine"): rows_of(store.read_quarantine(layer, retail.TABLES)) for layer in ("bronze", "silver")}
    return found | {("gold", m): rows_of(store.table("gold", m)) for m in marts.MART_ORDER}


def test_tables_equal_a_run_without_the_deleted_records(spark, data_dir, scratch_dir, monkeypatch):
    landed = landed_tables(spark, os.path.join(data_dir, "odd"))
    still = lambda t: F.col(retail.ID_COLUMNS[t]) % 3 != 0
    ids = {t: df.where(still(t)).select(retail.ID_COLUMNS[t]).distinct() for t, df in landed.items()}
    store, expected = LayerStore(spark, f"{scratch_dir}/a"), LayerStore(spark, f"{scratch_dir}/b")
    layers.run_all(spark, landed, store, AS_OF)
    layers.run_all(spark, {t: df.where(still(t) | F.col(retail.ID_COLUMNS[t]).isNull()) for t, df in landed.items()}, expected, AS_OF)

    # the first run stops when it has moved some children of deleted parents to the quarantine
    write = LayerStore.write_table
    def lost(self, layer, table, df):
        if table in ("orders", "order_items"):
            raise RuntimeError("lost")
        write(self, layer, table, df)
    with monkeypatch.context() as m:
        m.setattr(LayerStore, "write_table", lost)
        try:
            remove_deleted(store, ids)
        except RuntimeError:
            pass
    assert set(remove_deleted(store, ids)) == set(retail.TABLES)
    found, wanted = contents(store), contents(expected)
    assert {k for k in wanted if found[k] != wanted[k]} == set()
    assert remove_deleted(store, ids) == {} and store.read_table("bronze", "orders", back=2) is None

    # later runs append to the rewritten quarantine
    rejects = len(found["bronze", "quarantine"])
    layers.run_bronze(spark, {"orders": landed["orders"]}, store)
    more = landed["orders"].count() - store.table("bronze", "orders").count()
    assert more and store.read_quarantine("bronze", retail.TABLES).count() == rejects + more
