"""Layers refreshed from new files against one full run; rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kiln import retail
from kiln.jobs.common import landed_tables
from kiln.operators import marts
from kiln.plans import layers
from kiln.plans.refresh import RefreshedLayers
from kiln.sinks.store import LayerStore

AS_OF = dt.datetime(2025, 7, 1)


def rows_of(df):
    """Rows without the time of the run, columns by name."""
    if df is None:
        return []
    return sorted(tuple(str(r[c]) for c in sorted(df.columns) if c != "quarantined_at") for r in df.collect())


def assert_equals_full_run(spark, kept, landed, folder):
    store = LayerStore(spark, folder)
    layers.run_all(spark, landed, store, AS_OF)
    for layer in ("bronze", "silver"):
        for t in retail.TABLES:
            assert rows_of(kept.table(layer, t)) == rows_of(store.read_table(layer, t)), (layer, t)
        assert rows_of(kept.quarantine(layer)) == rows_of(store.read_quarantine(layer, retail.TABLES)), layer
    for mart in marts.MART_ORDER:
        assert rows_of(kept.table("gold", mart)) == rows_of(store.table("gold", mart)), mart


@pytest.mark.parametrize("cuts", [["20240310T"], ["20240202T", "20240601T", "20241101T"]])
def test_refreshes_equal_one_full_run(spark, data_dir, scratch_dir, cuts):
    landed = landed_tables(spark, os.path.join(data_dir, "odd"))
    kept = RefreshedLayers(spark, f"{scratch_dir}/refreshed")
    stamp = F.regexp_extract("landed_file", "load=([^/]*)", 1)
    for cut in cuts:
        assert kept.refresh({t: df.where(stamp < cut) for t, df in landed.items()}, AS_OF)
    assert kept.refresh(landed, AS_OF)
    assert not kept.refresh(landed, AS_OF) and kept.last() == len(cuts) + 1
    assert_equals_full_run(spark, kept, landed, f"{scratch_dir}/full")


def landing(spark, table, n, *rows):
    """Rows of one landed file; columns that are not given are NULL."""
    schema = retail.landed_schema(table)
    place = lambda i: {"landed_file": f"{table}/load=0{n}/a", "landed_row": i, "landed_at": dt.datetime(2025, 1, n)}
    return spark.createDataFrame([tuple({**r, **place(i)}.get(f.name) for f in schema) for i, r in enumerate(rows)], schema)


def test_orphans_and_future_orders_enter_silver_later(spark, scratch_dir):
    order = lambda i, customer, day: {"order_id": i, "customer_id": customer, "order_date": day, "total_amount": D("10.00"), "status": "new"}
    march, august = dt.datetime(2025, 3, 1), dt.datetime(2025, 8, 1)
    orders = landing(spark, "orders", 1, order(1, 7, march), order(2, 8, march), order(3, 8, august), order(None, 8, march))
    first = {"orders": orders, "customers": landing(spark, "customers", 1, {"customer_id": 8, "email": "b@example.com"})}
    kept = RefreshedLayers(spark, scratch_dir)
    silver = lambda: sorted(r.order_id for r in kept.table("silver", "orders").collect())
    reasons = lambda: sorted(r.quarantine_reason for r in kept.quarantine("silver").collect())
    kept.refresh(first, AS_OF)
    assert silver() == [2] and reasons() == ["Future date in ['order_date']", "customer_id not found in customer_id"]

    more = landing(spark, "customers", 2, {"customer_id": 7, "email": "a@example.com"}, {"customer_id": 8, "email": "late@example.com"})
    second = {**first, "customers": first["customers"].union(more)}
    # a refresh that fails half way changes nothing, and the next one takes its place
    broken = {**second, "orders": orders.union(landing(spark, "orders", 3, order(4, 8, march)).withColumn("order_id", F.raise_error(F.lit("lost")).cast("long")))}
    with pytest.raises(Exception):
        kept.refresh(broken, AS_OF)
    assert silver() == [2] and kept.last() == 1
    kept.refresh(second, AS_OF)
    assert silver() == [1, 2] and reasons() == ["Future date in ['order_date']"]
    assert {(r.customer_id, r.total_orders) for r in kept.table("gold", "customer_revenue").collect()} == {(7, 1), (8, 1)}

    assert kept.refresh(second, august)
    assert silver() == [1, 2, 3] and reasons() == []
    assert [(r.status, r.total_orders, r.total_revenue) for r in kept.table("gold", "orders_by_status").collect()] == [("new", 3, D("30.00"))]


def test_revenue_changes_name_every_day(spark):
    schema = "order_day date, total_orders long, total_revenue decimal(28,2)"
    a, b, c, d = (dt.date(2025, 1, n) for n in range(1, 5))
    before = spark.createDataFrame([(a, 1, D(5)), (b, 1, None), (c, 2, D(7)), (None, 1, D(1))], schema)
    after = spark.createDataFrame([(b, 1, None), (c, 2, D(8)), (d, 1, D(2)), (None, 2, D(1))], schema)
    found = {r.order_day: (r.orders_before, r.orders_after, r.revenue_before, r.revenue_after, r.change) for r in marts.revenue_changes(before, after).collect()}
    assert found == {
        a: (1, None, D(5), None, "removed"), b: (1, 1, None, None, "same"), c: (2, 2, D(7), D(8), "changed"),
        d: (None, 1, None, D(2), "added"), None: (1, 2, D(1), D(1), "changed"),
    }
