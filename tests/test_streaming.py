"""Streams over small files the tests write: restarts neither lose nor duplicate rows."""

import datetime as dt
import os
from decimal import Decimal

from kiln import retail
from kiln.sinks.store import LayerStore
from kiln.streaming import layers as streams

ITEMS = retail.landed_schema("order_items")


def _item(i, item_id, file_name, row):
    return (item_id, 1, 2, 1, None, None, None, file_name, row, dt.datetime(2024, 1, 1) + dt.timedelta(days=i))


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, ITEMS).coalesce(1).write.mode("append").parquet(folder)


def test_bronze_stream_restarts_keep_first_rows_once(spark, scratch_dir):
    src, ckpt = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ckpt")
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"))
    _drop(spark, [_item(0, 1, "order_items/load=1/a", 0), _item(0, 1, "order_items/load=1/a", 1), _item(0, None, "order_items/load=1/a", 2)], src)
    streams.start_bronze_stream(spark, src, "order_items", store, ckpt).awaitTermination()
    # a restart with nothing new changes nothing
    streams.start_bronze_stream(spark, src, "order_items", store, ckpt).awaitTermination()
    _drop(spark, [_item(1, 1, "order_items/load=2/a", 0), _item(1, 2, "order_items/load=2/a", 1)], src)
    streams.start_bronze_stream(spark, src, "order_items", store, ckpt).awaitTermination()
    kept = streams.streamed_table(spark, store, "bronze", "order_items")
    assert sorted((r.order_item_id, r.landed_file, r.landed_row) for r in kept.collect()) == [
        (1, "order_items/load=1/a", 0),
        (2, "order_items/load=2/a", 1),
    ]
    q = spark.read.option("recursiveFileLookup", "true").parquet(store.quarantine_path("bronze", "order_items"))
    reasons = sorted(r.quarantine_reason for r in q.collect())
    assert reasons == ["DUPLICATE on ['order_item_id']", "DUPLICATE on ['order_item_id']", "NULL value in order_item_id"]


def test_bronze_stream_keeps_the_first_landed_row_when_files_arrive_late(spark, scratch_dir):
    src, ckpt = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ckpt")
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"))
    _drop(spark, [_item(0, 7, "order_items/load=2/a", 0), _item(0, 8, "order_items/load=2/a", 1)], src)
    streams.start_bronze_stream(spark, src, "order_items", store, ckpt).awaitTermination()
    # a file that landed earlier arrives late, carrying an earlier row of id 7
    _drop(spark, [_item(1, 7, "order_items/load=1/a", 5)], src)
    streams.start_bronze_stream(spark, src, "order_items", store, ckpt).awaitTermination()
    _drop(spark, [_item(2, 7, "order_items/load=3/a", 0)], src)
    streams.start_bronze_stream(spark, src, "order_items", store, ckpt).awaitTermination()
    kept = streams.streamed_table(spark, store, "bronze", "order_items")
    assert sorted((r.order_item_id, r.landed_file) for r in kept.collect()) == [
        (7, "order_items/load=1/a"),
        (8, "order_items/load=2/a"),
    ]
    q = spark.read.option("recursiveFileLookup", "true").parquet(store.quarantine_path("bronze", "order_items"))
    assert sorted(r.landed_file for r in q.collect()) == ["order_items/load=2/a", "order_items/load=3/a"]


def test_replayed_micro_batch_replaces_its_own_output(spark, scratch_dir):
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"))
    src = os.path.join(scratch_dir, "in")
    _drop(spark, [_item(0, 5, "order_items/load=1/a", 0)], src)
    batch = spark.read.schema(ITEMS).parquet(src)
    # the same micro-batch id processed twice, as after a crash before the commit
    for _ in range(2):
        streams.process_bronze_batch(spark, store, "order_items", batch, 0)
    kept = streams.streamed_table(spark, store, "bronze", "order_items")
    assert [r.order_item_id for r in kept.collect()] == [5]


def test_daily_revenue_stream_counts_each_order_once(spark, scratch_dir):
    src, ckpt, out = (os.path.join(scratch_dir, x) for x in ("in", "ckpt", "out"))
    schema = retail.landed_schema("orders")

    def order(i, day, amount):
        return (i, 1, dt.datetime(2024, 3, day, 10), "shipped", amount, None, None, f"orders/load={i}/a", 0, dt.datetime(2024, 3, 9))

    spark.createDataFrame([order(1, 1, Decimal("10.00")), order(2, 1, None)], schema).write.mode("append").parquet(src)
    streams.start_daily_revenue_stream(spark, src, out, ckpt).awaitTermination()
    spark.createDataFrame([order(3, 1, Decimal("5.50")), order(4, 2, Decimal("1.00"))], schema).write.mode("append").parquet(src)
    streams.start_daily_revenue_stream(spark, src, out, ckpt).awaitTermination()
    streams.start_daily_revenue_stream(spark, src, out, ckpt).awaitTermination()
    got = {r.order_day: r for r in spark.read.parquet(out).collect()}
    day1 = got[dt.date(2024, 3, 1)]
    assert (day1.total_orders, float(day1.total_revenue), day1.avg_order_value) == (3, 15.5, 7.75)
    assert got[dt.date(2024, 3, 2)].total_orders == 1


def test_silver_stream_applies_the_order_rules_across_restarts(spark, scratch_dir):
    src, ckpt = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ckpt")
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"))
    schema = retail.landed_schema("orders")
    parents = {"customers": spark.createDataFrame([(1,), (2,)], "customer_id bigint")}
    as_of = dt.datetime(2025, 7, 1)

    def order(i, customer, day):
        return (i, customer, day, "pending", Decimal("1.00"), None, None, f"orders/load={i}/a", 0, dt.datetime(2024, 3, 9))

    spark.createDataFrame(
        [order(1, 1, dt.datetime(2025, 1, 1)), order(2, 999, dt.datetime(2025, 1, 1)), order(3, None, None)], schema
    ).write.mode("append").parquet(src)
    streams.start_silver_stream(spark, src, "orders", parents, as_of, store, ckpt).awaitTermination()
    spark.createDataFrame([order(4, 2, dt.datetime(2099, 1, 1)), order(5, 2, None)], schema).write.mode("append").parquet(src)
    streams.start_silver_stream(spark, src, "orders", parents, as_of, store, ckpt).awaitTermination()
    kept = sorted(r.order_id for r in streams.streamed_table(spark, store, "silver", "orders").collect())
    assert kept == [1, 5]
    q = spark.read.option("recursiveFileLookup", "true").parquet(store.quarantine_path("silver", "orders"))
    assert {r.order_id: r.quarantine_reason for r in q.collect()} == {
        2: "customer_id not found in customer_id",
        3: "NULL value in required fields ['order_id', 'customer_id']",
        4: "Future date in ['order_date']",
    }


def test_finalized_daily_revenue_emits_each_day_once_after_the_watermark(spark, scratch_dir):
    src, ckpt, out = (os.path.join(scratch_dir, x) for x in ("in", "ckpt", "out"))
    schema = retail.landed_schema("orders")

    def order(i, day, amount):
        return (i, 1, day, "shipped", amount, None, None, f"orders/load={i}/a", 0, dt.datetime(2024, 3, 20))

    drops = [
        [order(1, dt.datetime(2024, 3, 1, 9), Decimal("10.00")), order(2, dt.datetime(2024, 3, 1, 18), Decimal("5.00"))],
        [order(3, dt.datetime(2024, 3, 2, 12), Decimal("1.00")), order(4, dt.datetime(2024, 3, 10), Decimal("2.00"))],
        [order(5, dt.datetime(2024, 3, 11), Decimal("3.00"))],
        [order(6, dt.datetime(2024, 3, 12), Decimal("4.00"))],
    ]
    for rows in drops:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        streams.start_finalized_daily_revenue_stream(spark, src, out, ckpt, "2 days").awaitTermination()
    rows = spark.read.option("recursiveFileLookup", "true").parquet(out).collect()
    days = [r.order_day for r in rows]
    assert len(days) == len(set(days))
    got = {r.order_day: r for r in rows}
    assert got[dt.date(2024, 3, 1)].total_orders == 2
    assert float(got[dt.date(2024, 3, 1)].total_revenue) == 15.0
    assert got[dt.date(2024, 3, 2)].total_orders == 1
    # days newer than the watermark are not final yet
    assert dt.date(2024, 3, 12) not in got
