"""Landing scans, layer store runs, loads and current-state merges on disk."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from kiln import retail
from kiln.jobs.common import landed_tables
from kiln.operators.upsert import CurrentTable, merge_latest
from kiln.plans import layers
from kiln.sinks.store import LayerStore
from kiln.sources import ingest
from kiln.sources.landing import list_landing_files, read_by_name, read_landed, scan_landing


def _write(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_scan_landing_skips_empty_and_marker_files_and_fills_added_columns(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    old = spark.createDataFrame([(1, "a"), (2, "b")], "category_id bigint, category_name string")
    new = spark.createDataFrame([(3, "c", dt.datetime(2024, 5, 1))], "category_id bigint, category_name string, updated_at timestamp_ntz")
    _write(old, f"{root}/categories/load=20240201T020000Z")
    _write(new, f"{root}/categories/load=20240301T020000Z/nested")
    empty_dir = f"{root}/categories/load=20240401T020000Z"
    os.makedirs(empty_dir, exist_ok=True)
    open(os.path.join(empty_dir, "part-00000.snappy.parquet"), "wb").close()
    open(os.path.join(empty_dir, "_SUCCESS"), "wb").close()
    df = scan_landing(spark, root, "categories")
    rows = sorted(df.collect(), key=lambda r: r.category_id)
    assert [r.category_id for r in rows] == [1, 2, 3]
    assert rows[0].updated_at is None and rows[2].updated_at == dt.datetime(2024, 5, 1)
    assert rows[0].landed_file.startswith("categories/load=20240201T020000Z/")
    assert [r.landed_row for r in rows] == [0, 1, 0]
    assert all(r.landed_at is not None for r in rows)
    assert scan_landing(spark, root, "customers") is None


def test_read_by_name_fills_missing_columns(spark, scratch_dir):
    a = spark.createDataFrame([(1, "x")], "customer_id bigint, phone string")
    b = spark.createDataFrame([(2,)], "customer_id bigint")
    _write(a, f"{scratch_dir}/a")
    _write(b, f"{scratch_dir}/b")
    rows = sorted(read_by_name(spark, scratch_dir, a.schema).collect())
    assert [tuple(r) for r in rows] == [(1, "x"), (2, None)]


def test_bronze_rerun_grows_quarantine_only(spark, data_dir, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    landed = landed_tables(spark, os.path.join(data_dir, "sf0.001"))
    first = layers.run_bronze(spark, landed, store, dt.datetime(2025, 1, 1)).collect()
    q1 = store.read_quarantine("bronze", retail.TABLES).count()
    second = layers.run_bronze(spark, landed, store, dt.datetime(2025, 1, 2)).collect()
    assert first == second
    assert store.read_quarantine("bronze", retail.TABLES).count() == 2 * q1
    as_of = dt.datetime(2025, 7, 1)
    s1 = layers.run_silver(spark, store, as_of).collect()
    sq = store.read_quarantine("silver", retail.TABLES).count()
    s2 = layers.run_silver(spark, store, as_of).collect()
    assert s1 == s2 and store.read_quarantine("silver", retail.TABLES).count() == sq
    gold = {r.mart_name: r.row_count for r in layers.run_gold(spark, store).collect()}
    assert gold["customer_revenue"] == store.row_count("silver", "customers")
    assert gold["product_sales"] == store.row_count("silver", "products")


def test_rejecting_every_row_leaves_an_empty_table(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    schema = retail.landed_schema("categories")
    ok = spark.createDataFrame([(1, "a", None, "c/f", 0, dt.datetime(2024, 1, 1))], schema)
    layers.run_bronze(spark, {"categories": ok}, store)
    assert store.row_count("bronze", "categories") == 1
    bad = spark.createDataFrame([(None, "a", None, "c/g", 0, dt.datetime(2024, 1, 2))], schema)
    layers.run_bronze(spark, {"categories": bad}, store)
    assert store.row_count("bronze", "categories") == 0


def test_a_failed_write_leaves_the_last_version(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    for n in (1, 2):
        store.write_table("gold", "daily_revenue", spark.createDataFrame([(n,)], "total_orders bigint"))
    half = spark.range(0, 100, 1, 4).selectExpr("CASE WHEN id < 75 THEN id ELSE id / (id - 90) END AS total_orders")  # fails in its last part
    with pytest.raises(Exception):
        store.write_table("gold", "daily_revenue", half)
    assert store.table("gold", "daily_revenue").first()[0] == 2
    assert store.table("gold", "daily_revenue", back=1).first()[0] == 1
    assert store.read_table("gold", "daily_revenue", back=2) is None
    store.write_table("gold", "daily_revenue", spark.createDataFrame([(4,)], "total_orders bigint"))
    assert [store.table("gold", "daily_revenue", back=n).first()[0] for n in range(3)] == [4, 2, 1]


def test_absent_tables_are_reported_without_a_count(spark, data_dir, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    layers.run_bronze(spark, landed_tables(spark, os.path.join(data_dir, "sf0.001"), ["customers"]), store)
    counts = {(r.layer, r.table_name): r.row_count for r in layers.layer_row_counts(spark, store).collect()}
    assert len(counts) == 17 and counts["bronze", "customers"] > 0 and counts["bronze", "quarantine"] > 0
    assert {n for key, n in counts.items() if key not in (("bronze", "customers"), ("bronze", "quarantine"))} == {None}


def test_gold_needs_every_silver_input(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    with pytest.raises(FileNotFoundError):
        layers.run_gold(spark, store)


def _source(spark):
    rows = [
        (1, "a", dt.datetime(2024, 1, 1)),
        (2, "b", dt.datetime(2024, 1, 5)),
        (3, "c", None),
    ]
    return spark.createDataFrame(rows, retail.SOURCE_SCHEMAS["categories"])


def test_full_then_incremental_load(spark, scratch_dir):
    marks = ingest.MarkStore(spark, f"{scratch_dir}/marks")
    src = _source(spark)
    r1 = ingest.run_load(spark, {"categories": src}, f"{scratch_dir}/landing", marks, "20240201T020000Z").first()
    assert (r1.previous_mark, r1.rows_loaded, r1.new_mark) == (None, 3, dt.datetime(2024, 1, 5))
    more = src.unionByName(spark.createDataFrame([(4, "d", dt.datetime(2024, 2, 1)), (5, "e", dt.datetime(2024, 1, 5))], src.schema))
    r2 = ingest.run_load(spark, {"categories": more}, f"{scratch_dir}/landing", marks, "20240202T020000Z").first()
    assert (r2.previous_mark, r2.rows_loaded, r2.new_mark) == (dt.datetime(2024, 1, 5), 1, dt.datetime(2024, 2, 1))
    r3 = ingest.run_load(spark, {"categories": more}, f"{scratch_dir}/landing", marks, "20240203T020000Z").first()
    assert (r3.rows_loaded, r3.new_mark) == (0, dt.datetime(2024, 2, 1))
    back = spark.read.parquet(f"{scratch_dir}/landing/categories/load=20240201T020000Z")
    assert sorted(back.collect()) == sorted(src.collect())


def test_failed_write_keeps_the_mark(spark, scratch_dir):
    marks = ingest.MarkStore(spark, f"{scratch_dir}/marks")
    good = _source(spark)
    ingest.run_load(spark, {"categories": good}, f"{scratch_dir}/landing", marks, "s1")
    # a source whose read fails half way: the division raises under ANSI mode
    broken = good.withColumn("category_id", (F.col("category_id") / F.lit(0)).cast("bigint"))
    with pytest.raises(Exception):
        ingest.run_load(spark, {"categories": broken.withColumn("updated_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))}, f"{scratch_dir}/landing", marks, "s2")
    assert marks.entries()["categories"]["mark_at"] == dt.datetime(2024, 1, 5)


def test_current_table_merge_laws(spark, data_dir, scratch_dir):
    orders = landed_tables(spark, os.path.join(data_dir, "sf0.001"), ["orders"])["orders"]
    batches = sorted(r[0] for r in orders.select(F.regexp_extract("landed_file", "^(.*)/[^/]*$", 1)).distinct().collect())
    chunks = [batches[: len(batches) // 3], batches[len(batches) // 3 : 2 * len(batches) // 3], batches[2 * len(batches) // 3 :]]
    table = CurrentTable(spark, scratch_dir, "orders", ["order_id"])
    b = F.regexp_extract("landed_file", "^(.*)/[^/]*$", 1)
    for chunk in chunks:
        table.merge(orders.where(b.isin(chunk)))
    one_pass = merge_latest(None, orders, ["order_id"])
    assert sorted(table.read().collect()) == sorted(one_pass.collect())
    table.merge(orders.where(b.isin(chunks[1])))
    assert sorted(table.read().collect()) == sorted(one_pass.collect())


def test_list_landing_files_reports_every_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    _write(spark.createDataFrame([(1,)], "category_id bigint"), f"{root}/categories/load=20240201T020000Z")
    marker = f"{root}/customers/load=20240202T020000Z"
    os.makedirs(marker, exist_ok=True)
    open(os.path.join(marker, "_SUCCESS"), "wb").close()
    rows = list_landing_files(spark, root).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert {r.size_bytes > 0 for r in by_table["categories"] if r.file_path.endswith(".parquet")} == {True}
    assert [r.size_bytes for r in by_table["customers"]] == [0]
    assert all(r.file_path.split("/")[0] == r.table_name for r in rows)
    from kiln.operators.profiling import manifest

    summary = {r.table_name: r for r in manifest(list_landing_files(spark, root)).collect()}
    # the data file plus the _SUCCESS marker Spark wrote beside it
    assert (summary["categories"].data_files, summary["categories"].empty_files) == (1, 1)
    assert (summary["customers"].data_files, summary["customers"].empty_files) == (0, 1)


def test_layer_tables_resolve_in_sql(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    store.write_table("gold", "daily_revenue", spark.createDataFrame([(1,)], "total_orders bigint"))
    store.register("gold", ["daily_revenue", "orders_by_status"])
    assert spark.sql("SELECT sum(total_orders) AS n FROM gold.daily_revenue").first().n == 1


def test_raw_landing_folder_through_all_layers(spark, data_dir, scratch_dir):
    from kiln.plans import views
    from kiln.sources.landing import scan_landing_area

    landed = landed_tables(spark, os.path.join(data_dir, "sf0.001"))
    root = os.path.join(scratch_dir, "landing")
    for t, df in landed.items():
        source = df.select(*[f.name for f in retail.SOURCE_SCHEMAS[t].fields])
        _write(source, f"{root}/{t}/load=20240201T020000Z")
    scanned = scan_landing_area(spark, root)
    assert set(scanned) == set(retail.TABLES)
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"))
    as_of = dt.datetime(2025, 7, 1)
    counts = {(r.layer, r.table_name): r.row_count for r in layers.run_all(spark, scanned, store, as_of).collect()}
    for t in retail.TABLES:
        key = retail.ID_COLUMNS[t]
        ids = landed[t].where(F.col(key).isNotNull()).select(key).distinct().count()
        assert counts[("bronze", t)] == ids
        assert counts[("silver", t)] == views.silver_view(scanned, t, as_of).count()
    assert counts[("gold", "customer_revenue")] == counts[("silver", "customers")]


def test_batches_with_drifting_types_read_with_declared_types(spark, scratch_dir):
    from pyspark.sql import types as T

    from kiln.sources.landing import read_batches_by_name

    a, b = os.path.join(scratch_dir, "load=1"), os.path.join(scratch_dir, "load=2")
    _write(spark.createDataFrame([(1, 3)], "product_id bigint, stock_qty bigint"), a)
    _write(spark.createDataFrame([(2, 4.0, "x")], "product_id bigint, stock_qty double, product_name string"), b)
    schema = T.StructType(
        [T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()), T.StructField("stock_qty", T.IntegerType())]
    )
    rows = sorted(tuple(r) for r in read_batches_by_name(spark, [a, b], schema).collect())
    assert rows == [(1, None, 3), (2, "x", 4)]


def test_silver_clears_the_quarantine_of_a_skipped_table(spark, data_dir, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    landed = landed_tables(spark, os.path.join(data_dir, "sf0.001"), ["customers"])
    layers.run_bronze(spark, landed, store)
    layers.run_silver(spark, store, dt.datetime(2025, 7, 1), tables=["customers"])
    assert store.read_quarantine_of("silver", "customers").count() > 0
    # the next run finds no bronze customers (the test removes the folder it wrote)
    shutil.rmtree(store.path("bronze", "customers"))
    layers.run_silver(spark, store, dt.datetime(2025, 7, 1), tables=["customers"])
    assert store.read_quarantine_of("silver", "customers").count() == 0


def test_command_line_runs_all_layers(spark, data_dir, scratch_dir, capsys):
    from kiln.__main__ import main

    main(["run", "--landed", os.path.join(data_dir, "sf0.001"), "--lake", scratch_dir, "--as-of", "2025-07-01T00:00:00"])
    out = capsys.readouterr().out
    assert "customer_revenue" in out and "quarantine" in out
    latest = os.path.join(scratch_dir, "latest")
    main(["run", "--landed", os.path.join(data_dir, "sf0.001"), "--lake", latest, "--as-of", "2025-07-01T00:00:00", "--keep-last"])
    first = LayerStore(spark, scratch_dir).table("bronze", "orders")
    last = LayerStore(spark, latest).table("bronze", "orders")
    assert first.count() == last.count()
    assert first.agg({"landed_file": "max"}).first()[0] <= last.agg({"landed_file": "max"}).first()[0]


def test_landing_gaps_from_a_listing(spark):
    from kiln.operators.profiling import landing_gaps

    # a made-up listing: daily loads with one missed day, a marker-only run, a stray file
    rows = [
        ("orders/load=20240101T020000Z/a.parquet", "orders", 10, dt.datetime(2024, 1, 1, 2)),
        ("orders/load=20240102T020000Z/_SUCCESS", "orders", 0, dt.datetime(2024, 1, 2, 2)),
        ("orders/load=20240104T020000Z/a.parquet", "orders", 10, dt.datetime(2024, 1, 4, 2)),
        ("orders/readme.txt", "orders", 5, dt.datetime(2024, 1, 4, 2)),
        ("customers/load=20240101T020000Z/a.parquet", "customers", 10, dt.datetime(2024, 1, 1, 2)),
    ]
    listing = spark.createDataFrame(rows, "file_path string, table_name string, size_bytes bigint, modified_at timestamp_ntz")
    gaps = [tuple(r) for r in landing_gaps(listing).collect()]
    assert gaps == [("orders", dt.datetime(2024, 1, 2, 2), dt.datetime(2024, 1, 4, 2), 48.0)]


def test_a_mark_from_a_clock_ahead_does_not_outlast_the_next_load(spark, scratch_dir):
    marks = ingest.MarkStore(spark, f"{scratch_dir}/marks")
    ahead = dt.datetime(2999, 1, 1)
    marks.seed(spark.createDataFrame([("t", dt.datetime(2024, 1, 1), ahead)], "table_name string, mark_at timestamp_ntz, updated_on timestamp_ntz"))
    marks.store("t", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), 5, "s")
    assert marks.entries()["t"]["mark_at"] == dt.datetime(2024, 2, 1)
    assert len({ingest.stamp_now() for _ in range(3)}) > 1


def test_undeclared_landed_columns_are_kept(spark, scratch_dir):
    spark.range(3).selectExpr("id AS customer_id", "'x' AS loyalty_tier").write.parquet(f"{scratch_dir}/landed")
    df = read_landed(spark, f"{scratch_dir}/landed", "customers")
    assert df.columns[-1] == "loyalty_tier" and df.first()["loyalty_tier"] == "x"


def test_undeclared_columns_reach_bronze_and_its_sql_quarantine(spark, scratch_dir):
    from kiln.sources.landing import scan_landing_area

    root = os.path.join(scratch_dir, "landing")
    for load, rows, schema in (
        ("01", [(1, "Books")], "category_id long, category_name string"),
        ("02", [(2, "Toys", "red"), (None, "Games", "blue")], "category_id long, category_name string, shelf string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/categories/load={load}")
    open(f"{root}/categories/load=02/empty.parquet", "w").close()
    landed = scan_landing_area(spark, root)
    store = LayerStore(spark, os.path.join(scratch_dir, "lake"))
    layers.run_bronze(spark, landed, store)
    assert {(r.category_id, r.shelf) for r in store.table("bronze", "categories").collect()} == {(1, None), (2, "red")}
    for _ in range(2):  # a second call shows the quarantine as it is then
        store.register_quarantine("bronze", ["categories"])
        assert [r.shelf for r in spark.sql("SELECT shelf FROM bronze.quarantine").collect()] == ["blue"]


def test_landing_position_that_rows_carry_stays(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    rows = [(1, "Books", dt.datetime(2024, 5, 1))]
    spark.createDataFrame(rows, "category_id long, category_name string, landed_at timestamp_ntz").write.parquet(f"{root}/categories/load=01")
    row = scan_landing(spark, root, "categories").first()
    assert row.landed_at == dt.datetime(2024, 5, 1) and row.landed_file.startswith("categories/load=01/")
