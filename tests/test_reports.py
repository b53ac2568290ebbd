"""Reports against rows worked out by hand; all rows are made up for the tests."""

import datetime as dt
import itertools
import os
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from kiln.jobs import report_jobs
from kiln.operators import marts, profiling, sales

JAN, FEB, MAR = (dt.datetime(2025, m, 5, 23, 59) for m in (1, 2, 3))
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(18,2), channel string"


def rows(df):
    return {tuple(r) for r in df.collect()}


def some_orders(spark):
    return spark.createDataFrame(
        [(1, 7, JAN, "new", D("1.00"), "web"), (2, 7, JAN + dt.timedelta(minutes=1), "new", D("2.00"), None), (3, 8, JAN, " New", None, "web"), (4, None, None, None, D("-4.00"), "web")], ORDERS
    )


def test_order_marts(spark):
    orders, day = some_orders(spark), dt.date(2025, 1, 5)
    assert rows(marts.daily_revenue(orders)) == {(day, 2, D("1.00"), 1.0), (dt.date(2025, 1, 6), 1, D("2.00"), 2.0), (None, 1, D("-4.00"), -4.0)}
    assert rows(marts.orders_by_status(orders)) == {("new", 2, D("3.00"), 1.5), (" New", 1, None, None), (None, 1, D("-4.00"), -4.0)}
    assert rows(marts.daily_status_revenue(orders)) == {
        (day, "new", 1, D("1.00")), (dt.date(2025, 1, 6), "new", 1, D("2.00")), (day, " New", 1, None), (None, None, 1, D("-4.00"))
    }
    month = dt.date(2025, 1, 1)
    assert {tuple(r)[:2] for r in marts.monthly_revenue(orders).select("month", "total_orders").collect()} == {(month, 3), (None, 1)}
    customers = spark.createDataFrame([(7, "NL"), (8, "NL"), (9, None)], "customer_id long, country string")
    assert rows(marts.revenue_by_country(customers, orders)) == {("NL", 2, 2, 3, D("3.00")), (None, 1, 0, 0, None)}


def test_totals_of_parts_add_up(spark):
    orders = some_orders(spark)
    for table, total in marts.TOTALS.values():
        if table == "orders":
            parts = [total(orders.where(c)) for c in ("order_id < 2", "order_id >= 2")]
            assert rows(marts.add_totals(*parts)) == rows(total(orders))


def test_sales_facts_and_cube(spark):
    history = spark.createDataFrame(
        [(7, 1, None, "NL", "Delft"), (7, 2, FEB, "FR", "Lyon"), (8, 1, FEB, "DE", None), (8, 2, MAR, "DE", "Bonn")],
        "customer_id long, version int, valid_from timestamp_ntz, country string, city string",
    )
    orders = spark.createDataFrame([(1, 7, JAN, "a"), (2, 7, FEB, "a"), (3, 8, JAN, "a"), (4, 8, None, "a"), (5, 6, MAR, "a")], "order_id long, customer_id long, order_date timestamp_ntz, status string")
    items = spark.createDataFrame([(i, i, i % 3, 2, D(i)) for i in range(1, 7)] + [(7, 1, 1, 1, None)], "order_item_id long, order_id long, product_id long, quantity long, line_total decimal(18,2)")
    products = spark.createDataFrame([(1, "Atlas", 1), (2, "Loose", None)], "product_id long, product_name string, category_id long")
    categories = spark.createDataFrame([(1, "Books")], "category_id long, category_name string")
    facts = sales.sales_facts(items, orders, products, categories, history)
    found = {r.order_item_id: (r.country, r.city, r.product_name, r.category_name) for r in facts.collect()}
    assert found == {
        1: ("NL", "Delft", "Atlas", "Books"), 2: ("FR", "Lyon", "Loose", None), 3: ("DE", None, None, None), 4: ("DE", None, "Atlas", "Books"),
        5: (None, None, "Loose", None), 6: (None, None, None, None), 7: ("NL", "Delft", "Atlas", "Books"),
    }
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in sales.sales_cube(facts).collect()}
    assert cube[False, False, False, None, None, None] == (7, 6, 3, D("21.00"))
    assert cube[True, False, False, dt.date(2025, 1, 1), None, None] == (3, 2, 2, D("4.00"))
    assert cube[True, False, False, None, None, None] == (2, 2, 1, D("10.00"))  # orders without a date are a group
    assert cube[False, True, True, None, "NL", "Books"] == (2, 1, 1, D("1.00"))


def test_cube_counts_orders_and_buyers_once_without_shuffling_copies(spark):
    rng = random.Random(4)
    pick = lambda *values: rng.choice([None, *values])
    lines = [(pick(*range(9)), pick(*range(4)), pick(JAN, FEB, MAR), pick("NL", "FR"), pick("Books", "Toys"), pick(D(1), D(2))) for _ in range(80)]
    facts = spark.createDataFrame(lines, "order_id long, customer_id long, order_date timestamp_ntz, country string, category_name string, line_total decimal(18,2)")
    want = {}
    for order, buyer, at, *place, total in lines:
        cell = (at and at.date().replace(day=1), *place)
        for kept in itertools.product([False, True], repeat=3):
            want.setdefault((*kept, *[x if k else None for k, x in zip(kept, cell)]), []).append((order, buyer, total))
    count = lambda values: len(set(values) - {None})
    total = lambda values: sum(x for x in values if x is not None) if count(values) else None
    want = {k: (len(v), count(x[0] for x in v), count(x[1] for x in v), total([x[2] for x in v])) for k, v in want.items()}
    cube = sales.sales_cube(facts)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()} == want
    assert "Expand" not in cube._jdf.queryExecution().toString()


def test_trend_counts_a_reject_once_for_all_runs(spark):
    day = dt.datetime(2025, 1, 1, 23)
    rejects = spark.createDataFrame([("t", "a", 0, "no id", day), ("t", "a", 0, "no id", day), ("t", "a", 1, "no id", day)], "source_table string, landed_file string, landed_row long, quarantine_reason string, landed_at timestamp_ntz")
    landed = spark.createDataFrame([("t", day)] * 4 + [("t", day + dt.timedelta(hours=2))], "source_table string, landed_at timestamp_ntz")
    reasons = spark.createDataFrame([("t", "no id"), ("t", "twice")], "source_table string, quarantine_reason string")
    assert rows(profiling.reject_trend(rejects, landed, reasons)) == {
        (dt.date(2025, 1, 1), "t", "no id", 4, 2, 0.5), (dt.date(2025, 1, 1), "t", "twice", 4, 0, 0.0),
        (dt.date(2025, 1, 2), "t", "no id", 1, 0, 0.0), (dt.date(2025, 1, 2), "t", "twice", 1, 0, 0.0),
    }


def test_profile_of_every_table_in_sql(spark, data_dir):
    found = {}
    for r in report_jobs.layer_profile(spark, os.path.join(data_dir, "odd")).collect():
        found.setdefault(f"{r.layer}.{r.table_name}", {})[r.column_name] = (r.row_count, r.null_rows, r.distinct_values)
    assert len(found) == 17
    for name in ("bronze.customers", "bronze.quarantine", "silver.quarantine", "silver.order_items", "gold.customer_revenue"):
        df = spark.table(name)
        assert set(found[name]) == set(df.columns)
        exact = df.agg(F.count(F.lit(1)), *[F.count(c) for c in df.columns], *[F.size(F.collect_set(c)) for c in df.columns]).first()
        for i, c in enumerate(df.columns, 1):
            n, nulls, distinct = found[name][c]
            assert (n, nulls) == (exact[0], exact[0] - exact[i])
            assert abs(distinct - exact[i + len(df.columns)]) <= 0.05 * exact[i + len(df.columns)], (name, c)


def test_fulfilment_and_stock(spark):
    hour = dt.timedelta(hours=1)
    versions = spark.createDataFrame(
        [(1, " Shipped", JAN + 3 * hour), (1, "new", JAN), (1, "shipped", JAN + 9 * hour), (2, "new", JAN), (2, "cancelled", FEB), (3, None, None), (None, "shipped", JAN)],
        "order_id long, status string, updated_at timestamp_ntz",
    )
    assert rows(sales.fulfilment_times(versions)) == {(dt.date(2025, 1, 1), 2, 1, 0, 0, 1, 3.0, None)}
    products = spark.createDataFrame([(1,), (2,), (3,), (4,)], "product_id long")
    stock = spark.createDataFrame(
        [(1, 9, None, "a", 0), (1, 6, JAN, "a", 1), (2, -5, JAN, "a", 2), (3, 5, JAN, "a", 3), (4, None, JAN, "a", 4)], "product_id long, stock_qty int, updated_at timestamp_ntz, landed_file string, landed_row long"
    )
    items = spark.createDataFrame([(1, 1, 4), (9, 1, 100), (1, 2, 1), (1, 4, 1)], "order_id long, product_id long, quantity long")
    found = rows(sales.stock_cover(products, stock, items, spark.createDataFrame([(1,)], "order_id long"), 28))
    assert found == {(1, 6, 4, 42.0), (2, -5, 1, 0.0), (3, 5, 0, None), (4, None, 1, None)}
