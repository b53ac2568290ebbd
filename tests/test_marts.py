"""Marts over small tables, against rows worked out by hand; decimals are compared exactly."""

import datetime as dt
from decimal import Decimal as D

from kiln.operators import marts

DAY = dt.datetime(2024, 3, 1, 10)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_customer_revenue(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", "A", "a@example.com", "NL", "Delft"), (2, "Bo", "B", "b@example.com", None, None), (3, "Cy", "C", "c@example.com", "FR", "Lyon")],
        "customer_id long, first_name string, last_name string, email string, country string, city string",
    )
    orders = spark.createDataFrame(
        [
            (10, 1, DAY, D("10.10")),
            (11, 1, DAY + dt.timedelta(days=1), D("20.30")),
            (12, 1, None, None),  # counts as an order, not for the mean
            (13, 9, DAY, D("99.00")),  # a customer that is not in the table
            (14, 3, DAY, None),
        ],
        "order_id long, customer_id long, order_date timestamp_ntz, total_amount decimal(18,2)",
    )
    found = {r.customer_id: r for r in marts.customer_revenue(customers, orders).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].total_orders, found[1].total_revenue, found[1].last_order_date) == (3, D("30.40"), DAY + dt.timedelta(days=1))
    assert float(found[1].avg_order_value) == 15.2
    assert tuple(found[2])[6:] == (0, None, None, None)
    assert tuple(found[3])[6:] == (1, None, None, DAY)


def test_product_and_category_marts(spark):
    categories = spark.createDataFrame([(1, "Books"), (2, "Toys"), (3, "Empty")], "category_id long, category_name string")
    products = spark.createDataFrame(
        [(1, 1, "Atlas", D("5.00"), 7), (2, 1, "Novel", D("2.50"), None), (3, 2, "Robot", D("9.99"), 0), (4, None, "Loose", D("1.00"), 1)],
        "product_id long, category_id long, product_name string, price decimal(18,2), stock_qty int",
    )
    items = spark.createDataFrame(
        [(1, 1, 2, D("10.00")), (2, 1, 1, D("5.00")), (3, 2, 6, D("15.00")), (4, 4, 1, D("1.00")), (5, 99, 1, D("8.00"))],
        "order_item_id long, product_id long, quantity int, line_total decimal(18,2)",
    )
    sales = marts.product_sales(products, items)
    assert rows(sales) == {
        (1, "Atlas", D("5.00"), 7, 2, 3, D("15.00")),
        (2, "Novel", D("2.50"), None, 1, 6, D("15.00")),
        (3, "Robot", D("9.99"), 0, 0, None, None),
        (4, "Loose", D("1.00"), 1, 1, 1, D("1.00")),
    }
    assert rows(marts.category_performance(categories, products, items)) == {
        (1, "Books", 3, 9, D("30.00")),
        (2, "Toys", 0, None, None),
        (3, "Empty", 0, None, None),
    }
    top = marts.top_products_by_revenue(sales).orderBy("rank").collect()
    assert [(r.rank, r.product_id, r.total_revenue) for r in top] == [(1, 1, D("15.00")), (2, 2, D("15.00")), (3, 4, D("1.00"))]
