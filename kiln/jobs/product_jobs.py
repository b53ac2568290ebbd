"""Jobs about products: prices charged against the catalogue, and what is bought together."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.jobs.common import DEFAULT_AS_OF, landed_tables
from kiln.jobs.mart_jobs import silver_inputs
from kiln.jobs.sqltext import silver_ctes
from kiln.operators.asof import value_at
from kiln.operators.baskets import bought_together
from kiln.operators.forecast import demand


def order_line_price_check(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The price of each silver order line against the catalogue price when the order was placed."""
    columns = {"order_items": ["order_item_id", "order_id", "product_id", "price"], "orders": ["order_id", "order_date"]}
    silver = silver_inputs(spark, folder, ["order_items", "orders"], as_of, columns)
    lines = silver["order_items"].withColumnRenamed("price", "charged_price").join(silver["orders"], "order_id", "left")
    catalogue = landed_tables(spark, folder, ["products"])["products"].where("price > 0")
    priced = value_at(lines, "product_id", "order_date", catalogue, "updated_at", "price", ("landed_file", "landed_row"), "catalogue_price")
    return priced.select(
        "order_item_id", "product_id", "order_date", "charged_price", "catalogue_price", (F.col("charged_price") - F.col("catalogue_price")).cast("decimal(19,2)").alias("difference")
    )


ORDER_LINE_PRICE_CHECK_SQL = silver_ctes(DEFAULT_AS_OF, ["orders", "order_items"]) + """,
lines AS (SELECT i.order_item_id, i.product_id, o.order_date, i.price FROM silver_order_items i LEFT JOIN silver_orders o USING (order_id)),
prices AS (SELECT product_id, updated_at, price FROM landing_products WHERE price > 0 AND updated_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY landed_file DESC, landed_row DESC) = 1)
SELECT l.order_item_id, l.product_id, l.order_date, l.price AS charged_price, p.price AS catalogue_price, l.price - p.price AS difference
FROM lines l ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.order_date >= p.updated_at
"""


def also_bought(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each silver product, the five others found most often in the same silver orders."""
    columns = {"order_items": ["order_id", "product_id"], "products": ["product_id"]}
    silver = silver_inputs(spark, folder, ["order_items", "products"], as_of, columns)
    return bought_together(silver["order_items"].join(silver["products"], "product_id", "left_semi"))


ALSO_BOUGHT_SQL = silver_ctes(DEFAULT_AS_OF, ["order_items", "products"]) + """,
b AS (SELECT DISTINCT order_id, product_id FROM silver_order_items SEMI JOIN silver_products USING (product_id)),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
t AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS rank,
       other_product_id, orders_together, orders_together / orders AS share
FROM t JOIN n USING (product_id) QUALIFY rank <= 5
"""


FORECAST_FROM = _dt.date(2025, 6, 3)


def demand_forecast(spark: SparkSession, folder: str, start=FORECAST_FROM, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units of each silver product expected in the four weeks from ``start`` on, against those sold then and before."""
    columns = {"order_items": ["order_id", "product_id", "quantity"], "orders": ["order_id", "order_date"], "products": ["product_id"]}
    silver = silver_inputs(spark, folder, ["order_items", "orders", "products"], as_of, columns, joined=["order_items"])
    sales = silver["order_items"].join(silver["orders"], "order_id").withColumnRenamed("order_date", "sold_at")
    return demand(sales, silver["products"], start)
