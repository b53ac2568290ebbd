"""Gold marts and further revenue reports over the silver tables.

The five gold marts are written to ``gold.<mart>`` (replaced whole) and
returned as stored. Silver inputs are built as lazy views, so each mart reads
only the landed columns it needs and nothing upstream is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import retail
from kiln.jobs.common import DEFAULT_AS_OF, fresh_store, landed_tables
from kiln.jobs.sqltext import mean, silver_ctes
from kiln.operators import approx, marts
from kiln.plans import views
from kiln.plans.concurrent import union_concurrently
from kiln.plans.layers import GOLD


# Silver columns the marts and reports read, per table.
MART_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "country", "city"],
    "categories": ["category_id", "category_name"],
    "products": ["product_id", "product_name", "category_id", "price", "stock_qty"],
    "orders": ["order_id", "customer_id", "order_date", "status", "total_amount"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "line_total"],
}


def silver_inputs(spark, folder, tables, as_of=DEFAULT_AS_OF, columns=None, joined=()):
    """Silver views; tables in ``joined`` are inner-joined to their silver parents by the caller."""
    columns = {**MART_COLUMNS, **(columns or {})}
    needed = set(tables)
    for t in tables:
        ref = retail.SILVER_RULES[t].ref_table
        if ref:
            needed.add(ref)
    landed = landed_tables(spark, folder, [t for t in retail.TABLES if t in needed])
    return {t: views.silver_view(landed, t, as_of, columns=columns[t], check_parents=t not in joined) for t in tables}


def _write_mart(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = fresh_store(spark, f"gold-{name}")
    store.write_table(GOLD, name, df)
    return store.table(GOLD, name)


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per silver customer, customers without orders included."""
    s = silver_inputs(spark, folder, ["customers", "orders"], joined=["orders"])
    return _write_mart(spark, "customer_revenue", marts.customer_revenue(s["customers"], s["orders"]))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per silver product, unsold products included."""
    s = silver_inputs(spark, folder, ["products", "order_items"])
    return _write_mart(spark, "product_sales", marts.product_sales(s["products"], s["order_items"]))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per calendar day of order date."""
    s = silver_inputs(spark, folder, ["orders"])
    return _write_mart(spark, "daily_revenue", marts.daily_revenue(s["orders"]))


DAILY_REVENUE_SQL = silver_ctes(DEFAULT_AS_OF, ["orders"]) + f"""
SELECT CAST(order_date AS DATE) AS order_day, count(order_id) AS total_orders,
       sum(total_amount) AS total_revenue, {mean('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM silver_orders GROUP BY 1
"""


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per status exactly as stored."""
    s = silver_inputs(spark, folder, ["orders"])
    return _write_mart(spark, "orders_by_status", marts.orders_by_status(s["orders"]))


ORDERS_BY_STATUS_SQL = silver_ctes(DEFAULT_AS_OF, ["orders"]) + f"""
SELECT status, count(order_id) AS total_orders, sum(total_amount) AS total_revenue,
       {mean('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM silver_orders GROUP BY status
"""


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, units and revenue per silver category, empty categories included."""
    s = silver_inputs(spark, folder, ["categories", "products", "order_items"])
    df = marts.category_performance(s["categories"], s["products"], s["order_items"])
    return _write_mart(spark, "category_performance", df)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, ordering customers, orders and revenue per customer country as stored."""
    s = silver_inputs(spark, folder, ["customers", "orders"], joined=["orders"])
    return marts.revenue_by_country(s["customers"], s["orders"])


REVENUE_BY_COUNTRY_SQL = silver_ctes(DEFAULT_AS_OF, ["customers", "orders"]) + """
SELECT c.country, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT o.customer_id) AS ordering_customers, count(o.order_id) AS total_orders,
       sum(o.total_amount) AS total_revenue
FROM silver_customers c LEFT JOIN silver_orders o ON c.customer_id = o.customer_id
GROUP BY c.country
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and distinct buyers per calendar month."""
    s = silver_inputs(spark, folder, ["orders"])
    return marts.monthly_revenue(s["orders"])


MONTHLY_REVENUE_SQL = silver_ctes(DEFAULT_AS_OF, ["orders"]) + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(order_id) AS total_orders,
       sum(total_amount) AS total_revenue, {mean('sum(total_amount)', 'count(total_amount)')} AS avg_order_value,
       count(DISTINCT customer_id) AS distinct_customers
FROM silver_orders GROUP BY 1
"""


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per calendar month and sales channel of silver orders."""
    s = silver_inputs(spark, folder, ["orders"], columns={"orders": MART_COLUMNS["orders"] + ["channel"]})
    return marts.channel_revenue(s["orders"])


CHANNEL_REVENUE_SQL = silver_ctes(DEFAULT_AS_OF, ["orders"]) + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel, count(order_id) AS total_orders,
       sum(total_amount) AS total_revenue, {mean('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM silver_orders GROUP BY 1, 2
"""


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers' orders by month of first order and month ordered."""
    s = silver_inputs(spark, folder, ["customers", "orders"], joined=["orders"])
    return marts.customer_cohorts(s["orders"], s["customers"])


CUSTOMER_COHORTS_SQL = silver_ctes(DEFAULT_AS_OF, ["customers", "orders"]) + """,
m AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_id, total_amount
      FROM silver_orders WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM silver_customers)),
c AS (SELECT customer_id, min(order_month) AS cohort_month FROM m GROUP BY 1)
SELECT c.cohort_month, m.order_month,
       CAST(date_diff('month', c.cohort_month, m.order_month) AS INTEGER) AS months_since_first,
       count(DISTINCT m.customer_id) AS active_customers, count(m.order_id) AS total_orders,
       sum(m.total_amount) AS total_revenue
FROM m JOIN c USING (customer_id) GROUP BY 1, 2
"""


def daily_status_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per calendar day and status."""
    s = silver_inputs(spark, folder, ["orders"])
    return marts.daily_status_revenue(s["orders"])


DAILY_STATUS_REVENUE_SQL = silver_ctes(DEFAULT_AS_OF, ["orders"]) + """
SELECT CAST(order_date AS DATE) AS order_day, status, count(order_id) AS total_orders,
       sum(total_amount) AS total_revenue
FROM silver_orders GROUP BY 1, 2
"""


def category_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, units and revenue per (order day, category)."""
    s = silver_inputs(spark, folder, ["order_items", "orders", "products", "categories"])
    return marts.category_daily_revenue(s["order_items"], s["orders"], s["products"], s["categories"])


CATEGORY_DAILY_REVENUE_SQL = silver_ctes(DEFAULT_AS_OF, ["order_items", "orders", "products", "categories"]) + """
SELECT CAST(o.order_date AS DATE) AS order_day, c.category_id, c.category_name,
       count(*) AS lines, sum(i.quantity)::BIGINT AS units, sum(i.line_total) AS revenue
FROM silver_order_items i
JOIN silver_orders o ON i.order_id = o.order_id
JOIN silver_products p ON i.product_id = p.product_id
JOIN silver_categories c ON p.category_id = c.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue; ties to the smaller product_id."""
    s = silver_inputs(spark, folder, ["products", "order_items"])
    return marts.top_products_by_revenue(marts.product_sales(s["products"], s["order_items"]))


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver order's total_amount against the exact sum of its silver lines."""
    s = silver_inputs(spark, folder, ["orders", "order_items"])
    return marts.reconcile_order_totals(s["orders"], s["order_items"])


RECONCILE_ORDER_TOTALS_SQL = silver_ctes(DEFAULT_AS_OF, ["orders", "order_items"]) + """
SELECT o.order_id, o.total_amount, count(i.order_item_id) AS line_count, sum(i.line_total) AS lines_total,
       o.total_amount - sum(i.line_total) AS difference,
       coalesce(o.total_amount - sum(i.line_total) = 0, false) AS matched
FROM silver_orders o LEFT JOIN silver_order_items i ON o.order_id = i.order_id
GROUP BY o.order_id, o.total_amount
"""

# Parent-child links among the silver tables: (child, fk, parent, parent key).
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per silver link: child rows, NULL keys and keys missing from the silver parent."""
    s = silver_inputs(spark, folder, list(retail.TABLES))
    return union_concurrently(spark, [marts.foreign_key_audit(s, [link]) for link in FOREIGN_KEYS])


FOREIGN_KEY_AUDIT_SQL = silver_ctes(DEFAULT_AS_OF) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{fk}' AS fk_column, '{p}' AS parent_table, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {fk} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM silver_{p} WHERE {pk} IS NOT NULL))"
    f" AS orphan_rows FROM silver_{c}"
    for c, fk, p, pk in FOREIGN_KEYS
)


# -- approximate reports ----------------------------------------------------

def daily_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per calendar day (a sketch per day, about 1% error)."""
    s = silver_inputs(spark, folder, ["orders"])
    return approx.daily_buyers(s["orders"])


def order_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per status."""
    s = silver_inputs(spark, folder, ["orders"])
    return approx.order_value_quantiles(s["orders"])


def product_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least one percent of all silver order lines."""
    s = silver_inputs(spark, folder, ["order_items"])
    return approx.product_heavy_hitters(s["order_items"], share=0.01)
