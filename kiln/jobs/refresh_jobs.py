"""Jobs that follow the layers over time: refreshes from new files, and versions of a mart."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import retail
from kiln.functions.values import ntz_literal
from kiln.jobs.common import DEFAULT_AS_OF, arrivals, fresh_store, landed_tables
from kiln.jobs.layer_jobs import END_TO_END_RUN_SQL
from kiln.jobs.sqltext import silver_ctes
from kiln.operators import marts
from kiln.plans import layers
from kiln.plans.concurrent import in_parallel
from kiln.plans.refresh import RefreshedLayers
from kiln.session import new_run_dir

AMOUNTS = {"orders": "total_amount", "order_items": "line_total"}
REFRESHES = 3


def table_totals(spark: SparkSession, read: Callable[[str, str], DataFrame | None]) -> DataFrame:
    """Rows and amount of every layer table, quarantine and mart; ``read`` takes a layer and a name."""
    items = [(layer, t) for layer in (layers.BRONZE, layers.SILVER) for t in (*retail.TABLES, "quarantine")]
    items += [(layers.GOLD, name) for name in marts.MART_ORDER]

    def measured(item):
        layer, name = item
        df = read(layer, name)
        if df is None:
            return (*item, 0, None)
        amount = "total_revenue" if layer == layers.GOLD else AMOUNTS.get(name)
        total = F.sum(amount) if amount else F.lit(None)
        return (*item, *df.agg(F.count(F.lit(1)), total.cast("decimal(38,2)")).first())

    return spark.createDataFrame(in_parallel(measured, items), "layer string, table_name string, row_count bigint, amount decimal(38,2)")


def incremental_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Layers refreshed as files landed, each file read once; rows and amount of every table at the end."""
    kept = RefreshedLayers(spark, new_run_dir(spark, "refreshed-layers"))
    landed = landed_tables(spark, folder)
    for arrived in arrivals(landed.values(), REFRESHES):
        kept.refresh({t: df.where(arrived) for t, df in landed.items()}, as_of)
    return table_totals(spark, lambda layer, name: kept.quarantine(layer) if name == "quarantine" else kept.table(layer, name))


INCREMENTAL_REFRESH_SQL = f"""
WITH counts AS ({END_TO_END_RUN_SQL}),
amounts AS ({silver_ctes(DEFAULT_AS_OF)}
  SELECT 'bronze' AS layer, 'orders' AS table_name, sum(total_amount) AS amount FROM bronze_orders
  UNION ALL SELECT 'bronze', 'order_items', sum(line_total) FROM bronze_order_items
  UNION ALL SELECT 'silver', 'orders', sum(total_amount) FROM silver_orders
  UNION ALL SELECT 'silver', 'order_items', sum(line_total) FROM silver_order_items
  UNION ALL SELECT 'gold', 'daily_revenue', sum(total_amount) FROM silver_orders
  UNION ALL SELECT 'gold', 'orders_by_status', sum(total_amount) FROM silver_orders
  UNION ALL SELECT 'gold', 'customer_revenue', sum(total_amount) FROM silver_orders SEMI JOIN silver_customers USING (customer_id)
  UNION ALL SELECT 'gold', 'product_sales', sum(line_total) FROM silver_order_items SEMI JOIN silver_products USING (product_id)
  UNION ALL SELECT 'gold', 'category_performance', sum(line_total) FROM silver_order_items
    WHERE product_id IN (SELECT product_id FROM silver_products SEMI JOIN silver_categories USING (category_id)))
SELECT layer, table_name, row_count, amount FROM counts LEFT JOIN amounts USING (layer, table_name)
"""


FIRST_RUN_AT = _dt.datetime(2025, 6, 1)


def daily_revenue_changes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, first_run_at=FIRST_RUN_AT) -> DataFrame:
    """``gold.daily_revenue`` before and after the data that landed since ``first_run_at``, day by day."""
    store, landed = fresh_store(spark, "revenue-changes"), landed_tables(spark, folder)
    for rows in ({t: df.where(F.col("landed_at") < ntz_literal(first_run_at)) for t, df in landed.items()}, landed):
        layers.run_bronze(spark, rows, store)
        layers.run_silver(spark, store, as_of)
        layers.run_gold(spark, store)
    return marts.revenue_changes(store.table(layers.GOLD, "daily_revenue", back=1), store.table(layers.GOLD, "daily_revenue"))


def _daily_version(landed_before: str | None) -> str:
    """Daily revenue of a run over the rows landed before a time, as a subquery."""
    sql = silver_ctes(DEFAULT_AS_OF, ["orders"])
    if landed_before:
        for table in ("customers", "orders"):
            sql = sql.replace(f"FROM landing_{table} WHERE", f"FROM landing_{table} WHERE landed_at < TIMESTAMP '{landed_before}' AND")
    return f"({sql} SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders, sum(total_amount) AS revenue FROM silver_orders GROUP BY 1)"


DAILY_REVENUE_CHANGES_SQL = f"""
SELECT coalesce(a.order_day, b.order_day) AS order_day, a.orders AS orders_before, b.orders AS orders_after,
       a.revenue AS revenue_before, b.revenue AS revenue_after,
       CASE WHEN a.orders IS NULL THEN 'added' WHEN b.orders IS NULL THEN 'removed'
            WHEN a.orders = b.orders AND a.revenue IS NOT DISTINCT FROM b.revenue THEN 'same' ELSE 'changed' END AS change
FROM {_daily_version(str(FIRST_RUN_AT))} a
FULL JOIN {_daily_version(None)} b ON a.order_day IS NOT DISTINCT FROM b.order_day
"""
