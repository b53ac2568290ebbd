"""Reports for analysts: the sales table and its cube, revenue lost to each rule, profiles, stock and fulfilment."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import retail
from kiln.functions.values import ntz_literal
from kiln.jobs.common import DEFAULT_AS_OF, fresh_store, landed_tables
from kiln.jobs.customer_jobs import CUSTOMER_HISTORY_SQL, PROFILE
from kiln.jobs.mart_jobs import silver_inputs
from kiln.jobs.sqltext import bronze_reason, lit, silver_ctes, silver_reason
from kiln.operators import marts, profiling, sales
from kiln.operators.checks import REASON
from kiln.operators.upsert import HistoryTable
from kiln.plans import layers, views
from kiln.plans.concurrent import in_parallel, union_concurrently
from kiln.plans.recovery import recover
from kiln.session import utc_now


# -- sales --------------------------------------------------------------------

def sales_facts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every silver order line with its order, product, category and the customer's place at that time; written as ``gold.sales_facts``."""
    silver = silver_inputs(spark, folder, ["order_items", "orders", "products", "categories"], as_of)
    store = fresh_store(spark, "sales-facts")
    customers = landed_tables(spark, folder, ["customers"])["customers"]
    history = HistoryTable(spark, f"{store.root}/history", "customers", ["customer_id"], PROFILE)
    history.merge(customers)
    facts = sales.sales_facts(silver["order_items"], silver["orders"], silver["products"], silver["categories"], history.history())
    store.write_table(layers.GOLD, "sales_facts", facts)
    return store.table(layers.GOLD, "sales_facts")


SALES_FACTS_SQL = silver_ctes(DEFAULT_AS_OF, ["order_items", "orders", "products", "categories"]) + f""",
history AS ({CUSTOMER_HISTORY_SQL}),
seen AS (SELECT o.order_id, max(h.version) FILTER (WHERE h.valid_from IS NULL OR h.valid_from <= o.order_date) AS version
         FROM silver_orders o JOIN history h USING (customer_id) WHERE o.order_date IS NOT NULL GROUP BY 1)
SELECT i.order_item_id, i.order_id, o.order_date, o.status, o.customer_id, h.country, h.city, i.product_id, p.product_name, c.category_name, i.quantity, i.line_total
FROM silver_order_items i LEFT JOIN silver_orders o USING (order_id) LEFT JOIN seen s USING (order_id)
LEFT JOIN history h ON h.customer_id = o.customer_id AND h.version = coalesce(s.version, 1)
LEFT JOIN silver_products p ON p.product_id = i.product_id LEFT JOIN silver_categories c ON c.category_id = p.category_id
"""


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, country and category with every subtotal."""
    return sales.sales_cube(sales_facts(spark, folder))


SALES_CUBE_SQL = f"""
SELECT grouping(month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(category_name) = 0 AS by_category, month, country, category_name,
       count(*) AS order_lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers, sum(line_total) AS revenue
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM ({SALES_FACTS_SQL})) GROUP BY CUBE (month, country, category_name)
"""


# -- what the rules take away -------------------------------------------------

def revenue_bridge(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order revenue from landing to the customer mart: rows and amount that each rule takes away."""
    landed = landed_tables(spark, folder, ["customers", "orders"])
    silver = views.silver_view(landed, "orders", as_of, columns=["customer_id", "total_amount"])
    customers = views.silver_view(landed, "customers", as_of, columns=["customer_id"])

    def by_reason(annotated: DataFrame) -> DataFrame:
        return annotated.groupBy(REASON)

    totals = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")]
    parts = [by_reason(views.bronze_annotated(landed, "orders")), by_reason(views.silver_annotated(landed, "orders", as_of)), silver.join(customers, "customer_id", "left_anti").groupBy()]
    bronze, checked, (lost,) = in_parallel(lambda part: part.agg(*totals).collect(), parts)  # a row a rule
    taken = {r[REASON] or "kept": (r.n, r.amount) for r in bronze} | {r[REASON] or "passed": (r.n, r.amount) for r in checked}
    zero = (0, 0)

    def rule(start: str) -> tuple:
        return next((x for reason, x in taken.items() if reason.startswith(start)), zero)

    def without(total: tuple, *parts: tuple) -> tuple:
        return total[0] - sum(p[0] for p in parts), total[1] - sum(p[1] for p in parts)

    everything = tuple(map(sum, zip(zero, *((r.n, r.amount) for r in bronze))))
    passed, lost = taken.get("passed", zero), (lost.n, lost.amount)
    steps = {
        "landed": everything, "null_id": rule("NULL value in order_id"), "duplicate": rule("DUPLICATE"), "bronze": taken.get("kept", zero),
        "required_fields": rule("NULL value in required"), "future_date": rule("Future date"), "unknown_customer": rule("customer_id not found"), "silver": passed,
        "customer_not_silver": lost, "customer_revenue": without(passed, lost),
    }
    rows = [(i, step, n, str(amount)) for i, (step, (n, amount)) in enumerate(steps.items(), 1)]
    return spark.createDataFrame(rows, "step_no int, step string, order_rows bigint, amount string").withColumn("amount", F.col("amount").cast("decimal(28,2)"))


def _bridge_step(n: int, step: str, source: str, where: str = "true") -> str:
    return f"SELECT {n} AS step_no, {lit(step)} AS step, count(*) AS order_rows, coalesce(sum(total_amount), 0) AS amount FROM {source} WHERE {where}"


REVENUE_BRIDGE_SQL = silver_ctes(DEFAULT_AS_OF, ["customers", "orders"]) + f", r AS (SELECT *, {bronze_reason('orders')} AS reason FROM landing_orders)\n" + "\nUNION ALL\n".join([
    _bridge_step(1, "landed", "landing_orders"),
    _bridge_step(2, "null_id", "r", "reason LIKE 'NULL%'"),
    _bridge_step(3, "duplicate", "r", "reason LIKE 'DUPLICATE%'"),
    _bridge_step(4, "bronze", "bronze_orders"),
    _bridge_step(5, "required_fields", "silver_annot_orders", "quarantine_reason LIKE 'NULL%'"),
    _bridge_step(6, "future_date", "silver_annot_orders", "quarantine_reason LIKE 'Future%'"),
    _bridge_step(7, "unknown_customer", "silver_annot_orders", "quarantine_reason LIKE '%not found%'"),
    _bridge_step(8, "silver", "silver_orders"),
    _bridge_step(9, "customer_not_silver", "silver_orders", "customer_id NOT IN (SELECT customer_id FROM silver_customers)"),
    _bridge_step(10, "customer_revenue", "silver_orders", "customer_id IN (SELECT customer_id FROM silver_customers)"),
])


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's landed rows that bronze rejected, by rule, from a quarantine of two runs."""
    store, landed, first = fresh_store(spark, "quarantine-trend"), landed_tables(spark, folder), utc_now()
    for seconds in (0, 1):
        layers.run_bronze(spark, landed, store, first + _dt.timedelta(seconds=seconds))
    rows = reduce(DataFrame.union, [df.select(F.lit(t).alias("source_table"), "landed_at") for t, df in landed.items()])
    reasons = [(t, check.reason(df)) for t, df in landed.items() for check in retail.bronze_checks(t)]
    return profiling.reject_trend(store.read_quarantine(layers.BRONZE, landed), rows, spark.createDataFrame(reasons, "source_table string, quarantine_reason string"))


def _trend_sql(t: str) -> str:
    key = retail.ID_COLUMNS[t]
    return " UNION ALL ".join(
        f"SELECT CAST(landed_at AS DATE) AS landing_day, {lit(t)} AS source_table, {lit(reason)} AS quarantine_reason, count(*) AS landed_rows, "
        f"count(*) FILTER (WHERE r = {lit(reason)}) AS rejected_rows, rejected_rows / landed_rows AS reject_share "
        f"FROM (SELECT landed_at, {bronze_reason(t)} AS r FROM landing_{t}) GROUP BY 1"
        for reason in (f"NULL value in {key}", f"DUPLICATE on ['{key}']")
    )


QUARANTINE_TREND_SQL = "\nUNION ALL\n".join(_trend_sql(t) for t in retail.TABLES)


def quarantine_recovery(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records that silver rejected, and the later landed version that replaces each, if one passes the rules."""
    store, landed = fresh_store(spark, "quarantine-recovery"), landed_tables(spark, folder)
    layers.run_bronze(spark, landed, store)
    layers.run_silver(spark, store, as_of)
    parts = in_parallel(lambda t: recover(store, t, as_of), landed)
    return reduce(DataFrame.union, [p for p in parts if p is not None])


def _recovery_sql(t: str) -> str:
    key, r = retail.ID_COLUMNS[t], retail.SILVER_RULES[t]
    parent = f"LEFT JOIN (SELECT {r.ref_column} AS __pk FROM bronze_{r.ref_table}) p ON b.{r.fk_column} = p.__pk" if r.fk_column else ""
    later = f"(SELECT * FROM (SELECT *, {bronze_reason(t)} AS __r FROM landing_{t}) WHERE __r LIKE 'DUPLICATE%')"
    good = (
        f"(SELECT * FROM (SELECT b.*, {silver_reason(t, DEFAULT_AS_OF, 'p' if r.fk_column else None)} AS __s FROM {later} b {parent}) WHERE __s IS NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_file, landed_row) = 1)"
    )
    return (
        f"SELECT {lit(t)} AS source_table, q.{key} AS record_id, q.quarantine_reason, g.{key} IS NOT NULL AS recovered, g.landed_file AS new_file, g.landed_row AS new_row "
        f"FROM silver_annot_{t} q LEFT JOIN {good} g ON q.{key} = g.{key} WHERE q.quarantine_reason IS NOT NULL"
    )


QUARANTINE_RECOVERY_SQL = silver_ctes(DEFAULT_AS_OF) + "\nUNION ALL\n".join(_recovery_sql(t) for t in retail.TABLES)


def layer_profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every table that SQL users see after a run."""
    store, landed = fresh_store(spark, "layer-profile"), landed_tables(spark, folder)
    layers.run_bronze(spark, landed, store)
    layers.run_silver(spark, store, as_of)
    layers.run_gold(spark, store)
    names = [(layer, t) for layer in (layers.BRONZE, layers.SILVER) for t in (*landed, "quarantine")] + [(layers.GOLD, mart) for mart in marts.MART_ORDER]
    for layer in (layers.BRONZE, layers.SILVER):
        store.register(layer, landed)
        store.register_quarantine(layer, landed)
    store.register(layers.GOLD, marts.MART_ORDER)
    parts = [profiling.column_profile(spark.table(f"{layer}.{t}")).select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "*") for layer, t in names]
    return union_concurrently(spark, parts)


# -- orders and stock ---------------------------------------------------------

def fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month that were shipped, delivered, returned or cancelled, and how long that took."""
    return sales.fulfilment_times(landed_tables(spark, folder, ["orders"])["orders"])


FULFILMENT_TIMES_SQL = """
WITH o AS (SELECT order_id, lower(trim(status)) AS s, updated_at AS t FROM landing_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
p AS (SELECT order_id, min(t) AS first_at, min(t) FILTER (WHERE s = 'shipped') AS shipped, min(t) FILTER (WHERE s = 'delivered') AS delivered,
             min(t) FILTER (WHERE s = 'returned') AS returned, min(t) FILTER (WHERE s = 'cancelled') AS cancelled FROM o GROUP BY 1)
SELECT CAST(date_trunc('month', first_at) AS DATE) AS month, count(*) AS orders, count(shipped) AS shipped, count(delivered) AS delivered,
       count(returned) AS returned, count(cancelled) AS cancelled, avg(date_diff('microsecond', first_at, shipped) / 3.6e9) AS hours_to_ship,
       avg(date_diff('microsecond', first_at, delivered) / 3.6e9) AS hours_to_deliver FROM p GROUP BY 1
"""


SALE_DAYS = 28


def stock_cover(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many days each silver product's stock lasts at the rate of the last four weeks."""
    silver = silver_inputs(spark, folder, ["products", "orders", "order_items"], as_of, {"products": ["product_id"], "order_items": ["order_id", "product_id", "quantity"]})
    recent = silver["orders"].where((F.col("order_date") >= ntz_literal(as_of - _dt.timedelta(days=SALE_DAYS))) & (F.col("order_date") < ntz_literal(as_of)))
    return sales.stock_cover(silver["products"], landed_tables(spark, folder, ["products"])["products"], silver["order_items"], recent, SALE_DAYS)


STOCK_COVER_SQL = silver_ctes(DEFAULT_AS_OF, ["products", "orders", "order_items"]) + """,
stock AS (SELECT product_id, stock_qty FROM landing_products WHERE product_id IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, landed_file DESC, landed_row DESC) = 1),
sold AS (SELECT product_id, sum(quantity) AS units FROM silver_order_items WHERE order_id IN (
           SELECT order_id FROM silver_orders WHERE order_date >= TIMESTAMP '2025-06-03' AND order_date < TIMESTAMP '2025-07-01') GROUP BY 1)
SELECT product_id, stock.stock_qty, coalesce(units, 0) AS units_sold,
       CASE WHEN stock.stock_qty IS NOT NULL AND coalesce(units, 0) <> 0 THEN 28 * greatest(stock.stock_qty, 0) / units END AS days_of_stock
FROM silver_products p LEFT JOIN stock USING (product_id) LEFT JOIN sold USING (product_id)
"""
