"""One key holding a third of all rows: results stay exact and no key group is sorted whole.

The rows are generated by the test (ids, amounts and positions are made up).
"""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from kiln import retail
from kiln.jobs.common import DEFAULT_AS_OF
from kiln.operators import marts
from kiln.operators.checks import annotate, first_rows
from kiln.plans import views
from tests_support import write_landed

N = 30_000
HOT_CUSTOMER = 1_000_001


def _orders(spark):
    ids = spark.range(N)
    return ids.select(
        # every third row repeats one order id; the rest are unique
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id") + 100).alias("order_id"),
        F.when(F.col("id") % 3 == 1, F.lit(HOT_CUSTOMER)).otherwise(F.col("id") % 500).alias("customer_id"),
        (F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 300)).alias("order_date"),
        F.lit("shipped").alias("status"),
        (F.col("id") % 97 + F.lit(0.5)).cast("decimal(18,2)").alias("total_amount"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.concat(F.lit("orders/load="), F.lpad((F.col("id") % 7).cast("string"), 2, "0"), F.lit("/f.parquet")).alias("landed_file"),
        F.col("id").alias("landed_row"),
        F.lit(dt.datetime(2024, 2, 1)).cast("timestamp_ntz").alias("landed_at"),
    )


def _customers(spark):
    return spark.range(500).select(
        F.col("id").alias("customer_id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name"),
        F.concat(F.lit("u"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.lit("X").alias("country"), F.lit("Y").alias("city"), F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit("customers/load=00/f.parquet").alias("landed_file"), F.col("id").alias("landed_row"),
        F.lit(dt.datetime(2024, 2, 1)).cast("timestamp_ntz").alias("landed_at"),
    ).unionByName(
        spark.createDataFrame(
            [(HOT_CUSTOMER, "G", "H", "guest@example.com", None, None, None, None, None, "customers/load=00/f.parquet", 999, dt.datetime(2024, 2, 1))],
            retail.landed_schema("customers"),
        )
    )


def test_hot_keys_stay_exact(spark, scratch_dir):
    orders = _orders(spark)
    customers = _customers(spark)
    folder = write_landed(spark, scratch_dir, {"orders": orders, "customers": customers})
    con = duckdb.connect()
    for t in ("orders", "customers"):
        con.execute(f"CREATE VIEW landing_{t} AS SELECT * FROM read_parquet('{folder}/landing_{t}.parquet/*.parquet')")

    annotated = annotate(orders, retail.bronze_checks("orders"))
    dup = annotated.where(F.col("quarantine_reason").isNotNull()).count()
    want_dup = con.execute("SELECT count(*) - count(DISTINCT order_id) FROM landing_orders").fetchone()[0]
    assert dup == want_dup
    kept = first_rows(orders, ["order_id"]).where(F.col("order_id") == 42).first()
    first = con.execute(
        "SELECT landed_file, landed_row FROM landing_orders WHERE order_id = 42 ORDER BY landed_file, landed_row LIMIT 1"
    ).fetchone()
    assert (kept.landed_file, kept.landed_row) == first

    landed = {"orders": orders, "customers": customers}
    silver = {t: views.silver_view(landed, t, DEFAULT_AS_OF) for t in ("customers", "orders")}
    revenue = {r.customer_id: r for r in marts.customer_revenue(silver["customers"], silver["orders"]).collect()}
    hot = revenue[HOT_CUSTOMER]
    want = con.execute(
        f"""WITH b AS (SELECT * FROM landing_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_file, landed_row) = 1)
        SELECT count(*), sum(total_amount) FROM b WHERE customer_id = {HOT_CUSTOMER}"""
    ).fetchone()
    assert (hot.total_orders, float(hot.total_revenue)) == (want[0], float(want[1]))
    assert want[0] > N // 4


def test_no_operator_sorts_a_key_group_in_a_window(spark):
    orders = _orders(spark)
    landed = {"orders": orders, "customers": _customers(spark)}
    plans = [
        annotate(orders, retail.bronze_checks("orders")),
        first_rows(orders, ["order_id"]),
        marts.customer_revenue(views.silver_view(landed, "customers", DEFAULT_AS_OF), views.silver_view(landed, "orders", DEFAULT_AS_OF)),
    ]
    for df in plans:
        assert "Window" not in df._jdf.queryExecution().executedPlan().toString()
