"""What is bought together: pairs of products within orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import written

ROWS_AT_ONCE = 200_000  # of orders and their products that one task pairs up
LARGE_ORDER = 1_000  # products; larger orders are dealt out to several tasks


def bought_together(order_items: DataFrame, most: int = 5, rows_at_once: int = ROWS_AT_ONCE, large_order: int = LARGE_ORDER) -> DataFrame:
    """For each product, the ``most`` others found in the most of its orders; ties go to the smaller id.

    A product counts once per order. Each pair is made once and counted before it is
    shuffled. A task pairs up about ``rows_at_once`` rows, however many there are in all, as their
    pairs have to fit its memory. The products of an order larger than ``large_order`` are dealt out in
    parts, and each part meets the whole order. Only the best few partners of a product leave each task.
    """
    inside = written(order_items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct(), "ordered-products")
    tasks = inside.count() // rows_at_once + 1
    large = inside.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / large_order).alias("parts")).where("parts > 1")
    # written first: Spark then knows that they are few
    dealt = inside.join(written(large, "large-orders"), "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)).cast("long"))
    a = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("a"))
    b = dealt.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("b"))
    met = a.repartition(tasks, "order_id", "part").join(b.repartition(tasks, "order_id", "part"), ["order_id", "part"])
    pairs = met.where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = pairs.select(
        F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("pair"),
        "orders_together",
    ).select("pair.*", "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "other_product_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    orders = inside.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return ranked.join(orders, "product_id").select("product_id", "rank", "other_product_id", "orders_together", (F.col("orders_together") / F.col("_orders")).alias("share"))
