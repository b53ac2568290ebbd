"""Approximate aggregates: distinct buyers, order-value quantiles and heavy-hitter products.

Each runs as one distributed aggregation with mergeable per-task state, so a
hot group (a busy day, a best-selling product) is combined map-side and no
group's rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.values import calendar_day


def daily_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null customer_id per calendar day of a dated order.

    Uses the DataSketches HLL sketch: small days stay in its list/set modes,
    which keep 26-bit hash coupons and are practically exact, and large days
    switch to HLL registers with about ``1.04 / sqrt(2**lg_config_k)``
    relative standard error (0.8% at the default). Per-task sketches are
    merged, so a busy day never gathers its orders in one task.
    """
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(calendar_day("order_date").alias("order_day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast(T.LongType()).alias("buyers"))
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and estimated 0.5, 0.9 and 0.99 quantiles of non-null total_amount per status.

    ``percentile_approx`` returns an actual value of the group whose rank is
    within ``1/accuracy`` of the group size of the exact rank.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    amount_type = orders.schema["total_amount"].dataType
    return (
        orders.where(F.col("total_amount").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "status",
            "orders",
            F.col("_q")[0].cast(amount_type).alias("p50"),
            F.col("_q")[1].cast(amount_type).alias("p90"),
            F.col("_q")[2].cast(amount_type).alias("p99"),
        )
    )


def product_heavy_hitters(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all order lines, with their line count and share.

    Lines are counted per product with a partial + final aggregation, and
    the total comes from a scalar subquery over the same lines; the counts
    are exact, which is within any error bound asked of an estimate.
    """
    total = order_items.select(F.count(F.lit(1))).scalar()
    return (
        order_items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= F.lit(share) * total)
        .select("product_id", "lines", (F.col("lines") / total).cast(T.DoubleType()).alias("share"))
    )
