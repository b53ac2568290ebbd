"""The wide sales table that reports start from, and reports on orders over time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.values import month_start
from kiln.operators.asof import value_at
from kiln.operators.checks import latest_rows

PLACE = ("country", "city")


def sales_facts(order_items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, history: DataFrame) -> DataFrame:
    """Every order line with its order, product and category, and the customer's country and city at that time.

    ``history`` has the customers' versions (see :class:`~kiln.operators.upsert.HistoryTable`). An order placed
    before the first known date of a customer, or without a date, takes the first version. What has no
    match is NULL; no line is lost.
    """
    place = F.struct(*PLACE)
    undated = F.max_by(place, F.when(F.col("valid_from").isNull(), F.col("version")))
    first = history.groupBy("customer_id").agg(F.min_by(place, "version").alias("_first"), undated.alias("_undated"))
    placed = value_at(
        orders.select("order_id", "order_date", "status", "customer_id"), "customer_id", "order_date",
        history.select("customer_id", "valid_from", "version", place.alias("_place")), "valid_from", "_place", ["version"],
    )
    # customers are joined after their orders' places: a frequent customer is one row on the right
    placed = placed.join(first, "customer_id", "left")
    known = F.when(F.col("order_date").isNull(), F.col("_first")).otherwise(F.coalesce("_place", "_undated", "_first"))
    placed = placed.select("order_id", "order_date", "status", "customer_id", *[known[c].alias(c) for c in PLACE])
    named = products.select("product_id", "product_name", "category_id").join(categories.select("category_id", "category_name"), "category_id", "left")
    return (
        order_items.select("order_item_id", "order_id", "product_id", "quantity", "line_total")
        .join(placed, "order_id", "left")
        .join(named.drop("category_id"), "product_id", "left")
        .select("order_item_id", "order_id", "order_date", "status", "customer_id", *PLACE, "product_id", "product_name", "category_name", "quantity", "line_total")
    )


def _in_subtotals(rows: DataFrame, groups: Sequence[str], *others: str) -> DataFrame:
    """Each row once for every subtotal it counts in: ``by_<column>``, the groups (NULL where added up) and ``others``."""
    kinds = {name: rows.schema[name].dataType for name in groups}
    subtotals = [
        F.struct(
            *[F.lit(name in kept).alias(f"by_{name.removesuffix('_name')}") for name in groups],
            *[(F.col(name) if name in kept else F.lit(None).cast(kinds[name])).alias(name) for name in groups],
        )
        for n in range(len(groups) + 1)
        for kept in combinations(groups, n)
    ]
    return rows.select(*others, F.inline(F.array(*subtotals)))


def sales_cube(facts: DataFrame) -> DataFrame:
    """Lines, orders, buyers and revenue by month, country and category, with every subtotal.

    All rows of an order meet in one task before they are copied for the subtotals, and so do those of a
    buyer. Each is then told from its repeats right there, and only sums of subtotals are shuffled.
    ``by_<column>`` tells a subtotal from a group whose value is missing.
    """
    groups = ("month", "country", "category_name")
    dated = facts.withColumn("month", month_start("order_date"))
    per_order = dated.groupBy(*groups, "order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("total"))
    per_buyer = dated.select(*groups, "customer_id").distinct()
    keys = [*[f"by_{name.removesuffix('_name')}" for name in groups], *groups]

    orders = _in_subtotals(per_order.repartition("order_id"), groups, "order_id", "lines", "total")
    orders = orders.groupBy(*keys, "order_id").agg(F.sum("lines").alias("lines"), F.sum("total").alias("total"))
    buyers = _in_subtotals(per_buyer.repartition("customer_id"), groups, "customer_id").distinct()
    parts = [
        orders.groupBy(*keys).agg(F.sum("lines").alias("order_lines"), F.count("order_id").alias("orders"), F.lit(0).cast("long").alias("buyers"), F.sum("total").alias("revenue")),
        buyers.groupBy(*keys).agg(F.lit(0).cast("long").alias("order_lines"), F.lit(0).cast("long").alias("orders"), F.count("customer_id").alias("buyers"), F.lit(None).cast("decimal(38,2)").alias("revenue")),
    ]
    return parts[0].union(parts[1]).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("order_lines", "orders", "buyers")], F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )


def fulfilment_times(versions: DataFrame) -> DataFrame:
    """Orders by the month of their first version: how many were shipped, delivered, returned or cancelled, and mean hours to ship and deliver.

    ``versions`` has a row for each status change. Status counts without case and outer blanks.
    """
    status = F.lower(F.trim("status"))
    reached = {s: F.min(F.when(status == s, F.col("updated_at"))) for s in ("shipped", "delivered", "returned", "cancelled")}
    dated = versions.where("order_id IS NOT NULL AND updated_at IS NOT NULL")
    per_order = dated.groupBy("order_id").agg(F.min("updated_at").alias("first_at"), *[c.alias(s) for s, c in reached.items()])

    def hours(s: str) -> F.Column:
        return F.avg(F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col(s)) / F.lit(3_600_000_000.0))

    return per_order.groupBy(month_start("first_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), *[F.count(s).alias(s) for s in reached], hours("shipped").alias("hours_to_ship"), hours("delivered").alias("hours_to_deliver")
    )


def stock_cover(products: DataFrame, versions: DataFrame, order_items: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """How many days the current stock of each of ``products`` lasts at the rate of ``orders``, which span ``days`` days.

    The stock is that of the latest of all landed ``versions``. A negative stock counts as 0.
    """
    sold = order_items.join(orders.select("order_id"), "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    stock = latest_rows(versions, ["product_id"]).select("product_id", "stock_qty")
    rows = products.select("product_id").join(stock, "product_id", "left").join(sold, "product_id", "left").withColumn("units_sold", F.coalesce("_units", F.lit(0)))
    cover = F.when(F.col("units_sold") != 0, days * F.greatest("stock_qty", F.lit(0)) / F.col("units_sold"))
    return rows.select("product_id", "stock_qty", "units_sold", F.when(F.col("stock_qty").isNotNull(), cover).alias("days_of_stock"))
