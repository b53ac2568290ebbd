"""Gold marts and other aggregates over the silver tables.

Every mart that keeps parents without children (customers without orders,
products never sold, empty categories) aggregates the child table on its own
*before* joining. Silver parent ids are unique, so this gives the same answer
as joining first, but the child rows are combined map-side (a guest account
or a best-selling gift card shrinks to one partial row per task) and the join
sees one row per key on each side, so no skewed join partition is left.

Counts are 0 and sums NULL when a group has nothing to aggregate. Means are
DOUBLE: the exact DECIMAL sum divided by the count of non-null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.values import calendar_day, mean_of, month_start


def _regrouped_total(name: str) -> F.Column:
    """Sum of partial money sums, typed like a direct sum of DECIMAL(18,2) money: DECIMAL(28,2)."""
    return F.sum(name).cast(T.DecimalType(28, 2))


# -- totals -------------------------------------------------------------------
# The gold marts are made of a few totals of orders and order lines. Totals of
# disjoint sets of rows add up, so a mart can also follow from stored totals and
# those of new rows alone.

def order_totals(orders: DataFrame, *group_cols) -> DataFrame:
    """Orders, revenue and latest date per group, and how many orders have an amount."""
    return orders.groupBy(*group_cols).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("_amounts"),
        F.max("order_date").alias("last_order_date"),
    )


def line_totals(order_items: DataFrame) -> DataFrame:
    """Order lines, units and revenue per product."""
    return order_items.groupBy("product_id").agg(
        F.count("order_item_id").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
    )


TOTALS = {
    "orders_by_customer": ("orders", lambda orders: order_totals(orders, "customer_id")),
    "orders_by_day": ("orders", lambda orders: order_totals(orders, calendar_day("order_date").alias("order_day"))),
    "orders_by_status": ("orders", lambda orders: order_totals(orders, "status")),
    "lines_by_product": ("order_items", line_totals),
}


def add_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Totals of two disjoint sets of rows, grouped by their first column, as one."""
    key, *measures = a.columns

    def both(name: str) -> F.Column:
        total = F.max(name) if name.startswith("last_") else F.sum(name)
        return total.cast(a.schema[name].dataType).alias(name)

    return a.unionByName(b).groupBy(key).agg(*[both(m) for m in measures])


def customer_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per customer, customers without orders included."""
    return _customer_revenue(customers, order_totals(orders, "customer_id"))


def _customer_revenue(customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    return (
        customers.select("customer_id", "first_name", "last_name", "email", "country", "city")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "first_name", "last_name", "email", "country", "city",
            F.coalesce(F.col("total_orders"), F.lit(0)).alias("total_orders"),
            "total_revenue",
            mean_of(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"),
            "last_order_date",
        )
    )


def product_sales(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lines, units and revenue per product, unsold products included."""
    return _product_sales(products, line_totals(order_items))


def _product_sales(products: DataFrame, per_product: DataFrame) -> DataFrame:
    return (
        products.select("product_id", "product_name", F.col("price").alias("unit_price"), "stock_qty")
        .join(per_product, "product_id", "left")
        .select(
            "product_id", "product_name", "unit_price", "stock_qty",
            F.coalesce(F.col("lines"), F.lit(0)).alias("times_ordered"),
            F.col("units").alias("total_units_sold"),
            F.col("revenue").alias("total_revenue"),
        )
    )


def _order_mart(totals: DataFrame) -> DataFrame:
    return totals.select(
        totals.columns[0], "total_orders", "total_revenue",
        mean_of(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar day of ``order_date``; NULL dates form one group."""
    return _order_mart(order_totals(orders, calendar_day("order_date").alias("order_day")))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders and revenue per status exactly as stored (case and blanks count)."""
    return _order_mart(order_totals(orders, "status"))


def category_performance(categories: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order lines (not distinct orders), units and revenue per category, empty ones included."""
    return _category_performance(categories, products, line_totals(order_items))


def _category_performance(categories: DataFrame, products: DataFrame, per_product: DataFrame) -> DataFrame:
    per_category = (
        products.select("product_id", "category_id")
        .join(per_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), _regrouped_total("revenue").alias("revenue"))
    )
    return (
        categories.select("category_id", "category_name")
        .join(per_category, "category_id", "left")
        .select(
            "category_id", "category_name",
            F.coalesce(F.col("lines"), F.lit(0)).alias("total_orders"),
            F.col("units").alias("total_units_sold"),
            F.col("revenue").alias("total_revenue"),
        )
    )


# Sort order the five marts are written in: (column, descending). Ascending
# sorts put NULLs first, descending ones last.
MART_ORDER = {
    "customer_revenue": ("customer_id", False),
    "product_sales": ("product_id", False),
    "daily_revenue": ("order_day", False),
    "orders_by_status": ("total_orders", True),
    "category_performance": ("total_revenue", True),
}


def sorted_mart(name: str, df: DataFrame) -> DataFrame:
    """A mart in its written order."""
    col, desc = MART_ORDER[name]
    return df.orderBy(F.col(col).desc_nulls_last() if desc else F.col(col).asc_nulls_first())


def gold_marts(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five gold marts from the five silver tables."""
    return marts_of_totals(silver, {name: total(silver[table]) for name, (table, total) in TOTALS.items()})


def marts_of_totals(silver: dict[str, DataFrame], totals: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five gold marts from silver customers, products and categories and the stored ``TOTALS``."""
    return {
        "customer_revenue": _customer_revenue(silver["customers"], totals["orders_by_customer"]),
        "product_sales": _product_sales(silver["products"], totals["lines_by_product"]),
        "daily_revenue": _order_mart(totals["orders_by_day"]),
        "orders_by_status": _order_mart(totals["orders_by_status"]),
        "category_performance": _category_performance(silver["categories"], silver["products"], totals["lines_by_product"]),
    }


def revenue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two versions of the ``daily_revenue`` mart day by day: added, removed, changed or same."""
    old = before.select("order_day", F.col("total_orders").alias("orders_before"), F.col("total_revenue").alias("revenue_before"), F.lit(True).alias("old"))
    new = after.select(F.col("order_day").alias("day"), F.col("total_orders").alias("orders_after"), F.col("total_revenue").alias("revenue_after"), F.lit(True).alias("new"))
    same = F.col("orders_before").eqNullSafe(F.col("orders_after")) & F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(same, "same").otherwise("changed")
    return old.join(new, F.col("order_day").eqNullSafe(F.col("day")), "full").select(
        F.coalesce("order_day", "day").alias("order_day"), "orders_before", "orders_after", "revenue_before", "revenue_after", change.alias("change")
    )


# -- further reports over silver ---------------------------------------------

def revenue_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, ordering customers, orders and revenue per country as stored."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("n"), F.sum("total_amount").alias("rev")
    )
    return (
        customers.select("customer_id", "country")
        .join(per_customer, "customer_id", "left")
        .groupBy("country")
        .agg(
            F.count("customer_id").alias("customers"),
            F.count("n").alias("ordering_customers"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_orders"),
            _regrouped_total("rev").alias("total_revenue"),
        )
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buyers per calendar month.

    Distinct buyers are counted exactly: orders are first reduced to one row
    per (month, customer) with partial sums, so the distinct count never
    gathers a month's orders in one task.
    """
    per_buyer = orders.groupBy(month_start("order_date").alias("month"), "customer_id").agg(
        F.count("order_id").alias("n"),
        F.sum("total_amount").alias("rev"),
        F.count("total_amount").alias("amounts"),
    )
    return (
        per_buyer.groupBy("month")
        .agg(
            F.sum("n").alias("total_orders"),
            _regrouped_total("rev").alias("total_revenue"),
            F.sum("amounts").alias("_amounts"),
            F.count("customer_id").alias("distinct_customers"),
        )
        .select(
            "month", "total_orders", "total_revenue",
            mean_of(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"),
            "distinct_customers",
        )
    )


def channel_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (calendar month, sales channel as stored); NULL channel is a group."""
    return order_totals(orders, month_start("order_date").alias("month"), "channel").select(
        "month", "channel", "total_orders", "total_revenue",
        mean_of(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"),
    )


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customers`` grouped by the month of their first dated order, followed month by month.

    One row per (cohort month, order month) with active customers (distinct
    customers ordering that month), orders and revenue. Orders are first
    reduced to one row per (customer, month), so a customer with very many
    orders is combined map-side before the cohort join, which then sees one
    row per customer and month.
    """
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    per_month = dated.groupBy("customer_id", month_start("order_date").alias("order_month")).agg(
        F.count("order_id").alias("n"), F.sum("total_amount").alias("rev")
    )
    per_month = per_month.join(customers.select("customer_id"), "customer_id", "left_semi")
    cohort = per_month.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    return (
        per_month.join(cohort, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("customer_id").alias("active_customers"),
            F.sum("n").alias("total_orders"),
            _regrouped_total("rev").alias("total_revenue"),
        )
        .select(
            "cohort_month", "order_month",
            F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
            "active_customers", "total_orders", "total_revenue",
        )
    )


def daily_status_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (calendar day, status as stored)."""
    return orders.groupBy(calendar_day("order_date").alias("order_day"), "status").agg(
        F.count("order_id").alias("total_orders"), F.sum("total_amount").alias("total_revenue")
    )


def category_daily_revenue(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Lines, units and revenue per (order day, category).

    A line counts when its order is a silver order with a date and its product
    a silver product of a silver category. Lines join their order's day (one
    row per order, so the join shuffles on the evenly spread order id), are
    reduced to one row per (day, product), and only then meet the product's
    category; a best-selling product is combined map-side before that join.
    """
    days = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", calendar_day("order_date").alias("order_day")
    )
    per_day_product = (
        order_items.select("order_id", "product_id", "order_item_id", "quantity", "line_total")
        .join(days, "order_id")
        .groupBy("order_day", "product_id")
        .agg(
            F.count("order_item_id").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    product_category = products.select("product_id", "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    return (
        per_day_product.join(product_category, "product_id")
        .groupBy("order_day", "category_id", "category_name")
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), _regrouped_total("revenue").alias("revenue"))
        .select("order_day", "category_id", "category_name", "lines", "units", "revenue")
    )


def top_products_by_revenue(product_sales_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; ties go to the smaller product_id.

    ``orderBy().limit()`` plans as a per-partition top-n plus one merge of at
    most ``n`` rows per partition, so nothing but the top rows moves.
    """
    top = (
        product_sales_df.where(F.col("total_revenue").isNotNull())
        .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
        .limit(n)
    )
    # The window below sees at most n rows.
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id", "product_name", "total_units_sold", "total_revenue",
    )


def reconcile_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order's total_amount against the exact sum of its lines."""
    per_order = order_items.groupBy("order_id").agg(
        F.count("order_item_id").alias("line_count"), F.sum("line_total").alias("lines_total")
    )
    diff = F.col("total_amount") - F.col("lines_total")
    return (
        orders.select("order_id", "total_amount")
        .join(per_order, "order_id", "left")
        .select(
            "order_id", "total_amount",
            F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
            "lines_total",
            diff.alias("difference"),
            F.coalesce(diff == 0, F.lit(False)).alias("matched"),
        )
    )


def foreign_key_audit(silver: dict[str, DataFrame], links) -> DataFrame:
    """Per (child, fk, parent) link: child rows, NULL keys, and keys missing from the parent.

    Child keys are first counted per value, so the anti-join compares distinct
    keys only and a hot key costs one row.
    """
    parts = []
    for child, fk, parent, pk in links:
        per_key = silver[child].groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        pkeys = silver[parent].select(F.col(pk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        missing_keys = per_key.where(F.col("_k").isNotNull()).join(pkeys, "_k", "left_anti")
        totals = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
        )
        orphans = missing_keys.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"))
        parts.append(
            totals.select(
                F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"), F.lit(parent).alias("parent_table"),
                F.col("child_rows").cast("bigint").alias("child_rows"),
                F.col("null_rows").cast("bigint").alias("null_rows"),
                orphans.scalar().cast("bigint").alias("orphan_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
