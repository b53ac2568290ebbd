"""Single checks and the two check runners, run over landed tables.

Each job returns one row per input row (or per kept/orphan row for the
semi/anti joins) with the landing position and ``quarantine_reason`` (NULL
for a good row), so the good and bad sides of a check are two filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln import retail
from kiln.jobs.common import DEFAULT_AS_OF, landed_tables
from kiln.jobs.sqltext import email_ok, lit, silver_reason, ts
from kiln.operators.checks import (
    REASON,
    Duplicates,
    EmailFormat,
    NoFutureDates,
    NullIds,
    PositiveValues,
    ReferentialIntegrity,
    RequiredFields,
    annotate,
)
from kiln.operators.keys import fk_orphan_rows as _orphans
from kiln.operators.keys import fk_valid_rows as _valid

_POS = ["landed_file", "landed_row"]


def _checked(df: DataFrame, checks, cols) -> DataFrame:
    return annotate(df.select(*_POS, *cols), checks).select(*_POS, *cols, REASON)


def check_null_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a missing ``order_item_id`` are bad."""
    items = landed_tables(spark, folder, ["order_items"])["order_items"]
    return _checked(items, [NullIds("order_item_id")], ["order_item_id"])


CHECK_NULL_IDS_SQL = f"""
SELECT landed_file, landed_row, order_item_id,
       CASE WHEN order_item_id IS NULL THEN {lit('NULL value in order_item_id')} END AS quarantine_reason
FROM landing_order_items
"""


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed customer row after the first of its ``customer_id`` (NULL = NULL) is a duplicate."""
    customers = landed_tables(spark, folder, ["customers"])["customers"]
    return _checked(customers, [Duplicates(("customer_id",))], ["customer_id"])


CHECK_DUPLICATES_SQL = f"""
SELECT landed_file, landed_row, customer_id,
       CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY landed_file, landed_row) > 1
            THEN {lit("DUPLICATE on ['customer_id']")} END AS quarantine_reason
FROM landing_customers
"""


def check_duplicates_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Orders repeating an earlier order's (customer_id, order_date) are duplicates."""
    orders = landed_tables(spark, folder, ["orders"])["orders"]
    return _checked(orders, [Duplicates(("customer_id", "order_date"))], ["customer_id", "order_date"])


CHECK_DUPLICATES_COMPOSITE_SQL = f"""
SELECT landed_file, landed_row, customer_id, order_date,
       CASE WHEN row_number() OVER (PARTITION BY customer_id, order_date ORDER BY landed_file, landed_row) > 1
            THEN {lit("DUPLICATE on ['customer_id', 'order_date']")} END AS quarantine_reason
FROM landing_orders
"""


def bronze_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rules on order lines: missing id first, then later rows of an id."""
    items = landed_tables(spark, folder, ["order_items"])["order_items"]
    return _checked(items, retail.bronze_checks("order_items"), ["order_item_id"])


BRONZE_CHECKS_SQL = f"""
SELECT landed_file, landed_row, order_item_id,
       CASE WHEN order_item_id IS NULL THEN {lit('NULL value in order_item_id')}
            WHEN row_number() OVER (PARTITION BY order_item_id IS NULL, order_item_id
                                    ORDER BY landed_file, landed_row) > 1
            THEN {lit("DUPLICATE on ['order_item_id']")} END AS quarantine_reason
FROM landing_order_items
"""


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Products missing an id or a name are bad; '' and blank names pass."""
    products = landed_tables(spark, folder, ["products"])["products"]
    return _checked(products, [RequiredFields(("product_id", "product_name"))], ["product_id", "product_name"])


CHECK_REQUIRED_FIELDS_SQL = f"""
SELECT landed_file, landed_row, product_id, product_name,
       CASE WHEN product_id IS NULL OR product_name IS NULL
            THEN {lit("NULL value in required fields ['product_id', 'product_name']")} END AS quarantine_reason
FROM landing_products
"""


def check_email_format(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose e-mail is missing or not well-formed are bad."""
    customers = landed_tables(spark, folder, ["customers"])["customers"]
    return _checked(customers, [EmailFormat("email")], ["email"])


CHECK_EMAIL_FORMAT_SQL = f"""
SELECT landed_file, landed_row, email,
       CASE WHEN NOT {email_ok()} THEN 'Invalid email format' END AS quarantine_reason
FROM landing_customers
"""


def check_positive_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with quantity or price <= 0 are bad; NULL passes."""
    items = landed_tables(spark, folder, ["order_items"])["order_items"]
    return _checked(items, [PositiveValues(("quantity", "price"))], ["quantity", "price"])


CHECK_POSITIVE_VALUES_SQL = f"""
SELECT landed_file, landed_row, quantity, price,
       CASE WHEN coalesce(quantity <= 0, false) OR coalesce(price <= 0, false)
            THEN {lit("Non-positive value in ['quantity', 'price']")} END AS quarantine_reason
FROM landing_order_items
"""


def check_no_future_dates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders dated after ``as_of`` are bad; exactly ``as_of`` and NULL pass."""
    orders = landed_tables(spark, folder, ["orders"])["orders"]
    return _checked(orders, [NoFutureDates(("order_date",), as_of)], ["order_date"])


CHECK_NO_FUTURE_DATES_SQL = f"""
SELECT landed_file, landed_row, order_date,
       CASE WHEN coalesce(order_date > {ts(DEFAULT_AS_OF)}, false)
            THEN {lit("Future date in ['order_date']")} END AS quarantine_reason
FROM landing_orders
"""


def check_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer_id is NULL or not among landed customers are bad."""
    t = landed_tables(spark, folder, ["customers", "orders"])
    check = ReferentialIntegrity("customer_id", t["customers"], "customer_id")
    return _checked(t["orders"], [check], ["customer_id"])


CHECK_REFERENTIAL_INTEGRITY_SQL = f"""
SELECT o.landed_file, o.landed_row, o.customer_id,
       CASE WHEN p.__pk IS NULL THEN {lit('customer_id not found in customer_id')} END AS quarantine_reason
FROM landing_orders o
LEFT JOIN (SELECT DISTINCT customer_id AS __pk FROM landing_customers WHERE customer_id IS NOT NULL) p
  ON o.customer_id = p.__pk
"""


def fk_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order_id exists among landed orders, once each."""
    t = landed_tables(spark, folder, ["orders", "order_items"])
    items = t["order_items"].select(*_POS, "order_item_id", "order_id")
    return _valid(items, "order_id", t["orders"], "order_id")


FK_VALID_ROWS_SQL = """
SELECT landed_file, landed_row, order_item_id, order_id FROM landing_order_items i
WHERE order_id IN (SELECT order_id FROM landing_orders WHERE order_id IS NOT NULL)
"""


def fk_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order_id is NULL or absent among landed orders."""
    t = landed_tables(spark, folder, ["orders", "order_items"])
    items = t["order_items"].select(*_POS, "order_item_id", "order_id")
    return _orphans(items, "order_id", t["orders"], "order_id")


FK_ORPHAN_ROWS_SQL = """
SELECT landed_file, landed_row, order_item_id, order_id FROM landing_order_items i
WHERE NOT EXISTS (SELECT 1 FROM landing_orders o WHERE o.order_id = i.order_id)
"""


def silver_checks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Configured silver rules for orders on landed orders; each bad row gets its first failing rule."""
    t = landed_tables(spark, folder, ["customers", "orders"])
    checks = retail.silver_checks("orders", as_of, {"customers": t["customers"]})
    return _checked(t["orders"], checks, ["order_id", "customer_id", "order_date"])


SILVER_CHECKS_SQL = f"""
SELECT b.landed_file, b.landed_row, b.order_id, b.customer_id, b.order_date,
       {silver_reason('orders', DEFAULT_AS_OF, 'p')} AS quarantine_reason
FROM landing_orders b
LEFT JOIN (SELECT DISTINCT customer_id AS __pk FROM landing_customers WHERE customer_id IS NOT NULL) p
  ON b.customer_id = p.__pk
"""
