"""The retail shop preset: its five source tables, their declared types and rules.

The checks in :mod:`kiln.operators.checks` work on any table; this module
binds them to the shop's order database (customers, categories, products,
orders, order_items).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from kiln.operators.checks import (
    Check,
    Duplicates,
    EmailFormat,
    NoFutureDates,
    NullIds,
    PositiveValues,
    ReferentialIntegrity,
    RequiredFields,
)

_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)

# Columns every landed row carries: where it landed and when.
LANDING_FIELDS = [
    T.StructField("landed_file", _S, False),
    T.StructField("landed_row", _L, False),
    T.StructField("landed_at", _TS, False),
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared source schemas (without the landing columns).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("country", _S), ("city", _S), ("phone", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    "categories": _schema(("category_id", _L), ("category_name", _S), ("updated_at", _TS)),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("category_id", _L), ("price", _MONEY),
        ("stock_qty", T.IntegerType()), ("updated_at", _TS),
    ),
    "orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_date", _TS), ("status", _S),
        ("total_amount", _MONEY), ("channel", _S), ("updated_at", _TS),
    ),
    "order_items": _schema(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _L),
        ("price", _MONEY), ("line_total", _MONEY), ("updated_at", _TS),
    ),
}

# Tables in dependency order: parents before children.
TABLES = ("customers", "categories", "products", "orders", "order_items")

# Id column of each table; bronze uses it both for the NULL check and as the duplicate key.
ID_COLUMNS = {
    "customers": "customer_id",
    "categories": "category_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
}


def landed_schema(table: str) -> T.StructType:
    """Declared schema of a landed table: source columns, then the landing columns."""
    return T.StructType(list(SOURCE_SCHEMAS[table].fields) + LANDING_FIELDS)


def bronze_checks(table: str, keep_last: bool = False, id_col: str | None = None) -> list[Check]:
    """Bronze rules: missing id first, then every row of an id but the first in landing order.

    ``keep_last`` keeps the latest landed row of an id instead, so updates
    landed later replace earlier versions. ``id_col`` is the shop's own by default.
    """
    id_col = id_col or ID_COLUMNS[table]
    return [NullIds(id_col), Duplicates((id_col,), keep_last=keep_last)]


@dataclass(frozen=True)
class SilverRules:
    """Configured silver rules of one table, applied in the order of the fields."""

    required_fields: tuple[str, ...] = ()
    check_email: bool = False
    positive_fields: tuple[str, ...] = ()
    date_fields: tuple[str, ...] = ()
    fk_column: str | None = None
    ref_table: str | None = None
    ref_column: str | None = None


SILVER_RULES: dict[str, SilverRules] = {
    "customers": SilverRules(required_fields=("customer_id", "email"), check_email=True),
    "categories": SilverRules(required_fields=("category_id", "category_name")),
    "products": SilverRules(required_fields=("product_id", "product_name"), positive_fields=("price",)),
    "orders": SilverRules(
        required_fields=("order_id", "customer_id"),
        date_fields=("order_date",),
        fk_column="customer_id", ref_table="customers", ref_column="customer_id",
    ),
    "order_items": SilverRules(
        required_fields=("order_item_id", "order_id", "product_id"),
        positive_fields=("quantity", "price"),
        fk_column="order_id", ref_table="orders", ref_column="order_id",
    ),
}

# Check names in their fixed order, as reported per table.
SILVER_CHECK_ORDER = (
    "required_fields", "email_format", "positive_values", "future_dates", "referential_integrity",
)


def silver_checks(table: str, as_of, parents: dict | None = None, rules: SilverRules | None = None) -> list[Check]:
    """Silver checks of a table in rule order. ``parents`` maps a table name to its DataFrame.

    The referential rule is skipped when its parent table is not supplied.
    """
    r = rules or SILVER_RULES[table]
    parents = parents or {}
    out: list[Check] = []
    if r.required_fields:
        out.append(RequiredFields(tuple(r.required_fields)))
    if r.check_email:
        out.append(EmailFormat())
    if r.positive_fields:
        out.append(PositiveValues(tuple(r.positive_fields)))
    if r.date_fields:
        out.append(NoFutureDates(tuple(r.date_fields), as_of))
    if r.fk_column and r.ref_table in parents:
        out.append(ReferentialIntegrity(r.fk_column, parents[r.ref_table], r.ref_column or r.fk_column))
    return out


def configured_silver_checks(table: str, rules: SilverRules | None = None) -> list[str]:
    """Names of the silver checks configured for a table, in order."""
    r = rules or SILVER_RULES[table]
    names = []
    if r.required_fields:
        names.append("required_fields")
    if r.check_email:
        names.append("email_format")
    if r.positive_fields:
        names.append("positive_values")
    if r.date_fields:
        names.append("future_dates")
    if r.fk_column:
        names.append("referential_integrity")
    return names
