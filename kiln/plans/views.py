"""Bronze and silver as lazy DataFrames, for reports that need no written tables.

These give exactly the rows :mod:`kiln.plans.layers` writes, but leave the
plan to Catalyst end to end: a report over silver orders reads only the
landing columns it needs, and nothing is materialised on the way.

Bronze keeps exactly one row per non-null id of a landed table, so the
parent key set of the orphan rule (distinct non-null ids of the bronze
parent) equals the landed parent's distinct non-null ids; the views use the
landed table for it and skip computing the bronze parent rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from kiln import retail
from kiln.operators.checks import LANDING_ORDER, annotate, first_rows, passing


def _with_needed(df: DataFrame, table: str, columns, extra=()) -> DataFrame:
    """``df`` narrowed to ``columns`` plus what the rules and landing order need.

    Keeping a whole row through the first-row aggregation hides from Catalyst
    which columns are used later, so callers that know their columns say so
    and the scan reads only those.
    """
    if columns is None:
        return df
    need = [retail.ID_COLUMNS[table], *columns, *extra, *LANDING_ORDER]
    keep = [c for c in df.columns if c in set(need)]
    return df.select(*keep)


def _rule_columns(table: str) -> list[str]:
    r = retail.SILVER_RULES[table]
    cols = [*r.required_fields, *r.positive_fields, *r.date_fields]
    if r.check_email:
        cols.append("email")
    if r.fk_column:
        cols.append(r.fk_column)
    return cols


def bronze_view(landed: Mapping[str, DataFrame], table: str, columns=None) -> DataFrame:
    """Kept bronze rows of one table: the first landed row of each non-null id.

    With ``columns`` only those (and the id and landing position) are kept.
    """
    return first_rows(_with_needed(landed[table], table, columns), [retail.ID_COLUMNS[table]])


def bronze_annotated(landed: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Every landed row of one table with its bronze reason (NULL when kept)."""
    return annotate(landed[table], retail.bronze_checks(table))


def _parents(landed, table, silver_parents):
    r = retail.SILVER_RULES[table]
    if not r.ref_table:
        return {}
    if silver_parents is not None:
        return {r.ref_table: silver_parents[r.ref_table]}
    return {r.ref_table: landed[r.ref_table]} if r.ref_table in landed else {}


def silver_view(
    landed: Mapping[str, DataFrame],
    table: str,
    as_of: _dt.datetime,
    silver_parents: Mapping[str, DataFrame] | None = None,
    columns=None,
    check_parents: bool = True,
) -> DataFrame:
    """Kept silver rows of one table: bronze rows passing every configured rule.

    A caller that joins the silver parents anyway turns ``check_parents`` off:
    orphans find no partner there, and the rows are shuffled once less.

    With ``silver_parents`` the orphan rule looks parents up there (a
    cascading variant) instead of in bronze. With ``columns`` the result
    keeps only those columns (and the scan reads little more).
    """
    checks = retail.silver_checks(table, as_of, _parents(landed, table, silver_parents) if check_parents else {})
    bronze = first_rows(
        _with_needed(landed[table], table, columns, _rule_columns(table)), [retail.ID_COLUMNS[table]]
    )
    kept = passing(bronze, checks)
    return kept if columns is None else kept.select(*columns)


def silver_annotated(
    landed: Mapping[str, DataFrame],
    table: str,
    as_of: _dt.datetime,
    silver_parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Every bronze row of one table with its silver reason (NULL when kept)."""
    checks = retail.silver_checks(table, as_of, _parents(landed, table, silver_parents))
    return annotate(bronze_view(landed, table), checks)


def silver_views(landed: Mapping[str, DataFrame], as_of: _dt.datetime, tables=retail.TABLES) -> dict[str, DataFrame]:
    return {t: silver_view(landed, t, as_of) for t in tables}
