"""SQL text (DuckDB dialect) that states what the jobs return, built from the same preset.

The tables are read from views named like the landed tables
(``landing_customers`` ...). These statements are a second, independent
formulation of each job's result: window functions and joins as a reader
would write them, with no regard for how they scale.
"""

from __future__ import annotations

import datetime as _dt

from kiln import retail
from kiln.functions.values import EMAIL_PATTERN_RE2, py_list_text


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def ts(value: _dt.datetime) -> str:
    return f"TIMESTAMP '{value.isoformat(sep=' ')}'"


def email_ok(col: str = "email") -> str:
    return f"coalesce(regexp_full_match({col}, {lit(EMAIL_PATTERN_RE2)}), false)"


def bronze_cte(table: str) -> str:
    """``bronze_<table>``: first landed row of each non-null id."""
    key = retail.ID_COLUMNS[table]
    return (
        f"bronze_{table} AS (SELECT * EXCLUDE (__rn) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY landed_file, landed_row) AS __rn "
        f"FROM landing_{table} WHERE {key} IS NOT NULL) WHERE __rn = 1)"
    )


def bronze_reason(table: str) -> str:
    """Bronze reason of a landed row (NULL when kept), over ``landing_<table>``."""
    key = retail.ID_COLUMNS[table]
    return (
        f"CASE WHEN {key} IS NULL THEN {lit('NULL value in ' + key)} "
        f"WHEN row_number() OVER (PARTITION BY {key} IS NULL, {key} ORDER BY landed_file, landed_row) > 1 "
        f"THEN {lit('DUPLICATE on ' + py_list_text([key]))} END"
    )


def silver_reason(table: str, as_of: _dt.datetime, parent_alias: str | None) -> str:
    """Silver reason of a bronze row (NULL when kept); the parent key column is ``<alias>.__pk``."""
    r = retail.SILVER_RULES[table]
    whens = []
    if r.required_fields:
        cond = " OR ".join(f"{f} IS NULL" for f in r.required_fields)
        whens.append((cond, f"NULL value in required fields {py_list_text(r.required_fields)}"))
    if r.check_email:
        whens.append((f"NOT {email_ok()}", "Invalid email format"))
    if r.positive_fields:
        cond = " OR ".join(f"coalesce({f} <= 0, false)" for f in r.positive_fields)
        whens.append((cond, f"Non-positive value in {py_list_text(r.positive_fields)}"))
    if r.date_fields:
        cond = " OR ".join(f"coalesce({f} > {ts(as_of)}, false)" for f in r.date_fields)
        whens.append((cond, f"Future date in {py_list_text(r.date_fields)}"))
    if r.fk_column and parent_alias:
        whens.append((f"{parent_alias}.__pk IS NULL", f"{r.fk_column} not found in {r.ref_column}"))
    return "CASE " + " ".join(f"WHEN {c} THEN {lit(t)}" for c, t in whens) + " END"


def silver_ctes(as_of: _dt.datetime, tables=retail.TABLES, cascade: bool = False) -> str:
    """CTEs ``bronze_<t>``, ``silver_annot_<t>`` (bronze rows + reason) and ``silver_<t>``.

    Parents of the orphan rule are the bronze parents, or with ``cascade``
    the silver parents of the same statement.
    """
    need = set(tables)
    for t in tables:
        ref = retail.SILVER_RULES[t].ref_table
        if ref:
            need.add(ref)
            if cascade:
                need |= {x for x in [retail.SILVER_RULES[ref].ref_table] if x}
    order = [t for t in retail.TABLES if t in need]
    parts = [bronze_cte(t) for t in order]
    for t in order:
        r = retail.SILVER_RULES[t]
        if r.fk_column:
            src = f"silver_{r.ref_table}" if cascade else f"bronze_{r.ref_table}"
            parts.append(
                f"silver_annot_{t} AS (SELECT b.*, {silver_reason(t, as_of, 'p')} AS quarantine_reason "
                f"FROM bronze_{t} b LEFT JOIN (SELECT DISTINCT {r.ref_column} AS __pk FROM {src} "
                f"WHERE {r.ref_column} IS NOT NULL) p ON b.{r.fk_column} = p.__pk)"
            )
        else:
            parts.append(
                f"silver_annot_{t} AS (SELECT b.*, {silver_reason(t, as_of, None)} AS quarantine_reason "
                f"FROM bronze_{t} b)"
            )
        parts.append(
            f"silver_{t} AS (SELECT * EXCLUDE (quarantine_reason) FROM silver_annot_{t} "
            f"WHERE quarantine_reason IS NULL)"
        )
    return "WITH " + ",\n".join(parts) + "\n"


def mean(sum_expr: str, count_expr: str) -> str:
    return f"CAST({sum_expr} AS DOUBLE) / NULLIF({count_expr}, 0)"
