"""Layer jobs: bronze, silver and gold tables, their quarantines and run reports.

Jobs that the layer definition says must write (``bronze_<t>``, ``silver_<t>``,
the layer runs) write into a fresh :class:`~kiln.sinks.store.LayerStore`
under the shared lake root and return what they wrote, read back. Reports
that only count (check metrics, reason summaries) run the same checks as
lazy DataFrames and aggregate them without writing anything.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import retail
from kiln.functions.values import batch_of
from kiln.jobs.common import DEFAULT_AS_OF, fresh_store, landed_tables
from kiln.jobs.sqltext import bronze_cte, bronze_reason, lit, silver_ctes
from kiln.operators.checks import REASON, reasons_of
from kiln.plans import layers, views
from kiln.plans.concurrent import in_parallel, union_concurrently
from kiln.session import utc_now

_POS = ["landed_file", "landed_row"]


def _record_id(tables) -> F.Column:
    """The row's own id after a union of several tables' rejects."""
    expr = None
    for t in tables:
        branch = (F.col("source_table") == t, F.col(retail.ID_COLUMNS[t]))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr.cast("bigint")


# -- bronze tables --------------------------------------------------------

def bronze_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Run bronze on one landed table, replace ``bronze.<table>`` and return it."""
    store = fresh_store(spark, f"bronze-{table}")
    layers.run_bronze(spark, landed_tables(spark, folder, [table]), store)
    return store.table(layers.BRONZE, table)


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """First landed row of each non-null customer_id."""
    return bronze_table(spark, folder, "customers")


def bronze_categories(spark: SparkSession, folder: str) -> DataFrame:
    """First landed row of each non-null category_id."""
    return bronze_table(spark, folder, "categories")


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """First landed row of each non-null product_id."""
    return bronze_table(spark, folder, "products")


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """First landed row of each non-null order_id."""
    return bronze_table(spark, folder, "orders")


def bronze_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """First landed row of each non-null order_item_id."""
    return bronze_table(spark, folder, "order_items")


def bronze_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders keeping the latest landed version of each order_id, so status changes are kept.

    Same rules as bronze otherwise: NULL ids rejected, every other version of
    an id rejected as a duplicate; the table is written as ``bronze.orders``.
    """
    store = fresh_store(spark, "bronze-latest-orders")
    layers.run_bronze(spark, landed_tables(spark, folder, ["orders"]), store, keep_last=True)
    return store.table(layers.BRONZE, "orders")


BRONZE_LATEST_ORDERS_SQL = """
SELECT * FROM landing_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_file DESC, landed_row DESC) = 1
"""

BRONZE_CUSTOMERS_SQL = f"WITH {bronze_cte('customers')} SELECT * FROM bronze_customers"
BRONZE_CATEGORIES_SQL = f"WITH {bronze_cte('categories')} SELECT * FROM bronze_categories"
BRONZE_PRODUCTS_SQL = f"WITH {bronze_cte('products')} SELECT * FROM bronze_products"
BRONZE_ORDERS_SQL = f"WITH {bronze_cte('orders')} SELECT * FROM bronze_orders"
BRONZE_ORDER_ITEMS_SQL = f"WITH {bronze_cte('order_items')} SELECT * FROM bronze_order_items"


# -- silver tables --------------------------------------------------------

def silver_table(spark: SparkSession, folder: str, table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run bronze, then silver on one table; return ``silver.<table>``.

    The orphan rule needs only the bronze parent's key set, which is the
    landed parent's distinct non-null ids (bronze keeps one row per id), so
    the parent is looked up in its landed table rather than re-run through
    bronze.
    """
    ref = retail.SILVER_RULES[table].ref_table
    needed = [t for t in retail.TABLES if t in {table, ref}]
    landed = landed_tables(spark, folder, needed)
    store = fresh_store(spark, f"silver-{table}")
    layers.run_bronze(spark, {table: landed[table]}, store)
    parents = {ref: landed[ref]} if ref else None
    layers.run_silver(spark, store, as_of, tables=[table], parents=parents)
    return store.table(layers.SILVER, table)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze customers with an e-mail that is present and well-formed."""
    return silver_table(spark, folder, "customers")


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze categories with a name."""
    return silver_table(spark, folder, "categories")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze products with a name and a positive or unknown price."""
    return silver_table(spark, folder, "products")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders with ids, a known bronze customer and no date after the check time."""
    return silver_table(spark, folder, "orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze order lines with ids, positive or unknown quantity and price, and a known bronze order."""
    return silver_table(spark, folder, "order_items")


def _silver_sql(table: str) -> str:
    return silver_ctes(DEFAULT_AS_OF, [table]) + f"SELECT * FROM silver_{table}"


SILVER_CUSTOMERS_SQL = _silver_sql("customers")
SILVER_CATEGORIES_SQL = _silver_sql("categories")
SILVER_PRODUCTS_SQL = _silver_sql("products")
SILVER_ORDERS_SQL = _silver_sql("orders")
SILVER_ORDER_ITEMS_SQL = _silver_sql("order_items")


# -- quarantines ----------------------------------------------------------

def bronze_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rejected by one bronze run over the five landed tables, read from the stored quarantine."""
    store = fresh_store(spark, "bronze-quarantine")
    layers.run_bronze(spark, landed_tables(spark, folder), store)
    q = store.read_quarantine(layers.BRONZE, retail.TABLES)
    return q.select("source_table", *_POS, _record_id(retail.TABLES).alias("record_id"), REASON, "pipeline_layer")


BRONZE_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT {lit(t)} AS source_table, landed_file, landed_row, "
    f"{retail.ID_COLUMNS[t]} AS record_id, {bronze_reason(t)} AS quarantine_reason, 'BRONZE' AS pipeline_layer "
    f"FROM landing_{t}) WHERE quarantine_reason IS NOT NULL"
    for t in retail.TABLES
)


def silver_quarantine(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows rejected by one silver run over the five bronze tables, read from the stored quarantine."""
    store = fresh_store(spark, "silver-quarantine")
    layers.run_bronze(spark, landed_tables(spark, folder), store)
    layers.run_silver(spark, store, as_of)
    q = store.read_quarantine(layers.SILVER, retail.TABLES)
    return q.select("source_table", *_POS, _record_id(retail.TABLES).alias("record_id"), REASON, "pipeline_layer")


SILVER_QUARANTINE_SQL = silver_ctes(DEFAULT_AS_OF) + "\nUNION ALL\n".join(
    f"SELECT {lit(t)} AS source_table, landed_file, landed_row, {retail.ID_COLUMNS[t]} AS record_id, "
    f"quarantine_reason, 'SILVER' AS pipeline_layer FROM silver_annot_{t} WHERE quarantine_reason IS NOT NULL"
    for t in retail.TABLES
)


# -- layer runs -----------------------------------------------------------

def bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One bronze run over the five landed tables; per table: landed, null-id, duplicate and kept rows."""
    store = fresh_store(spark, "bronze-layer")
    return layers.run_bronze(spark, landed_tables(spark, folder), store)


def _bronze_counts_sql(t: str) -> str:
    key = retail.ID_COLUMNS[t]
    return (
        f"SELECT {lit(t)} AS table_name, count(*) AS landed_rows, "
        f"count(*) FILTER (WHERE r = {lit('NULL value in ' + key)}) AS null_id_rows, "
        f"count(*) FILTER (WHERE r LIKE 'DUPLICATE%') AS duplicate_rows, "
        f"count(*) FILTER (WHERE r IS NULL) AS bronze_rows "
        f"FROM (SELECT {bronze_reason(t)} AS r FROM landing_{t})"
    )


BRONZE_LAYER_SQL = "\nUNION ALL\n".join(_bronze_counts_sql(t) for t in retail.TABLES)


def bronze_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze twice over the same landed rows: tables unchanged, quarantine holds both runs."""
    store = fresh_store(spark, "bronze-rerun")
    landed = landed_tables(spark, folder)
    first = utc_now()
    layers.run_bronze(spark, landed, store, first)
    layers.run_bronze(spark, landed, store, first + _dt.timedelta(seconds=1))
    q = store.read_quarantine(layers.BRONZE, retail.TABLES)
    per_table = q.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("quarantine_rows"), F.count_distinct("quarantined_at").alias("runs")
    )
    counts = spark.createDataFrame(
        [(t, store.row_count(layers.BRONZE, t)) for t in retail.TABLES], "table_name string, bronze_rows bigint"
    )
    return counts.join(per_table.withColumnRenamed("source_table", "table_name"), "table_name", "left").select(
        "table_name",
        "bronze_rows",
        F.coalesce(F.col("quarantine_rows"), F.lit(0)).alias("quarantine_rows"),
        F.coalesce(F.col("runs"), F.lit(0)).alias("runs"),
    )


BRONZE_RERUN_SQL = "\nUNION ALL\n".join(
    f"SELECT {lit(t)} AS table_name, count(*) FILTER (WHERE r IS NULL) AS bronze_rows, "
    f"2 * count(*) FILTER (WHERE r IS NOT NULL) AS quarantine_rows, "
    f"CASE WHEN count(*) FILTER (WHERE r IS NOT NULL) > 0 THEN 2 ELSE 0 END AS runs "
    f"FROM (SELECT {bronze_reason(t)} AS r FROM landing_{t})"
    for t in retail.TABLES
)


def silver_layer(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bronze then silver over the landed tables; per table: bronze rows, rejects per rule, silver rows."""
    store = fresh_store(spark, "silver-layer")
    layers.run_bronze(spark, landed_tables(spark, folder), store)
    return layers.run_silver(spark, store, as_of)


def _silver_counts_sql(t: str) -> str:
    r = retail.SILVER_RULES[t]

    def cnt(configured: bool, like: str) -> str:
        if not configured:
            return "CAST(NULL AS BIGINT)"
        return f"count(*) FILTER (WHERE quarantine_reason LIKE {lit(like)})"

    return (
        f"SELECT {lit(t)} AS table_name, count(*) AS bronze_rows, "
        f"{cnt(bool(r.required_fields), 'NULL value in required fields%')} AS required_rejects, "
        f"{cnt(r.check_email, 'Invalid email format')} AS email_rejects, "
        f"{cnt(bool(r.positive_fields), 'Non-positive value%')} AS positive_rejects, "
        f"{cnt(bool(r.date_fields), 'Future date%')} AS future_rejects, "
        f"{cnt(bool(r.fk_column), '% not found in %')} AS orphan_rejects, "
        f"count(*) FILTER (WHERE quarantine_reason IS NULL) AS silver_rows FROM silver_annot_{t}"
    )


SILVER_LAYER_SQL = silver_ctes(DEFAULT_AS_OF) + "\nUNION ALL\n".join(_silver_counts_sql(t) for t in retail.TABLES)


def gold_layer(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bronze, silver, then the five gold marts; row count per mart."""
    store = fresh_store(spark, "gold-layer")
    layers.run_bronze(spark, landed_tables(spark, folder), store)
    layers.run_silver(spark, store, as_of)
    return layers.run_gold(spark, store)


def end_to_end_run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entry point: bronze, silver and gold in order; row count of every table written."""
    store = fresh_store(spark, "end-to-end")
    return layers.run_all(spark, landed_tables(spark, folder), store, as_of)


# -- reports over one bronze and silver run (nothing written) -------------

def check_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per layer, table and check: rows reaching the check, rows it rejected, pass or fail.

    Rows per reason of the ten annotated tables are counted by ten small
    aggregations that run concurrently; the per-check arithmetic then runs
    on those few counts.
    """
    landed = landed_tables(spark, folder)
    all_parents = dict(landed)
    plans = []
    for t in landed:
        plans.append(("bronze", t, views.bronze_annotated(landed, t), retail.bronze_checks(t)))
    for t in landed:
        plans.append(("silver", t, views.silver_annotated(landed, t, as_of), retail.silver_checks(t, as_of, all_parents)))
    counted = in_parallel(lambda p: layers.reason_counts(p[2]), plans)
    by_table = {(layer, t): c for (layer, t, _, _), c in zip(plans, counted)}
    rows = []
    for layer, t, annotated, checks in plans:
        counts = by_table.get((layer, t), {})
        reaching = sum(counts.values())
        base = annotated.drop(REASON)
        for name, reason in reasons_of(base, checks):
            rejected = counts.get(reason, 0)
            rows.append((layer, t, name, reaching, rejected, rejected == 0))
            reaching -= rejected
    return spark.createDataFrame(
        rows,
        "layer string, table_name string, check_name string, rows_checked bigint, rows_rejected bigint, passed boolean",
    )


def _metrics_sql() -> str:
    parts = []
    for t in retail.TABLES:
        key = retail.ID_COLUMNS[t]
        src = f"(SELECT {bronze_reason(t)} AS quarantine_reason FROM landing_{t})"
        steps = [("null_ids", lit("NULL value in " + key)), ("duplicates", lit("DUPLICATE on " + f"['{key}']"))]
        parts += _metric_rows("bronze", t, src, steps)
    for t in retail.TABLES:
        r = retail.SILVER_RULES[t]
        steps = []
        if r.required_fields:
            steps.append(("required_fields", "'NULL value in required fields%'"))
        if r.check_email:
            steps.append(("email_format", "'Invalid email format'"))
        if r.positive_fields:
            steps.append(("positive_values", "'Non-positive value%'"))
        if r.date_fields:
            steps.append(("future_dates", "'Future date%'"))
        if r.fk_column:
            steps.append(("referential_integrity", "'% not found in %'"))
        parts += _metric_rows("silver", t, f"silver_annot_{t}", steps)
    return silver_ctes(DEFAULT_AS_OF) + "\nUNION ALL\n".join(parts)


def _metric_rows(layer: str, t: str, src: str, steps) -> list[str]:
    out = []
    earlier = []
    for name, pattern in steps:
        before = " + ".join(f"count(*) FILTER (WHERE quarantine_reason LIKE {p})" for p in earlier) or "0"
        rej = f"count(*) FILTER (WHERE quarantine_reason LIKE {pattern})"
        out.append(
            f"SELECT '{layer}' AS layer, {lit(t)} AS table_name, '{name}' AS check_name, "
            f"count(*) - ({before}) AS rows_checked, {rej} AS rows_rejected, {rej} = 0 AS passed FROM {src}"
        )
        earlier.append(pattern)
    return out


CHECK_METRICS_SQL = _metrics_sql()


def _rejects(annotated: DataFrame, table: str, layer: str) -> DataFrame:
    return annotated.where(F.col(REASON).isNotNull()).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("source_table"), *_POS, REASON
    )


def quarantine_reason_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rejected rows per (layer, source table, reason) of one bronze and silver run."""
    landed = landed_tables(spark, folder)
    parts = [_rejects(views.bronze_annotated(landed, t), t, "BRONZE") for t in landed]
    parts += [_rejects(views.silver_annotated(landed, t, as_of), t, "SILVER") for t in landed]
    counted = [p.groupBy("layer", "source_table", REASON).agg(F.count(F.lit(1)).alias("rows")) for p in parts]
    return union_concurrently(spark, counted)


QUARANTINE_REASON_SUMMARY_SQL = silver_ctes(DEFAULT_AS_OF) + (
    "SELECT layer, source_table, quarantine_reason, count(*) AS rows FROM ("
    + "\nUNION ALL\n".join(
        [
            f"SELECT 'BRONZE' AS layer, {lit(t)} AS source_table, {bronze_reason(t)} AS quarantine_reason "
            f"FROM landing_{t}"
            for t in retail.TABLES
        ]
        + [
            f"SELECT 'SILVER', {lit(t)}, quarantine_reason FROM silver_annot_{t}"
            for t in retail.TABLES
        ]
    )
    + ") WHERE quarantine_reason IS NOT NULL GROUP BY ALL"
)


def quarantine_by_batch(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (source table, landing batch): landed rows, bronze rejects, silver rejects, kept rows.

    Bronze reasons cover every landed row and silver reasons every bronze
    row, so per table one union of the two annotated sets and one aggregate
    give all counts, with no join back to the landed rows; the tables run as
    concurrent jobs.
    """
    landed = landed_tables(spark, folder)
    parts = []
    for t in landed:
        b = views.bronze_annotated(landed, t)
        s = views.silver_annotated(landed, t, as_of)
        both = b.select(
            F.lit(t).alias("source_table"), batch_of().alias("batch"), F.lit(1).alias("landed"),
            F.col(REASON).isNotNull().cast("int").alias("b"), F.lit(0).alias("s"),
        ).unionByName(
            s.select(
                F.lit(t).alias("source_table"), batch_of().alias("batch"), F.lit(0).alias("landed"),
                F.lit(0).alias("b"), F.col(REASON).isNotNull().cast("int").alias("s"),
            )
        )
        parts.append(
            both.groupBy("source_table", "batch").agg(
                F.sum("landed").cast("bigint").alias("landed_rows"),
                F.sum("b").cast("bigint").alias("bronze_rejects"),
                F.sum("s").cast("bigint").alias("silver_rejects"),
            )
        )
    agg = union_concurrently(spark, parts)
    return agg.select(
        "*", (F.col("landed_rows") - F.col("bronze_rejects") - F.col("silver_rejects")).alias("kept_rows")
    )


def _batch_sql(col: str = "landed_file") -> str:
    return f"regexp_extract({col}, '^(.*)/[^/]*$', 1)"


QUARANTINE_BY_BATCH_SQL = silver_ctes(DEFAULT_AS_OF) + (
    "SELECT source_table, batch, sum(landed)::BIGINT AS landed_rows, sum(b)::BIGINT AS bronze_rejects, "
    "sum(s)::BIGINT AS silver_rejects, (sum(landed) - sum(b) - sum(s))::BIGINT AS kept_rows FROM ("
    + "\nUNION ALL\n".join(
        [
            f"SELECT {lit(t)} AS source_table, {_batch_sql()} AS batch, 1 AS landed, "
            f"CASE WHEN {bronze_reason(t)} IS NULL THEN 0 ELSE 1 END AS b, 0 AS s FROM landing_{t}"
            for t in retail.TABLES
        ]
        + [
            f"SELECT {lit(t)}, {_batch_sql()}, 0, 0, CASE WHEN quarantine_reason IS NULL THEN 0 ELSE 1 END "
            f"FROM silver_annot_{t}"
            for t in retail.TABLES
        ]
    )
    + ") GROUP BY ALL"
)


def silver_cascade(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver where the orphan rule looks parents up in this run's silver tables."""
    landed = landed_tables(spark, folder)
    silver_customers_df = views.silver_view(landed, "customers", as_of)
    silver_orders_df = views.silver_view(landed, "orders", as_of, {"customers": silver_customers_df})
    variants = (("orders", {"customers": silver_customers_df}), ("order_items", {"orders": silver_orders_df}))
    counted = in_parallel(
        lambda v: layers.reason_counts(views.silver_annotated(landed, v[0], as_of, v[1])), variants
    )
    rows = []
    for (t, _), counts in zip(variants, counted):
        orphan = sum(n for r, n in counts.items() if r is not None and " not found in " in r)
        rows.append((t, counts.get(None, 0), orphan))
    return spark.createDataFrame(rows, "table_name string, silver_rows bigint, orphan_rejects bigint")


SILVER_CASCADE_SQL = silver_ctes(DEFAULT_AS_OF, cascade=True) + "\nUNION ALL\n".join(
    f"SELECT {lit(t)} AS table_name, count(*) FILTER (WHERE quarantine_reason IS NULL) AS silver_rows, "
    f"count(*) FILTER (WHERE quarantine_reason LIKE '% not found in %') AS orphan_rejects FROM silver_annot_{t}"
    for t in ("orders", "order_items")
)


def _gold_counts_sql() -> str:
    from kiln.jobs import mart_jobs

    per_row_of = {"customer_revenue": "customers", "product_sales": "products", "category_performance": "categories"}
    marts_sql = {name: silver_ctes(DEFAULT_AS_OF, [t]) + f"SELECT * FROM silver_{t}" for name, t in per_row_of.items()}
    marts_sql |= {"daily_revenue": mart_jobs.DAILY_REVENUE_SQL, "orders_by_status": mart_jobs.ORDERS_BY_STATUS_SQL}
    return {name: f"SELECT {lit(name)} AS mart_name, count(*) AS row_count FROM ({sql})" for name, sql in marts_sql.items()}


GOLD_LAYER_SQL = "\nUNION ALL\n".join(_gold_counts_sql().values())

END_TO_END_RUN_SQL = (
    silver_ctes(DEFAULT_AS_OF)
    + "\nUNION ALL\n".join(
        [f"SELECT 'bronze' AS layer, {lit(t)} AS table_name, count(*) AS row_count FROM bronze_{t}" for t in retail.TABLES]
        + [
            "SELECT 'bronze', 'quarantine', ("
            + " + ".join(
                f"(SELECT count(*) FROM (SELECT {bronze_reason(t)} AS r FROM landing_{t}) WHERE r IS NOT NULL)"
                for t in retail.TABLES
            )
            + ")"
        ]
        + [f"SELECT 'silver', {lit(t)}, count(*) FROM silver_{t}" for t in retail.TABLES]
        + [
            "SELECT 'silver', 'quarantine', ("
            + " + ".join(
                f"(SELECT count(*) FROM silver_annot_{t} WHERE quarantine_reason IS NOT NULL)" for t in retail.TABLES
            )
            + ")"
        ]
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'gold', mart_name, row_count FROM ({sql})" for sql in _gold_counts_sql().values()
    )
)
