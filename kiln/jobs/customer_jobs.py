"""Jobs about customers: profile history, accounts of one person, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.jobs.common import DEFAULT_AS_OF, arrivals, landed_tables
from kiln.jobs.mart_jobs import silver_inputs
from kiln.jobs.sqltext import silver_ctes
from kiln.operators import customers, marts
from kiln.operators.upsert import HistoryTable
from kiln.session import new_run_dir

PROFILE = ["first_name", "last_name", "email", "country", "city", "phone"]
MERGES = 3


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's profile with its period, merged as the loads landed."""
    landed = landed_tables(spark, folder, ["customers"])["customers"]
    table = HistoryTable(spark, new_run_dir(spark, "customer-history"), "customers", ["customer_id"], PROFILE)
    for arrived in arrivals([landed], MERGES):
        table.merge(landed.where(arrived))  # rows merged before change nothing
    return table.history()


CUSTOMER_HISTORY_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST, landed_file, landed_row) AS n
  FROM landing_customers WHERE customer_id IS NOT NULL),
kept AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.customer_id ORDER BY o.n) AS version
  FROM o LEFT JOIN o AS p ON o.customer_id = p.customer_id AND o.n = p.n + 1
  WHERE p.n IS NULL OR {' OR '.join(f'o.{c} IS DISTINCT FROM p.{c}' for c in PROFILE)})
SELECT a.customer_id, a.version, {', '.join(f'a.{c}' for c in PROFILE)}, a.updated_at AS valid_from, b.updated_at AS valid_to, b.version IS NULL AS is_current
FROM kept a LEFT JOIN kept b ON a.customer_id = b.customer_id AND b.version = a.version + 1
"""


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer accounts that belong to one person, by e-mails and phones of all their landed versions."""
    return customers.same_person(landed_tables(spark, folder, ["customers"])["customers"])


DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE given AS (
  SELECT DISTINCT customer_id, 'e' || lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS value FROM landing_customers WHERE customer_id IS NOT NULL AND email LIKE '%@%'
  UNION SELECT DISTINCT customer_id, 'p' || phone FROM landing_customers WHERE customer_id IS NOT NULL AND phone <> ''),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM given a JOIN given b USING (value)),
reached AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM landing_customers WHERE customer_id IS NOT NULL
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a
"""


def customer_segments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scores from 1 to 5 of each silver customer by latest order, number of orders and revenue."""
    silver = silver_inputs(spark, folder, ["customers", "orders"], as_of, joined=["orders"])
    revenue = marts.customer_revenue(silver["customers"], silver["orders"])
    measures = {"recency": "last_order_date", "frequency": "total_orders", "monetary": "total_revenue"}
    return customers.scored(revenue, measures, F.col("total_orders") > 0).select("customer_id", *measures)


CUSTOMER_SEGMENTS_SQL = silver_ctes(DEFAULT_AS_OF, ["customers", "orders"]) + """,
m AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders, sum(total_amount) AS total_revenue
      FROM silver_orders SEMI JOIN silver_customers USING (customer_id) GROUP BY 1),
s AS (SELECT customer_id, count(*) OVER () AS n,
        rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1 AS r,
        rank() OVER (ORDER BY total_orders) - 1 AS f,
        rank() OVER (ORDER BY total_revenue NULLS FIRST) - 1 AS v FROM m)
SELECT customer_id, 1 + 5 * r // n AS recency, 1 + 5 * f // n AS frequency, 1 + 5 * v // n AS monetary
FROM silver_customers LEFT JOIN s USING (customer_id)
"""
