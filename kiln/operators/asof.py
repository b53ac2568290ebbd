"""Values as they were at a time: each row meets the latest earlier entry of its key's history.

A join on the key with a condition on time would compare every row with all entries of its
key. Here both sides are cut into months. A row's month has the value that held when it
began and the changes within it, as one row, so the join matches one to one. Rows of a
frequent key are spread over its months, and Spark may split them further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.values import month_start


def value_at(rows: DataFrame, key: str, at: str, history: DataFrame, since: str, value: str, ties: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """``rows`` with one more column: ``value`` of the history entry of the same ``key`` with the greatest
    ``since`` not later than ``at``.

    Entries with equal ``since`` go by ``ties``; the greatest counts. Entries without ``since`` don't
    count. The column is NULL where there is no such entry, no key or no time.
    """
    out = out or value
    entries = history.where(F.col(since).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), month_start(since).alias("_month"), F.struct(F.col(since).alias("since"), *ties, F.col(value).alias("value")).alias("_entry")
    )
    # entries of one key in one month: few, however long the history or frequent the key
    changes = entries.groupBy("_key", "_month").agg(F.sort_array(F.collect_list("_entry")).alias("_changes"))
    months = rows.select(F.col(key).alias("_key"), month_start(at).alias("_month")).distinct().where("_key IS NOT NULL AND _month IS NOT NULL")
    before = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.withColumn("_asked", F.lit(True)).join(changes, ["_key", "_month"], "full").withColumn(
        "_opening", F.last(F.element_at("_changes", -1), ignorenulls=True).over(before)
    )
    dated = rows.withColumn("_month_of", month_start(at))
    joined = dated.join(known.where("_asked"), (F.col(key) == F.col("_key")) & (F.col("_month_of") == F.col("_month")), "left")
    within = F.filter("_changes", lambda e: e["since"] <= F.col(at))
    entry = F.when(F.size(within) > 0, F.element_at(within, -1)).otherwise(F.col("_opening"))
    return joined.select(*rows.columns, entry["value"].alias(out))
