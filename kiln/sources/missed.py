"""Source rows that incremental loads never copied, because they were committed late.

A load takes the rows updated after its table's mark. A row that is committed with an
``updated_at`` at or before the mark, or with none, is passed by then and forever.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.sinks import versions
from kiln.sources.ingest import batch_path


def _same(a: DataFrame, b: DataFrame, columns: list[str]):
    """Join condition: equal in all columns, NULLs being equal."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def passed_by(seen: DataFrame, columns: list[str], load: str, position: tuple[str, ...], updated_col: str = "updated_at") -> DataFrame:
    """Source rows that no load took, each once, at their first position.

    ``seen`` has a source row's ``columns``, the ``load`` from which on it was in the source,
    and a ``position`` by which rows were seen. A row may be seen again later: it counts from the first time.
    """
    # a row seen again can't raise the mark, so marks need no distinct rows; the window has one row a load
    ends = seen.groupBy(load).agg(F.max(updated_col).alias("newest"))
    before = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    marks = ends.select(F.col(load).alias("at_load"), F.max("newest").over(before).alias("mark"))
    late = F.col("mark").isNotNull() & ~F.coalesce(F.col(updated_col) > F.col("mark"), F.lit(False))
    marked = seen.join(marks, F.col(load) == F.col("at_load")).withColumn("late", late).drop("at_load", "mark")

    # few rows come late, so only rows that may equal one of them are compared whole
    suspects = marked.where("late").select(F.xxhash64(*columns).alias("suspect")).distinct()
    alike = marked.join(suspects, F.xxhash64(*columns) == F.col("suspect"), "left_semi")
    first = F.min(F.struct(*position, "late")).alias("first")
    return alike.groupBy(*columns).agg(first).where("first.late").select(*columns, *[f"first.{c}" for c in position])


def with_latest(missed: DataFrame, source: DataFrame, id_col: str, updated_col: str = "updated_at") -> DataFrame:
    """``missed`` plus is_latest: whether the source has no later version of the row's id; NULL without an id."""
    ids = missed.select(id_col).distinct()
    newest = source.select(id_col, updated_col).join(ids, id_col, "left_semi").groupBy(F.col(id_col).alias("of_id")).agg(F.max(updated_col).alias("newest"))
    latest = F.when(F.col(id_col).isNotNull(), F.coalesce(F.col(updated_col) >= F.col("newest"), F.col("newest").isNull()))
    return missed.join(newest, F.col(id_col) == F.col("of_id"), "left").withColumn("is_latest", latest).drop("of_id", "newest")


def land_missed(missed: DataFrame, columns: list[str], landing_root: str, table: str, stamp: str) -> DataFrame:
    """Write the missed rows that no earlier batch under ``landing_root`` holds as a batch of their own, and return them.

    Marks are not touched: the rows lie behind them. A run that stopped is restarted with
    its stamp, or followed by another run, which lands what is left.
    """
    spark, folder = missed.sparkSession, f"{landing_root.rstrip('/')}/{table}"
    schema = missed.select(*columns).schema
    path = batch_path(landing_root, table, stamp)
    others = [b for b in versions.folders(spark, folder) if b != path.rsplit("/", 1)[1]]
    rest = missed
    if others:
        landed = spark.read.schema(schema).parquet(*[f"{folder}/{b}" for b in others])
        rest = missed.join(landed, _same(missed, landed, columns), "left_anti")
    rest.select(*columns).write.mode("overwrite").parquet(path)
    batch = spark.read.schema(schema).parquet(path)
    return missed.join(batch, _same(missed, batch, columns), "left_semi")
