"""Who the customers are: accounts of one person, and scores by what they buy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.components import components
from kiln.session import written


def same_person(customers: DataFrame) -> DataFrame:
    """Accounts linked by a shared e-mail or phone, directly or through others.

    E-mails compare without case and outer white space and need an ``@``; phones compare
    exactly, and an empty one links nobody. Returns customer_id, person_id (the smallest
    linked id) and accounts. Each shared value links its accounts to the smallest one only,
    so a phone that very many accounts give costs one link for each.
    """
    email = F.lower(F.trim("email", F.lit(" \t\r\n")))
    rows = customers.where("customer_id IS NOT NULL")
    values = F.array(F.when(F.contains(email, F.lit("@")), F.concat(F.lit("e"), email)), F.when(F.col("phone") != "", F.concat(F.lit("p"), F.col("phone"))))
    given = rows.select("customer_id", F.explode(F.array_compact(values)).alias("value")).distinct()
    first = given.groupBy("value").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = given.join(first, "value").select(F.col("customer_id").alias("u"), F.col("first").alias("v"))
    found = components(links)
    people = found.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    linked = found.join(people, "component").withColumnRenamed("node", "customer_id")
    return rows.select("customer_id").distinct().join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts")
    )


def score_starts(rows: DataFrame, measure: str, scores: int = 5) -> dict[int, object]:
    """The least value of ``measure`` for each score from 1 to ``scores``, as far as a score occurs.

    A row's score is 1 + floor(scores * b / n), with b of all n rows strictly lower; NULL is
    lowest. Equal values are counted first. Their counts are then added up in order, in range
    partitions, each starting from the sum of those before it, so no task sees all values.
    """
    counts = rows.groupBy(F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written(counts.repartitionByRange(parts, "value").withColumn("part", F.spark_partition_id()), "ordered-values")
    sums = placed.groupBy("part").agg(F.sum("n").alias("total"))  # one row a partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"), F.sum("total").over(Window.partitionBy()).alias("all"))
    lower = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = placed.join(F.broadcast(offsets), "part").withColumn("b", F.col("offset") + F.coalesce(F.sum("n").over(lower), F.lit(0)))
    score = (F.floor(scores * F.col("b") / F.col("all")) + 1).cast("int")
    return {r.score: r.value for r in below.groupBy(score.alias("score")).agg(F.min_by("value", F.struct("b")).alias("value")).collect()}


def scored(rows: DataFrame, measures: Mapping[str, str], within: Column, scores: int = 5) -> DataFrame:
    """``rows`` with a column for each of ``measures`` (new name: column): scores among the rows for which
    ``within`` holds, NULL for the others."""
    kept = written(rows.where(within).select(*dict.fromkeys(measures.values())), "scored-measures")
    for name, measure in measures.items():
        starts = score_starts(kept, measure, scores)
        score = F.lit(1)
        for n, start in sorted(starts.items()):
            if start is not None:
                score = F.when(F.col(measure) >= F.lit(start).cast(rows.schema[measure].dataType), n).otherwise(score)
        rows = rows.withColumn(name, F.when(within, score))
    return rows
