"""Connected components of a graph whose edges are rows.

Alternates two steps until nothing changes: every node sends its larger neighbours
to its smallest one, then itself and its smaller neighbours too. Paths shrink by
half or more each time and a component ends as a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import written


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links (u, v) turned toward the smallest neighbour of u, itself included."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(lowest, "u")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v): component is the
    smallest node that can be reached. Directions, repeats and loops don't matter."""
    now = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = _to_smallest(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        now = written(small.where("u <> v").distinct(), "component-links")
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
