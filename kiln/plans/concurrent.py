"""Running independent Spark jobs side by side from one driver.

The tables of a layer, the parts of a report and the tables of a load do not
depend on each other. Submitting their jobs from a few driver threads lets
them share the executors (with FAIR scheduling, fairly) instead of queueing
one behind another; each job is still an ordinary distributed plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kiln.session import shared_dir


def in_parallel(fn, items, max_workers: int = 8) -> list:
    """``[fn(x) for x in items]`` with the Spark jobs of different items running concurrently.

    Tables of a layer are independent, so their jobs can share the cluster
    instead of queueing behind each other; results keep the input order.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def union_concurrently(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    """Union of small, independent results, each computed by its own concurrent job.

    One plan over many independent branches runs them largely one after
    another; separate jobs share the cluster. Each part is checkpointed to the
    shared checkpoint folder (so its lineage is cut and a lost executor does
    not recompute it) and the union reads the checkpoints. Meant for
    aggregated reports, not for row-level data.
    """
    shared_dir(spark)
    done = in_parallel(lambda df: df.checkpoint(eager=True), parts)
    return reduce(lambda a, b: a.unionByName(b), done)
