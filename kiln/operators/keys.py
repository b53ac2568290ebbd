"""Foreign-key joins: the two sides of the referential check as semi and anti joins.

Both join the child to the parent's *distinct* non-null keys, so a repeated
parent key never multiplies a child row. The anti join is a ``left_anti``
join, not ``NOT IN``: a NULL child key is an orphan here, and ``NOT IN``
would drop it from both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.values import nan_to_null
from kiln.operators.checks import parent_keys


def fk_valid_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose key is among the parent's non-null keys."""
    keys = parent_keys(parent, pk, alias="__pk")
    return child.join(keys, nan_to_null(child, fk) == F.col("__pk"), "left_semi")


def fk_orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose key is NULL or missing from the parent; the complement of :func:`fk_valid_rows`."""
    keys = parent_keys(parent, pk, alias="__pk")
    return child.join(keys, nan_to_null(child, fk) == F.col("__pk"), "left_anti")
