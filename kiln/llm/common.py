"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import written

KEY_SLOTS = 1 << 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(text):
    """``text`` with A-Z, and no other letter, in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def crc_bucket(doc_id, n: int):
    """The remainder by ``n`` of the CRC-32 of an id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def likely_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without nearly all whose ``column`` no row of ``keys`` has, so that a join needn't move them.

    The keys are marked in a map of ``KEY_SLOTS`` bits (2 MB), whatever their number.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(KEY_SLOTS))
    word, bit = free_name(rows, "word"), free_name(rows, "bits")
    marks = keys.where(F.col(column).isNotNull()).select(slot.alias("slot")).groupBy(F.expr("slot DIV 64").alias(word)).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias(bit))
    return rows.join(F.broadcast(marks), F.shiftright(slot, 6) == F.col(word)).where(F.getbit(F.col(bit), (slot % 64).cast("int")) == 1).select(rows.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns of ``df``."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name
