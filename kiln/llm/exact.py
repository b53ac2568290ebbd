"""Exact deduplication of a new batch of documents against an immutable snapshot.

The snapshot's text digests are held in shards by their leading bits, each with a
static fuse filter. A batch's digests are first screened by the filters, which
need about a byte for each document of the snapshot. Only digests that pass are
looked up among the snapshot's own, and their texts are compared byte by byte.
Duplicates inside the batch are grouped apart from that, without the snapshot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm import fuse
from kiln.llm.common import lower_ascii, written

SHARD_DIGESTS = 1 << 18


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest): SHA-256 of each whole text with A-Z in lower case; NULL counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
            digests = [hashlib.sha256(x.as_buffer()).digest() for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["id", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(digest, f"id {kind}, digest binary")


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py()[-8:] for x in column), "<u8")


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One filter per shard over the snapshot's distinct digests (shard, digest)."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"shard": [key[0].as_py()], "filter": pa.array([fuse.build(_keys(rows.column("digest")))], pa.binary())})

    return groups.select("shard", "digest").groupBy("shard").applyInArrow(build, "shard long, filter binary")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The digests (shard, digest) that are perhaps in the filters' snapshot."""

    def probe(_, rows: pa.Table, own: pa.Table) -> pa.Table:
        hits = fuse.probe(own.column("filter")[0].as_py(), _keys(rows.column("digest"))) if len(own) and len(rows) else np.zeros(len(rows), bool)
        return rows.select(["digest"]).filter(pa.array(hits))

    return groups.select("shard", "digest").groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(probe, "digest binary")


def deduplicate_batch(snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts of a snapshot and a new batch; the largest id of a group stays.

    Texts are equal when identical after lower-casing A-Z only; NULL equals the
    empty text. Ids must be unique over both tables. A row whose id is NULL stays only if
    no row of its group has an id; its text can't be looked up, so its digest decides. Returns for every row of both:
    the id column, keep_id, group_size, kept and text_sha256.
    """
    digests = written(
        text_digests(snapshot, id_col, text_col).withColumn("new", F.lit(False)).union(text_digests(batch, id_col, text_col).withColumn("new", F.lit(True))),
        "text-digests",
    )
    shards = digests.count() // SHARD_DIGESTS + 1
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    grouped = digests.groupBy(shard, "digest", "new").agg(F.max("id").alias("top_id"), F.count(F.lit(1)).alias("rows"))
    old, new = grouped.where("not new").drop("new"), grouped.where("new").drop("new")

    maybe = screen(new, snapshot_filters(old))
    found = maybe.join(new, "digest").join(old.select("digest", F.col("top_id").alias("old_id"), F.col("rows").alias("old_rows")), "digest")
    found = written(found.select("digest", "top_id", "old_id", "old_rows"), "screened-digests")
    text = F.col(text_col)
    # the digests found grow with the snapshot: their texts are always joined by a shuffle
    ours = found.hint("merge").join(batch.select(F.col(id_col).alias("top_id"), text.alias("new_text")), "top_id")
    both = ours.hint("merge").join(snapshot.select(F.col(id_col).alias("old_id"), text.alias("old_text")), "old_id")
    equal = both.where(_same_text("new_text", "old_text")).select("digest")
    same = written(equal.union(found.where("top_id IS NULL OR old_id IS NULL").select("digest")), "equal-texts")

    joined = same.select("digest", F.lit(True).alias("shared"))
    groups = (
        grouped.join(joined, "digest", "left")
        .groupBy("digest", F.when(F.col("shared"), F.lit(None)).otherwise(F.col("new")).alias("side"))
        .agg(F.max("top_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    )
    groups = groups.withColumnRenamed("digest", "of")
    rows = digests.join(groups, (F.col("digest") == F.col("of")) & (F.col("side").isNull() | (F.col("side") == F.col("new"))))
    return rows.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def _same_text(a: str, b: str):
    """Byte equality up to the case of A-Z; the few texts that differ in case are compared letter by letter."""
    a, b = F.coalesce(F.col(a), F.lit("")), F.coalesce(F.col(b), F.lit(""))
    return (a == b) | ((F.octet_length(a) == F.octet_length(b)) & (lower_ascii(a) == lower_ascii(b)))
