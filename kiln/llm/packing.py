"""Packing of tokenized documents into training sequences with a steady source mix.

Documents are dealt by a hash of their id to shards of a few megabytes, so each
shard holds all large sources and no shard grows with the corpus. In a shard,
every source has a queue. A source is owed its target share of all tokens packed
so far; the source that is owed most fills the window next, with one piece of a
document. What a source got too little or too much is carried to the next
window, and each shard starts with what all shards before it left owing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.bpe import Bpe
from kiln.llm.common import written

LENGTH = 2048
LEAST_PIECE = 512
SHARD_BYTES = 8 << 20
END_ID = 1


@cache
def _tokenizer(path: str) -> Bpe:
    """Read once by each worker, not once a shard."""
    return Bpe(path)


def _fill(lengths: list[np.ndarray], shares: np.ndarray, owed: np.ndarray, length: int, least: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Deficit round-robin: (source, document, start, tokens, window, offset) of each piece."""
    row, start = np.zeros(len(lengths), int), np.zeros(len(lengths), int)
    served, total, window, offset = -owed.astype(float), 0, 0, 0
    closed = np.array([0.0 if len(x) else np.inf for x in lengths])
    for _ in range(sum(map(len, lengths)) + sum(int(x.sum()) for x in lengths)):
        if np.isinf(closed).all():
            return
        deficits = shares * total - served - closed
        k = int(deficits.argmax())
        left = int(lengths[k][row[k]]) - int(start[k])
        n = min(length - offset, left, max(least, int(deficits[k])))
        yield k, int(row[k]), int(start[k]), n, window, offset
        served[k] += n
        total, offset, start[k] = total + n, offset + n, start[k] + n
        if offset == length:
            window, offset = window + 1, 0
        if n == left:
            row[k], start[k] = row[k] + 1, 0
            if row[k] == len(lengths[k]):
                closed[k] = np.inf


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    shares: DataFrame | None = None,
    length: int = LENGTH,
    least_piece: int = LEAST_PIECE,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str | Column = "source",
) -> DataFrame:
    """Pack all documents, each followed by an end id, into sequences of ``length`` ids.

    ``shares`` (source, share) sets the target mix; by default each source's share
    of the text, so all queues run out together. A source without a share fills up
    at the end of its shard. Every id of every document lies in exactly one piece.
    Only the last sequence of a shard can be shorter than ``length``.

    Returns a row per piece: the id column, source, start (ids of the document
    before it), length, doc_tokens, sequence_id, offset (place in the sequence) and
    ids (little-endian unsigned 32-bit). NULL texts count as empty, a NULL source is
    one source of its own, repeated rows are packed as often as they occur.
    """
    source = F.col(source_col) if isinstance(source_col, str) else source_col
    plain = docs.select(F.col(id_col).alias("id"), source.cast("string").alias("source"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sizes = written(plain.select("id", "source", (F.octet_length("text") + 4).cast("long").alias("bytes")), "pack-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    shards = -(-total // SHARD_BYTES) or 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("long").alias("shard")

    by_source = sizes.groupBy("source").agg(F.sum("bytes").alias("all_bytes"))
    if shares is None:
        mix = by_source.select("source", (F.col("all_bytes") / F.lit(total)).alias("share"))
    else:
        mix = by_source.join(shares.select(F.col("source").alias("named"), "share"), F.col("source").eqNullSafe(F.col("named")), "left").select("source", F.coalesce("share", F.lit(0.0)).alias("share"))
    held = sizes.groupBy(shard, "source").agg(F.sum("bytes").alias("bytes"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")).withColumn("bytes_before", F.coalesce(F.sum("shard_bytes").over(before), F.lit(0)))
    own = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    queues = (
        held.withColumn("own_before", F.coalesce(F.sum("bytes").over(own), F.lit(0)))
        .join(starts, "shard")
        .join(mix.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("shard", "source", "share", (F.col("share") * F.col("bytes_before") - F.col("own_before")).alias("owed_bytes"), "bytes")
    )

    def pack(key: tuple, texts: pa.Table, table: pa.Table) -> pa.Table:
        bpe, end = _tokenizer(tokenizer_file), np.array([END_ID], "<u4").tobytes()
        names = table.column("source").to_pylist()
        texts = texts.sort_by("id")
        rows: dict[str | None, list[int]] = {x: [] for x in names}
        for n, x in enumerate(texts.column("source").to_pylist()):
            rows[x].append(n)
        ids = [np.frombuffer(bpe.encode(x.as_py()) + end, "<u4") for x in texts.column("text")]
        lengths = [np.array([len(ids[n]) for n in rows[x]], int) for x in names]
        per_byte = sum(map(len, ids)) / max(1, sum(table.column("bytes").to_pylist()))
        pieces = list(_fill(lengths, table.column("share").to_numpy(), table.column("owed_bytes").to_numpy() * per_byte, length, least_piece))
        at = [rows[names[k]][row] for k, row, *_ in pieces]
        columns = {
            "id": texts.column("id").take(pa.array(at, pa.int64())),
            "source": pa.array([names[x[0]] for x in pieces], pa.string()),
            "start": pa.array([x[2] for x in pieces], pa.int64()),
            "length": pa.array([x[3] for x in pieces], pa.int64()),
            "doc_tokens": pa.array([len(ids[n]) for n in at], pa.int64()),
            "sequence_id": pa.array([(key[0].as_py() << 32) + x[4] for x in pieces], pa.int64()),
            "offset": pa.array([x[5] for x in pieces], pa.int64()),
            "ids": pa.array([ids[n][x[2] : x[2] + x[3]].tobytes() for n, x in zip(at, pieces)], pa.binary()),
        }
        return pa.table(columns)

    kind = plain.schema["id"].dataType.simpleString()
    # texts are encoded behind the shuffle: a table of few files or row groups is read by few tasks
    packed = plain.select(shard, "id", "source", "text").groupBy("shard").cogroup(queues.groupBy("shard")).applyInArrow(
        pack, f"id {kind}, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
    return packed.withColumnRenamed("id", id_col)
