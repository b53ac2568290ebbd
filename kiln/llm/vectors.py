"""Near-duplicate vectors by cosine, found with 8-bit products and exact error bounds.

Equal vectors are one. Distinct ones are dealt to blocks around sampled pivots. Two
blocks are compared only if their angles to the pivots allow a close pair. A block
pair is a product of two matrices of 8-bit integers. Each vector knows the length of
its rounding error, which bounds how far a product can be off. Pairs surely above or
below the threshold are decided by that; the few between are computed again in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import written
from kiln.operators.components import components

BLOCK = 4096  # vectors
TILE = 1024


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers of -127 to 127, the step, the error's length and the rounded vector's length."""
    step = np.abs(x).max(axis=1) / 127
    q = np.rint(x / step[:, None])
    error = np.sqrt(((x - q * step[:, None]) ** 2).sum(axis=1))
    return q.astype(np.float32), step, error, np.sqrt((q * q).sum(axis=1)) * step


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (of a, of b) of unit vectors with a product of at least ``threshold``, tile by tile."""
    (qa, sa, ea, la), (qb, sb, eb, _) = _quantise(a), _quantise(b)
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            s, t = slice(i, i + TILE), slice(j, j + TILE)
            # sums of 8-bit products are whole numbers that single precision holds exactly up to 1,040 dimensions
            dots = (qa[s] @ qb[t].T if a.shape[1] <= 1040 else qa[s].astype(np.float64) @ qb[t].T.astype(np.float64)) * sa[s, None] * sb[t]
            bound = ea[s, None] + la[s, None] * eb[t] + 1e-6
            rows, cols = np.nonzero(dots + bound >= threshold)
            sure = dots[rows, cols] - bound[rows, cols] >= threshold
            open_pairs = np.flatnonzero(~sure)
            for k in range(0, len(open_pairs), 1 << 16):
                at = open_pairs[k : k + (1 << 16)]
                sure[at] = np.einsum("ij,ij->i", a[i + rows[at]], b[j + cols[at]]) >= threshold
            yield i + rows[sure], j + cols[sure]


def _spanning(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Links between rows reduced to at most one per row, with the same connections."""
    label = np.arange(len(ids))
    while len(links):
        low = np.minimum(label[links[:, 0]], label[links[:, 1]])
        before = label.copy()
        np.minimum.at(label, label[links[:, 0]], low)
        np.minimum.at(label, label[links[:, 1]], low)
        label = label[label]
        if (label == before).all() and (label[links[:, 0]] == label[links[:, 1]]).all():
            break
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return np.column_stack([ids[moved], ids[label[moved]]])


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all pairs with a cosine of at least ``threshold``; a row per vector.

    Returns the id column, n_links (other vectors linked directly), component_id
    (smallest id reachable by links) and kept (that id is its own). Vectors that are
    NULL, empty, zero or hold NULL or non-finite components link with nothing, nor do
    vectors of different lengths. Ids are whole numbers and must be unique.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    sound = F.expr("size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0)")
    good = rows.where(sound)
    groups = written(good.groupBy("v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors").withColumn("size", F.size("v"))

    sizes = {r["size"]: r["n"] for r in groups.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    pivots = {}  # one per block's worth of vectors
    for size, n in sizes.items():
        wanted = -(-n // BLOCK)
        sample = groups.where(F.col("size") == size).orderBy(F.xxhash64("first"), "first").limit(wanted).select("v").toArrow()
        pivots[size] = _unit(sample.column("v"))
    shared = groups.sparkSession.sparkContext.broadcast(pivots)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(3).to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                nearest = (_unit(part.column(0)) @ shared.value[int(size)].T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(nearest.astype(np.int64))], ["v", "first", "copies", "size", "cell"])

    dealt = groups.mapInArrow(deal, f"v {groups.schema['v'].dataType.simpleString()}, first long, copies long, size int, cell long")
    dealt = written(dealt, "dealt-vectors")
    # a crowded cell is split, so no block grows with the data
    crowd = dealt.groupBy("size", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    blocks = dealt.join(F.broadcast(crowd), ["size", "cell"]).withColumn("part", F.pmod(F.xxhash64("first"), "parts"))

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        size, cell, part = (x.as_py() for x in key)
        x = _unit(table.column("v"))
        reach = float(np.arccos(np.clip((x @ shared.value[size][cell]).min(), -1, 1)))
        payload = [pa.array([table.column(c).to_numpy().astype("<i8").tobytes()], pa.binary()) for c in ("first", "copies")]
        return pa.table({"size": pa.array([size], pa.int32()), "cell": [cell], "part": pa.array([part], pa.int64()), "reach": [reach], "ids": payload[0], "copies": payload[1], "x": pa.array([x.astype("<f8").tobytes()], pa.binary())})

    kept = written(
        blocks.groupBy("size", "cell", "part").applyInArrow(gather, "size int, cell long, part long, reach double, ids binary, copies binary, x binary"), "vector-blocks"
    )
    outline = kept.select("size", "cell", "part", "reach").toPandas()  # a row per block
    frame = groups.sparkSession.sparkContext.broadcast({s: g.reset_index(drop=True) for s, g in outline.groupby("size")})
    widest = float(np.arccos(threshold)) + 1e-6

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                other, centres = frame.value[row["size"]], shared.value[row["size"]]
                angles = np.arccos(np.clip(centres[other["cell"]] @ centres[row["cell"]], -1, 1))
                later = (other["cell"] > row["cell"]) | ((other["cell"] == row["cell"]) & (other["part"] >= row["part"]))
                near = other[later & ((angles <= row["reach"] + other["reach"] + widest) | (other["cell"] == row["cell"]))]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([row[c]] * len(near), t) for c, t in (("size", pa.int32()), ("cell", pa.int64()), ("part", pa.int64()))), pa.array(near["cell"].to_numpy()), pa.array(near["part"].to_numpy())],
                    ["size", "cell", "part", "cell2", "part2"],
                )

    pairs = kept.select("size", "cell", "part", "reach").mapInArrow(partners, "size int, cell long, part long, cell2 long, part2 long")
    right = kept.select("size", F.col("cell").alias("cell2"), F.col("part").alias("part2"), F.col("ids").alias("ids2"), F.col("copies").alias("copies2"), F.col("x").alias("x2"))
    both = pairs.join(kept.drop("reach"), ["size", "cell", "part"]).join(right, ["size", "cell2", "part2"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = {c: batch.column(c)[n].as_py() for c in ("size", "ids", "copies", "x", "ids2", "copies2", "x2")}
                ids, ids2 = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["ids2"], "<i8")
                copies, copies2 = np.frombuffer(row["copies"], "<i8"), np.frombuffer(row["copies2"], "<i8")
                a, b = (np.frombuffer(row[c], "<f8").reshape(-1, row["size"]) for c in ("x", "x2"))
                same = row["ids"] == row["ids2"]
                every = ids if same else np.concatenate([ids, ids2])
                links, spans = np.zeros(len(every), np.int64), []
                for rows, cols in close_pairs(a, b, threshold):
                    if same:
                        rows, cols = rows[rows < cols], cols[rows < cols]
                    at = cols if same else cols + len(ids)
                    np.add.at(links, rows, copies2[cols])
                    np.add.at(links, at, copies[rows])
                    spans.append(np.column_stack([rows, at]))
                joined = _spanning(np.concatenate(spans), every)
                some = np.flatnonzero(links)
                u, v = np.concatenate([every[some], joined[:, 0]]), np.concatenate([every[some], joined[:, 1]])
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v), pa.array(np.concatenate([links[some], np.zeros(len(joined), np.int64)]))], ["u", "v", "n"])

    found = written(both.mapInArrow(compare, "u long, v long, n long"), "vector-links")
    linked = found.groupBy(F.col("u").alias("first")).agg(F.sum("n").alias("others"))
    reached = components(found.where("u <> v")).withColumnRenamed("node", "first")
    verdict = groups.join(linked, "first", "left").join(reached, "first", "left").select(
        F.col("v").alias("of"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    out = good.join(verdict, F.col("v") == F.col("of")).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return out.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
