"""Rearranging documents for infilling, on texts stored as seekable compressed frames.

A stored text is a list of independent zstandard frames, each with the number of code
points up to its end. Training samples with other cuts are made from the same store:
only the frames in which a text is cut are opened, all others are moved as they are. The
result has the same form, so a text of any length is read frame by frame.

Forms: ``psm`` is <P>prefix<S>suffix<M>middle, ``spm`` is <S>suffix<P>prefix<M>middle,
``plain`` the text itself. Texts that hold one of the marks always stay plain.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAME_UNITS = 1 << 16
PLAIN_SHARE, SPM_SHARE = 10, 20  # percent of all documents; percent of the rearranged ones
LEVEL = 1

FRAMES = "array<struct<end: bigint, data: binary>>"
_FRAMES = pa.list_(pa.struct([("end", pa.int64()), ("data", pa.binary())]))
Frames = list[dict]


def pack(pieces: Iterator[str | tuple[int, bytes]], compress: Callable[[bytes], bytes]) -> Frames:
    """Frames of strings and finished frames (code points, data) in their order; neighbouring strings share frames."""
    frames: Frames = []
    open_texts: list[str] = []

    def close(least: int) -> None:
        while open_texts and sum(map(len, open_texts)) >= least:
            text = "".join(open_texts)
            open_texts[:] = [text[FRAME_UNITS:]] if len(text) > FRAME_UNITS else []
            part = text[:FRAME_UNITS]
            frames.append({"end": (frames[-1]["end"] if frames else 0) + len(part), "data": compress(part.encode())})

    for piece in pieces:
        if isinstance(piece, str):
            if piece:
                open_texts.append(piece)
                close(FRAME_UNITS)
        else:
            close(1)
            frames.append({"end": (frames[-1]["end"] if frames else 0) + piece[0], "data": piece[1]})
    close(1)
    return frames


def read(frames: Frames, start: int, end: int, decompress: Callable[[bytes], bytes], whole: bool = False) -> Iterator[str | tuple[int, bytes]]:
    """The code points from ``start`` up to ``end``; with ``whole``, frames inside are given unopened."""
    at = bisect_right(frames, start, key=lambda f: f["end"])
    begin = frames[at - 1]["end"] if at else 0
    while begin < end:
        frame = frames[at]
        if whole and start <= begin and frame["end"] <= end:
            yield frame["end"] - begin, frame["data"]
        else:
            yield decompress(frame["data"]).decode()[max(start - begin, 0) : end - begin]
        begin, at = frame["end"], at + 1


def stored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The store of ``docs``: the id column, n (code points), marked (does the text hold a mark?) and frames.

    A NULL text counts as empty. Other columns are left out.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            lengths, frames = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                lengths.append(len(text))
                frames.append(pack((text[i : i + FRAME_UNITS] for i in range(0, len(text), FRAME_UNITS)), write))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), batch.column(2), pa.array(frames, _FRAMES)], ["id", "n", "marked", "frames"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), text, marked)
    return rows.mapInArrow(compress, f"id {kind}, n long, marked boolean, frames {FRAMES}").withColumnRenamed("id", id_col)


def _draw(id_col: str, seed: int, group: int) -> Column:
    """An unsigned 32-bit number drawn for each document, the same at every run with this seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def rearrange(store: DataFrame, id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """Every stored document in its form: the id column, n, form, prefix_chars, middle_chars and output (frames).

    Two cuts are drawn evenly from all places between code points; ``seed`` changes cuts and forms.
    The lengths are NULL where the form is plain.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, decompress = zstandard.ZstdCompressor(level=LEVEL).compress, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for n, form, first, second, frames in zip(*(batch.column(i) for i in (1, 2, 3, 4, 5))):
                n, form, frames = n.as_py(), form.as_py(), frames.as_py()
                if form == "plain":
                    out.append(frames)
                    continue
                a = first.as_py()
                b = a + second.as_py()
                spans = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, n)}
                pieces = (piece for mark in ORDERS[form] for piece in (mark, *read(frames, *spans[mark], decompress, whole=True)))
                out.append(pack(pieces, compress))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(out, _FRAMES)], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    h = [_draw(id_col, seed, group) for group in range(4)]
    plain = (F.col("n") == 0) | F.col("marked") | (h[2] % 100 >= 100 - PLAIN_SHARE)
    form = F.when(plain, "plain").when(h[3] % 100 < SPM_SHARE, "spm").otherwise("psm")
    cuts = [h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)]
    rows = store.select(F.col(id_col), "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"), "frames")
    lengths = [F.when(F.col("form") != "plain", x) for x in (F.col("a"), F.col("b") - F.col("a"))]
    kind = store.schema[id_col].dataType.simpleString()
    out = rows.select(id_col, "n", "form", *lengths, "frames").mapInArrow(arrange, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output {FRAMES}")
    return out.withColumnRenamed("id", id_col)


def restore(form: str, output: Frames, decompress: Callable[[bytes], bytes]) -> Iterator[str]:
    """The original text, piece by piece, from nothing but its form and output."""
    end = output[-1]["end"] if output else 0
    if form == "plain":
        yield from read(output, 0, end, decompress)
        return
    order = ORDERS[form]
    places, at, tail = [], 0, ""
    for piece in read(output, 0, end, decompress):
        text = tail + piece
        start = 0
        while len(places) < 3 and (found := text.find(order[len(places)], start)) >= 0:
            places.append(at - len(tail) + found)
            start = found + len(PREFIX)
        at += len(piece)
        tail = text[start:][-(len(PREFIX) - 1) :]
    spans = {mark: (place + len(mark), stop) for mark, place, stop in zip(order, places, [*places[1:], end])}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from read(output, *spans[mark], decompress)


def text_digests(arranged: DataFrame) -> DataFrame:
    """``arranged`` with SHA-256 digests of output and of the text restored from it, in place of the output itself."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            outputs, texts = [], []
            for form, frames in zip(batch.column("form"), batch.column("output")):
                frames = frames.as_py()
                output, text = hashlib.sha256(), hashlib.sha256()
                for frame in frames:
                    output.update(decompress(frame["data"]))
                for piece in restore(form.as_py(), frames, decompress):
                    text.update(piece.encode())
                outputs.append(output.hexdigest())
                texts.append(text.hexdigest())
            kept = [c for name, c in zip(batch.schema.names, batch.columns) if name != "output"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(outputs, pa.string()), pa.array(texts, pa.string())], [*(n for n in batch.schema.names if n != "output"), "output_sha256", "restored_sha256"])

    schema = arranged.drop("output").withColumns({"output_sha256": F.lit(""), "restored_sha256": F.lit("")}).schema
    return arranged.mapInArrow(digest, schema)
