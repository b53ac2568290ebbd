"""Byte-level BPE encoding and decoding that reuses what documents share.

Texts are cut into content-defined chunks: a rolling hash over the last 16 bytes
decides where a chunk ends, so a passage that occurs in many documents gives the
same chunks wherever it stands. A worker encodes a chunk once and keeps it.

A chunk's own encoding is wrong near its edges, as a cut may fall inside a word.
Byte-level BPE never merges across a single blank between two other characters.
So only the ids between the first and the last such blank of a chunk are reused,
and the text around each join, from the last blank of one chunk to the first
blank of the next one, is encoded anew; it grows over whole chunks until both
ends agree. The result equals the encoding of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kiln.llm.words import buffers

CHUNK_BITS = 11  # a chunk ends at one byte in 2,048 on average
CHUNK_LEAST = 256
KEPT_BYTES = 32 << 20

# How byte-level BPE files with their own split rule cut texts before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = re.compile(r"(?<=\S) (?=\S)")


def _fast_tokenizer(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE file in the library that encodes short texts fastest."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    others = [x for x in range(256) if x not in plain]
    byte_of = {chr(x): x for x in plain} | {chr(256 + n): x for n, x in enumerate(others)}
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    ranks = {bytes(map(byte_of.get, token)): n for token, n in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Bpe:
    """A byte-level BPE file; ids are little-endian unsigned 32-bit integers in bytes.

    The file's special tokens are recognised in texts.
    """

    def __init__(self, path: str):
        self.path = path
        self.tokenizer = _fast_tokenizer(path)

    @cached_property
    def patient(self) -> Tokenizer:
        """The file in a slower library, which takes white space of any length."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> bytes:
        try:
            ids = self.tokenizer.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of about a million white-space characters exhausts the split rule's stack
            ids = np.array(self.patient.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode_bytes(memoryview(ids).cast("I").tolist()).decode(errors="replace")


def chunk_ends(data: np.ndarray, ends: np.ndarray) -> Iterator[list[int]]:
    """For each text, the byte positions where its chunks end; no character is cut."""
    table = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
    marks = []
    for at in range(0, len(data), 1 << 18):
        begin = max(0, at - 16)
        rolled, width = table[data[begin : at + (1 << 18)]], 1
        while width < 16:  # doubles the hashed window: 1, 2, 4, 8, 16 bytes
            rolled[width:] = rolled[width:] + rolled[:-width] * np.uint32(pow(0x01000193, width, 1 << 32))
            width *= 2
        hits = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + begin
        marks.append(hits[hits >= at])
    marks = np.concatenate(marks) if marks else np.zeros(0, np.int64)
    marks = marks[(data[marks] & 0xC0) != 0x80]  # cut before a character's first byte
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        cuts, last = [], start
        for mark in marks[np.searchsorted(marks, start) : np.searchsorted(marks, end)].tolist():
            if mark - last >= CHUNK_LEAST:
                cuts.append(mark)
                last = mark
        yield [*cuts, end]


class ChunkEncoder:
    """Encodes whole texts through kept chunks and repaired joins."""

    def __init__(self, path: str):
        self.bpe = Bpe(path)
        self.kept: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.size = 0

    def _learn(self, chunks: set[bytes]) -> None:
        new = [x for x in chunks if x not in self.kept]
        if self.size > KEPT_BYTES:
            self.kept.clear()
            self.size, new = 0, list(chunks)
        heads, middles, tails = [], [], []
        for text in (x.decode() for x in new):
            first = _BLANK.search(text)
            if first is None:
                heads.append(text)
                middles.append("")
                tails.append(None)
                continue
            last = text.rfind(" ", first.start())
            while not _BLANK.match(text, last):
                last = text.rfind(" ", first.start(), last)
            heads.append(text[: first.start()])
            middles.append(text[first.start() : last])
            tails.append(text[last:])
        for key, head, middle, tail in zip(new, heads, map(self.bpe.encode, middles), tails):
            self.kept[key] = (head, None if tail is None else middle, tail or "")
            self.size += 4 * len(key)

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text."""
        data, ends = buffers(column)
        raw, texts, at = data.tobytes(), [], 0
        for cuts in chunk_ends(data, ends):
            texts.append([raw[a:b] for a, b in zip([at, *cuts[:-1]], cuts)])
            at = cuts[-1]
        for some in _by_bytes(texts, 4 << 20):
            self._learn({x for chunks in some for x in chunks})
            joins, plans = [], []
            for chunks in some:
                plan, open_text = [], ""
                for chunk in chunks:
                    head, middle, tail = self.kept[chunk]
                    open_text += head
                    if middle is not None:
                        plan += [len(joins), middle]
                        joins.append(open_text)
                        open_text = tail
                plan.append(len(joins))
                joins.append(open_text)
                plans.append(plan)
            repaired = [self.bpe.encode(x) for x in joins]
            yield from (b"".join([repaired[x] if isinstance(x, int) else x for x in plan]) for plan in plans)


def _by_bytes(texts: list[list[bytes]], most: int) -> Iterator[list[list[bytes]]]:
    some, size = [], 0
    for chunks in texts:
        some.append(chunks)
        size += sum(map(len, chunks))
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its BPE ids and the text they decode to.

    Returns the id column, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. NULL texts count as empty and give no ids. Other columns of
    ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file)
        for batch in batches:
            rows, size, first = [], 0, 0
            for n, ids in enumerate(encoder.encode(batch.column(1)), 1):
                rows.append((ids, encoder.bpe.decode(ids)))
                size += len(ids)
                if size > 16 << 20 or n == batch.num_rows:
                    both = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.binary(), pa.string()))]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:n], *both], ["id", "ids", "decoded"])
                    rows, size, first = [], 0, n

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of ids and SHA-256 digests of its ids and decoded text.

    The same encoding as ``encode_documents``, hashed where it is made, so that
    neither ids nor texts leave the worker.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for ids in encoder.encode(batch.column(1)):
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(encoder.bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
