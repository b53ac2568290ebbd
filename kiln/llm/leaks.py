"""Finding and removing benchmark passages in training documents.

Texts are compared by their words: A-Z in lower case, letters, digits and all non-ASCII
characters make words, everything else parts them. All items of a benchmark go into one
suffix automaton. A document's words stream through it, and at each word the automaton
knows the longest run of words ending there that some item has too. Runs of ``window``
words and more are hits, and so are whole items of fewer words.

The benchmark is taken in blocks of bounded size; each is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import lower_ascii, written

WINDOW = 10
BLOCK_WORDS = 1 << 18  # an automaton takes about 500 bytes a word
PIECE_WORDS = 1 << 14
SLICE_BYTES = 1 << 20
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # of lower-cased text
# Every byte of a text as its words need it: A-Z in lower case, a blank for what parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Automaton:
    """Suffix automaton of many word lists; states are numbers, 0 is the empty run of words.

    ``length`` is a state's longest run, ``link`` the state of the longest suffix that occurs elsewhere too.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.edges: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        coded = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._append(last, code)
        # the suffix of ``window`` words of a state's runs belongs to one state among its suffixes
        self.of_window = [0] * len(self.edges)
        for state in sorted(range(1, len(self.edges)), key=self.length.__getitem__):
            up = self.link[state]
            self.of_window[state] = state if self.length[up] < window else self.of_window[up]
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, codes in coded:
            state = 0
            for n, code in enumerate(codes, 1):
                state = self.edges[state][code]
                if n >= window:
                    self.owners.setdefault(self.of_window[state], set()).add(name)
            if 0 < len(codes) < window:
                self.short.setdefault(state, {}).setdefault(len(codes), set()).add(name)
        # the nearest state, itself or a suffix, at which a short item ends
        self.nearest_short = [0] * len(self.edges)
        if self.short:
            for state in sorted(range(1, len(self.edges)), key=self.length.__getitem__):
                self.nearest_short[state] = state if state in self.short else self.nearest_short[self.link[state]]
        self.shortest = min([window, *(n for ends in self.short.values() for n in ends)])

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1

    def _split(self, state: int, code: int) -> int:
        """The state of ``state``'s runs followed by ``code`` and of no longer ones, made if need be."""
        reached = self.edges[state][code]
        if self.length[reached] == self.length[state] + 1:
            return reached
        twin = self._new(self.length[state] + 1, self.link[reached], dict(self.edges[reached]))
        self.link[reached] = twin
        while state >= 0 and self.edges[state].get(code) == reached:
            self.edges[state][code] = twin
            state = self.link[state]
        return twin

    def _append(self, last: int, code: int) -> int:
        if code in self.edges[last]:
            return self._split(last, code)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.edges[last]:
            self.edges[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def scan(self, text: bytes) -> tuple[int, list[list[int]], set[str]]:
        """(words, hit spans [first word, word after the last], names of the items found) of one text."""
        edges, length, link, window, nearest_short = self.edges, self.length, self.link, self.window, self.nearest_short
        spans: list[list[int]] = []
        names: set[str] = set()
        first, state, run = 0, 0, 0
        for words in _words(text):
            codes = np.fromiter(map(self.words.get, words, (-1,) * len(words)), np.int64, len(words))
            # a word that no item has ends every run: only stretches between such words that are long enough, or go on, matter
            ends = np.concatenate([[-1], np.flatnonzero(codes < 0), [len(codes)]])
            wanted = np.diff(ends) > self.shortest
            wanted[[0, -1]] = True
            for stretch in np.flatnonzero(wanted).tolist():
                start, stop = int(ends[stretch]) + 1, int(ends[stretch + 1])
                if start:
                    state, run = 0, 0
                for at, code in enumerate(codes[start:stop].tolist(), first + start + 1):
                    following = edges[state].get(code)
                    while following is None:
                        state = link[state]
                        run = length[state]
                        following = edges[state].get(code)
                    state = following
                    run += 1
                    if run >= window:
                        _add(spans, at - run, at)
                        names |= self.owners[self.of_window[state]]
                    if nearest_short[state]:
                        self._short_items(state, run, at, spans, names)
            if len(codes) and codes[-1] < 0:
                state, run = 0, 0
            first += len(words)
        return first, spans, names

    def _short_items(self, state: int, run: int, at: int, spans: list[list[int]], names: set[str]) -> None:
        while state := self.nearest_short[state]:
            for n, found in self.short[state].items():
                if n <= run:
                    _add(spans, at - n, at)
                    names |= found
            state = self.link[state]


def _add(spans: list[list[int]], start: int, end: int) -> None:
    """Add a span that ends at or after all others, joined with those it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size."""
    text, start = text.translate(WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _item_pieces(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(name, words) of all items; long ones in pieces that overlap by all but one word of a window."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), SEPARATORS), "")
    whole = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"), words.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)), F.lit(PIECE_WORDS))
    return whole.select("name", "words", F.explode(starts).alias("start")).select("name", F.slice("words", F.col("start"), PIECE_WORDS + window - 1).alias("words"))


def _mark(docs: DataFrame, items: DataFrame, item_id: str, item_text: str, text_col: str, window: int, keep_texts: bool) -> DataFrame:
    """(row: the other columns, text, hits: n_words, spans and items) of ``docs``; no text unless it is asked for."""
    pieces = written(_item_pieces(items, item_id, item_text, window), "benchmark-items")
    blocks = (pieces.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS + 1
    kind = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
    rows = docs.select(F.struct(F.lit(0).alias("0"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(f"`{text_col}`").cast("binary").alias("text"), F.lit(None).cast(kind).alias("hits"))
    for block in range(blocks):
        ours = pieces.where(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == block).collect()  # BLOCK_WORDS words on average
        shared = docs.sparkSession.sparkContext.broadcast(Automaton([(r.name, [w.encode() for w in r.words]) for r in ours], window))
        rows = rows.mapInArrow(_scan(shared, keep_texts or block + 1 < blocks), rows.schema)
        if block + 1 < blocks:
            rows = written(rows, "scanned-documents")
    return rows


def _scan(shared, keep_texts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            found = []
            for text, before in zip(batch.column(1), batch.column(2).to_pylist()):
                n, spans, names = automaton.scan(text.as_py() or b"")
                if before:
                    both, spans = sorted([*spans, *([s["start"], s["end"]] for s in before["spans"])], key=lambda s: s[1]), []
                    for span in both:
                        _add(spans, *span)
                    names = names.union(before["items"])
                found.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(names)})
            texts = batch.column(1) if keep_texts else pa.nulls(batch.num_rows, batch.schema.field(1).type)
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(found, batch.schema.field(2).type)], schema=batch.schema)

    return scan


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Per document: the id column, n_words, spans (hit words, from ``start`` up to ``end``) and items (their ids as text, sorted).

    Missing and empty texts have no words; an item without an id is called by an empty name.
    Every row is a document of its own, whatever its id.
    """
    return _mark(docs.select(id_col, text_col), items, item_id, item_text, text_col, window, False).select(F.col(f"row.{id_col}").alias(id_col), "hits.*")


def without_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, most_hit: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut, documents with more than ``most_hit`` of their words hit are left out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(text, spans) for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), batch.column(2)], schema=batch.schema)

    marked = _mark(docs, items, item_id, item_text, text_col, window, True)
    hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = marked.where(hit <= F.lit(most_hit) * F.col("hits.n_words")).select("row", "text", F.col("hits.spans").alias("spans"))
    cleaned = kept.mapInArrow(cut, kept.schema)
    return cleaned.select(*[F.col("text").cast("string").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def _cut(text: bytes | None, spans: list[dict[str, int]]) -> bytes | None:
    if not spans:
        return text
    plain, kept, at, word = text.translate(WORD_BYTES), [], 0, 0
    end = 0
    for span in spans:
        for _ in range(span["start"] - word):
            end = _next_word(plain, end)[1]
        start, end = _next_word(plain, end)
        for _ in range(span["end"] - span["start"] - 1):
            end = _next_word(plain, end)[1]
        kept.append(text[at:start])
        at, word = end, span["end"]
    return b"".join([*kept, text[at:]])


def _next_word(plain: bytes, at: int) -> tuple[int, int]:
    while plain[at] == 32:
        at += 1
    end = plain.find(b" ", at)
    return at, len(plain) if end < 0 else end
