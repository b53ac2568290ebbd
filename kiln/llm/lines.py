"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

A line's tokens are its runs of five words, ordered by how rare they are in the
corpus. Lines with a Jaccard similarity of 0.75 share one of the first quarter of
their tokens, so only these are compared, and only where the places and the numbers of
tokens allow that similarity. They travel packed, many to a row, and most meet no other
line. Parities of all tokens, 128 bits a line, then rule out pairs that only share a
phrase; what is left is decided on all tokens. Arrow batches are turned into tokens
inside tasks; lines are joined and grouped by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.common import free_name, likely_among, written
from kiln.llm.words import mix, shingle_hashes, word_hashes

PERCENT = 75
FREQUENCY_SLOTS = 1 << 16  # counters of the token frequency table, whatever the corpus
TEXTS_AT_ONCE = 500
BUCKET_TOKENS = 1 << 19  # of all lines; about a quarter of them are compared
_WORD_STEP = np.uint64(0x9FB21C651E98DF25)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lines of some texts, and for each line its text's row and its number there."""
    parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return parts.flatten(), rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _line_keys(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each line's whole sequence of words; 0 for lines without words."""
    keys = np.zeros(len(counts), np.uint64)
    filled = counts > 0
    if filled.any():
        starts = np.cumsum(counts) - counts
        steps = np.cumprod(np.full(int(counts.max()), _WORD_STEP), dtype=np.uint64)
        sums = np.add.reduceat(words * steps[np.arange(len(words)) - np.repeat(starts, counts)], starts[filled])
        keys[filled] = mix(sums + counts[filled].astype(np.uint64))
    return keys


def _token_counts(docs: DataFrame) -> np.ndarray:
    """How often the tokens of each slot occur in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                words, _, counts = word_hashes(_split(batch.column(0)[at : at + TEXTS_AT_ONCE])[0])
                tokens, _ = shingle_hashes(words, counts)
                total += np.bincount((tokens % np.uint64(FREQUENCY_SLOTS)).astype(np.int64), minlength=FREQUENCY_SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FREQUENCY_SLOTS)), pa.array(total)], ["slot", "n"])

    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for row in docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row.slot] = row.n
    return counts


def _ordered_tokens(lines: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key of each line, distinct tokens of all lines in turn with rare ones first, tokens per line)."""
    words, _, counts = word_hashes(lines)
    tokens, sizes = shingle_hashes(words, counts)
    of = np.repeat(np.arange(len(sizes)), sizes)
    tokens = (rarity[(tokens % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)] << np.uint64(57)) | (tokens >> np.uint64(7))
    order = np.lexsort((tokens, of))
    tokens, of = tokens[order], of[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (of[1:] != of[:-1])
    return _line_keys(words, counts), tokens[new].astype(np.int64), np.bincount(of[new], minlength=len(sizes))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _parities(tokens: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit maps of each line's tokens; those of two lines differ in no more bits than the lines in tokens."""
    maps, filled = [], sizes > 0
    bits = mix(tokens.astype(np.uint64))
    for half in range(2):
        own = np.where(bits >> np.uint64(63) == half, np.uint64(1) << (bits & np.uint64(63)), np.uint64(0))
        found = np.zeros(len(sizes), np.uint64)
        if filled.any():
            found[filled] = np.bitwise_xor.reduceat(own, (np.cumsum(sizes) - sizes)[filled])
        maps.append(found.astype(np.int64))
    return maps


def _signatures(docs: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """(id, no, key, n, low, high, prefix) of every line that has words: the number of its tokens, their parities and the rarest of them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                lines, rows, numbers = _split(part.column(1))
                keys, tokens, n = _ordered_tokens(lines, rarity)
                kept = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                at = np.arange(len(tokens)) - np.repeat(np.cumsum(n) - n, n)
                prefix = _lists(tokens[at < np.repeat(kept, n)], kept)
                columns = [part.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(keys.astype(np.int64)), pa.array(n, pa.int32()), *map(pa.array, _parities(tokens, n)), prefix]
                yield pa.RecordBatch.from_arrays(columns, ["id", "no", "key", "n", "low", "high", "prefix"]).filter(pa.array(n > 0))

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(sign, f"id {kind}, no int, key long, n int, low long, high long, prefix array<long>")


def _shared_tokens(lines: DataFrame, buckets: int) -> DataFrame:
    """(token, id, no, n, at) of the prefix tokens that more than one line has."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")  # neighbours compress well
            sizes = batch.column("prefix").value_lengths().to_numpy()
            tokens = mix(batch.column("prefix").flatten().to_numpy().astype(np.uint64))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bucket = ((tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            begins = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            ends = np.append(begins[1:], len(order))
            ids = pa.ListArray.from_arrays(pa.array(np.append(begins, len(order)), pa.int32()), batch.column("id").take(pa.array(rows[order])))
            numbers = [x[order].astype("<u4") for x in (batch.column("no").to_numpy()[rows], batch.column("n").to_numpy()[rows], at, tokens & np.uint64(0xFFFFFFFF))]
            packed = [pa.array([x[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(begins, ends)], pa.binary()) for x in numbers]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][begins]), ids, *packed], ["bucket", "ids", "no", "n", "at", "token"])

    def match(table: pa.Table) -> pa.Table:
        unpack = lambda name: np.concatenate([np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for x in table.column(name).to_pylist()])
        tokens = unpack("token")
        order = np.argsort(tokens, kind="stable")
        same = np.diff(tokens[order]) == 0
        order = order[np.append(False, same) | np.append(same, False)]
        ids = pa.chunked_array([x.flatten() for x in table.column("ids").chunks]).take(pa.array(order))
        token = (table.column("bucket")[0].as_py() << 32) + tokens[order].astype(np.int64)
        return pa.table([pa.array(token), ids, *(pa.array(unpack(x)[order].astype(np.int32)) for x in ("no", "n", "at"))], ["token", "id", "no", "n", "at"])

    kind = lines.schema["id"].dataType.simpleString()
    packed = lines.select("id", "no", "n", "prefix").mapInArrow(pack, f"bucket long, ids array<{kind}>, no binary, n binary, at binary, token binary")
    return packed.groupBy("bucket").applyInArrow(match, f"token long, id {kind}, no int, n int, at int")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Lines that match an earlier one; "earlier" goes by document id, then line number.

    Two lines match when they have the same words or when the intersection of their
    tokens is at least ``percent`` of the union. The case of A-Z and the amount of white
    space don't count. Returns the id column, line (from 0), and exact. Blank lines, NULL
    and empty texts never match. Ids should be unique.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = _token_counts(plain)
    # slots as powers of two: a token's rank is short enough to lead its number
    rarity = np.ceil(np.log2(counts + 1)).astype(np.uint64)
    lines = written(_signatures(plain, rarity, percent), "line-signatures")

    # equal lines are one from here on; Spark drops most copies before the shuffle
    by_place = Window.partitionBy("key").orderBy("id", "no")
    firsts = lines.select("id", "no", "key", "n", "prefix").withColumn("copy", F.row_number().over(by_place)).where("copy = 1")
    entries = written(_shared_tokens(firsts, int(counts.sum()) // BUCKET_TOKENS + 1), "token-entries")
    entries = entries.join(lines.select("id", "no", "low", "high"), ["id", "no"])
    line = F.struct("id", "no", "n", "at", "low", "high")
    earliest = F.first(line).over(Window.partitionBy("token").orderBy("id", "no"))
    shared = written(entries.select("token", line.alias("line"), earliest.alias("other")).where("line <> other"), "shared-tokens")

    def possible(a: str, b: str):
        # what is left after the current pair of places can't be more than the shorter rest
        rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
        both = F.col(f"{a}.n") + F.col(f"{b}.n")
        apart = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))
        return (rest * (100 + percent) >= percent * both) & (apart * (100 + percent) <= (100 - percent) * both)

    place: Callable[[str], object] = lambda name: F.struct(f"{name}.id", f"{name}.no").alias(name)
    # the places count from the first shared token on; an earlier shared one gives the pair its own entry
    near = _matching(shared.where(possible("line", "other")).select(place("line"), place("other")).distinct(), plain, percent)

    # lines that the earliest line of their tokens doesn't match may match a later one
    left = shared.select("token", "line", place("line").alias("place")).join(near.select(F.col("line").alias("place")).distinct(), "place", "left_anti")
    others = shared.select("token", F.col("line").alias("other"))
    more = left.join(others, "token").where((place("other") < F.col("place")) & possible("line", "other"))
    more = _matching(more.select(place("line"), place("other")).distinct(), plain, percent)

    found = near.union(more).select("line.id", "line.no").distinct().join(lines.select("id", "no", "key"), ["id", "no"]).select("key", F.lit(True).alias("near"))
    keys = lines.groupBy("key").agg(F.min(F.struct("id", "no")).alias("first"), F.count(F.lit(1)).alias("copies")).join(found, "key", "left").where("copies > 1 OR near")
    later = F.struct("id", "no") != F.col("first")
    return lines.select("id", "no", "key").join(keys, "key").where(later | F.col("near")).select(F.col("id").alias(id_col), F.col("no").alias("line"), later.alias("exact"))


def _token_sets(places: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, no, tokens) of the lines at the given places."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                _, values, sizes = _ordered_tokens(part.column(2), np.zeros(FREQUENCY_SLOTS, np.uint64))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), _lists(values, sizes)], ["id", "no", "tokens"])

    # numbers of lines are short enough to be hashed; texts then needn't be sorted for the join
    wanted = places.groupBy("id").agg(F.collect_list("no").alias("wanted")).hint("shuffle_hash")
    texts = likely_among(docs, places, "id").join(wanted, "id").select("id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("no"))
    kind = docs.schema["id"].dataType.simpleString()
    return written(texts.select("id", "no", F.get("lines", "no").alias("line")).mapInArrow(tokens, f"id {kind}, no int, tokens array<long>"), "line-tokens")


def _matching(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (line, other) of places whose lines are similar enough."""
    pairs = written(pairs, "line-pairs")
    sets = _token_sets(pairs.select("line.*").union(pairs.select("other.*")).distinct(), docs)
    side = lambda name: sets.select(F.struct("id", "no").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    common = F.size(F.array_intersect("line_tokens", "other_tokens"))
    similar = common * 100 >= percent * (F.size("line_tokens") + F.size("other_tokens") - common)
    return written(pairs.join(side("line"), "line").join(side("other"), "other").where(similar).select("line", "other"), "similar-lines")


def without_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the given lines of their texts; all rows and columns stay, whatever their names."""
    of, gone = free_name(docs, "of"), free_name(docs, "gone")
    found = lines.groupBy(F.col(id_col).alias(of)).agg(F.collect_set("line").alias(gone))
    rest = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, n: ~F.array_contains(gone, n)), "\n")
    marked = docs.join(found, F.col(id_col) == F.col(of), "left")
    return marked.withColumn(text_col, F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(rest)).select(*[F.col(f"`{c}`") for c in docs.columns])
