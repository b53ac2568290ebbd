"""Exact Jaccard self-join of documents by word shingles, through partitioned sets.

The universe of shingles is cut by hash into segments. If two sets differ in at most
H shingles, then among more than H segments one is equal in both; among more than
H / 2 segments one differs by at most a single shingle. So each set is indexed by its
segments' contents, or by these and all of them with one shingle deleted. A cost model
picks the way and the number of segments for every band of set sizes.

Sets that share an index entry form a group. As an index has more segments than it
needs, each set leaves its largest groups, such as those around a passage that many
documents quote: a linked pair always keeps a smaller one in common. Groups may still be
large, so their pairs are never listed. First every member is compared with the group's first one. Only members
that then still lie in different components are compared with each other, after a
bit map of each set has ruled out what can't be close. All links are decided on
the exact sets, and no component misses one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.common import written
from kiln.operators.components import components
from kiln.llm.words import distinct_sets, mix, shingle_hashes, word_hashes

PERCENT = 75
SHINGLE = 5
BAND_RATIO = 1.8
BUCKET_SHINGLES = 2 << 20  # whose index entries one task gets
EMPTY_COST = 200.0  # index entries that a comparison through an empty segment is worth


def _most_apart(small: int, percent: int) -> int:
    """Largest symmetric difference of a linked pair whose smaller set has ``small`` elements."""
    large = small * 100 // percent
    return (small + large) * (100 - percent) // (100 + percent)


@lru_cache
def _layout(low: int, high: int, percent: int) -> tuple[int, int, bool]:
    """(H, segments, one-deletion) of the cheapest index for smaller sets of low to high elements."""
    apart, size = _most_apart(high, percent), low
    options = []
    for deletion in (False, True):
        least = apart // 2 + 1 if deletion else apart + 1
        for segments in sorted({least, *(math.ceil(least * x / 10) for x in range(11, 31))}):
            load = size / segments
            empty = math.exp(-load) * (1 + load * deletion)  # too few elements to tell sets apart
            spread = math.sqrt(segments * empty * (1 - empty)) + 1e-9
            room = (segments * (1 - empty) - least + 0.5) / spread
            short = 0.5 * math.erfc(room / math.sqrt(2)) if segments > 1 else 0.0
            entries = segments + size if deletion else segments * (1 - empty)
            options.append((entries + EMPTY_COST * short, segments, deletion))
    _, segments, deletion = min(options)
    return apart, segments, deletion


def _bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, low, high) of each band where a set of this size may meet a partner."""
    found, band, low = [], 0, 1
    while low <= size:
        high = max(low, int(low * BAND_RATIO) - 1)
        if size <= high * 100 // percent:
            found.append((band, low, high))
        band, low = band + 1, high + 1
    return found


_bands_of = lru_cache(maxsize=1 << 16)(_bands)


def index_entries(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries (64-bit) of all sets, and the set of each."""
    entries, owners = [], []
    for row, elements in enumerate(sets):
        if not len(elements):
            continue
        values = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
        for band, low, high in _bands_of(len(elements), percent):
            apart, segments, deletion = _layout(low, high, percent)
            where = ((elements >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)  # ascending, as the set is
            begins = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
            sums, own = np.add.reduceat(values, begins), where[begins]
            if deletion:
                sizes = np.diff(np.append(begins, len(where)))
                rest = np.repeat(sums, sizes) - values
                keep = np.repeat(sizes > 1, sizes)
                telling = 2 * np.count_nonzero(sizes > 1) > apart
                sums, own = np.concatenate([sums, rest[keep]]), np.concatenate([own, where[keep]])
            else:
                telling = len(begins) > apart
            if not telling:  # such a set may agree with another one only where both have next to nothing
                bare = np.setdiff1d(np.arange(segments, dtype=np.uint64), where[begins][sizes > 1] if deletion else where[begins])
                sums, own = np.concatenate([sums, np.zeros(len(bare), np.uint64)]), np.concatenate([own, bare])
            entries.append(mix(sums + mix(own * np.uint64(64) + np.uint64(band))))
            owners.append(np.full(len(own), row))
    if not entries:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(entries), np.concatenate(owners)


def spare_entries(elements: np.ndarray, percent: int) -> int:
    """How many of its index entries, the most frequent first, a set can do without."""
    least = len(elements)
    for _, low, high in _bands_of(len(elements), percent):
        apart, segments, deletion = _layout(low, high, percent)
        where = ((elements >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        own = 1 + int(np.count_nonzero(where[1:] != where[:-1]))
        least = 0 if deletion else min(least, max(0, own - apart - 1))
    return least


def _sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first in range(0, len(texts), 500):
        words, _, counts = word_hashes(texts[first : first + 500])
        yield first, distinct_sets(*shingle_hashes(words, counts, SHINGLE))


def _key(elements: np.ndarray) -> int:
    """One 63-bit number for a whole set."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))], np.uint64))[0] >> np.uint64(1))


def _bit_map(elements: np.ndarray) -> bytes:
    """Parities of the elements' numbers in hashed places; two sets' maps differ in no more bits than the sets in elements."""
    places = 1 << max(8, (len(elements) - 1).bit_length())
    return np.packbits(np.bincount((elements & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1 == 1, bitorder="little").tobytes()


def _maybe_close(a: bytes, b: bytes, sizes: int, percent: int) -> bool:
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    long, short = (a, b) if len(a) > len(b) else (b, a)
    if len(long) != len(short):  # fold the longer map onto the shorter one
        whole, width = int.from_bytes(long, "little"), 8 * len(short)
        x, y = int.from_bytes(short, "little"), 0
        while whole:
            y ^= whole & ((1 << width) - 1)
            whole >>= width
    return (x ^ y).bit_count() * (100 + percent) <= sizes * (100 - percent)


def _open_pairs(maps: list[bytes], parts: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members of different parts that their bit maps don't rule out as linked."""
    widths = np.array([len(x) for x in maps])
    for width in np.unique(widths):
        wide = np.flatnonzero(widths >= width)
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(maps[n], "<u8").reshape(-1, width // 8), axis=0) for n in wide])
        narrow = np.flatnonzero(widths[wide] == width)
        step = max(1, (1 << 19) // folded.size)
        for at in range(0, len(narrow), step):
            own = narrow[at : at + step]
            apart = np.bitwise_count(folded[own, None] ^ folded[None]).sum(axis=2, dtype=np.int64)
            both = sizes[wide[own], None] + sizes[None, wide]
            i, j = np.nonzero((apart * (100 + percent) <= both * (100 - percent)) & (parts[wide[own], None] != parts[None, wide]))
            yield wide[own[i]], wide[j]


def _groups(docs: DataFrame, buckets: int, percent: int) -> DataFrame:
    """(members, entries): sets that share an index entry, by their keys, and how many entries the same sets share."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch.column(0)):
                keys = np.array([_key(x) if len(x) else 0 for x in sets], np.int64)
                _, once = np.unique(keys, return_index=True)
                entries, owners = index_entries([sets[n] for n in once], percent)
                bucket = ((entries >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")  # stays in the order of sets within a bucket
                bucket, owners, short = bucket[order], owners[order], entries[order].astype(np.uint32)
                runs = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (owners[1:] != owners[:-1])])) if len(order) else np.zeros(0, int)
                counts = np.diff(np.append(runs, len(order)))
                firsts = np.flatnonzero(np.concatenate([[True], bucket[runs][1:] != bucket[runs][:-1]])) if len(runs) else np.zeros(0, int)
                ends = np.append(firsts[1:], len(runs))
                rows = [
                    (int(bucket[runs[a]]), keys[once][owners[runs[a:b]]].tobytes(), counts[a:b].astype("<u4").tobytes(), short[runs[a] : runs[a] + counts[a:b].sum()].tobytes())
                    for a, b in zip(firsts, ends)
                ]
                columns = list(zip(*rows)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(x, pa.binary()) for x in columns[1:])], ["bucket", "keys", "counts", "entries"])

    def gather(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        entries, keys = join("entries", "<u4"), np.repeat(join("keys", "<i8"), join("counts", "<u4"))
        order = np.argsort(entries, kind="stable")
        entries, keys = entries[order], keys[order]
        same = entries[1:] == entries[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(entries) else np.zeros(0, bool)
        entries, keys = entries[shared], keys[shared]
        order = np.lexsort((keys, entries))
        entries, keys = entries[order], keys[order]
        fresh = np.concatenate([[True], (entries[1:] != entries[:-1]) | (keys[1:] != keys[:-1])]) if len(entries) else np.zeros(0, bool)
        entries, keys = entries[fresh], keys[fresh]
        begins = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else np.zeros(0, int)
        groups = Counter(keys[a:b].tobytes() for a, b in zip(begins, np.append(begins[1:], len(entries))) if b - a > 1)
        flat = np.frombuffer(b"".join(groups), "<i8")
        offsets = np.cumsum([0, *(len(x) // 8 for x in groups)])
        return pa.table({"members": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)), "entries": pa.array(groups.values(), pa.int64())})

    entries = docs.select("text").mapInArrow(index, "bucket long, keys binary, counts binary, entries binary")
    return entries.groupBy("bucket").applyInArrow(gather, "members array<long>, entries long")


def _without_spare(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Groups without the members that can do without them, the largest groups first."""
    whole = groups.groupBy("members").agg(F.sum("entries").alias("entries"))
    single = whole.select(F.xxhash64("members").alias("group"), F.size("members").alias("crowd"), "entries", F.explode("members").alias("key"))
    largest_first = Window.partitionBy("key").orderBy(F.desc("crowd"), "group").rowsBetween(Window.unboundedPreceding, 0)
    needed = single.join(nodes.select("key", "spare"), "key").withColumn("rank", F.sum("entries").over(largest_first)).where("rank > spare")
    return needed.groupBy("group").agg(F.sort_array(F.collect_list("key")).alias("members")).where(F.size("members") > 1).select("members").distinct()


def _by_hub(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """(members, groups): groups with the same first member together, as keys, and each of their members once, with its bit map.

    Groups of the same sets mostly have the same first one, and bit maps are large.
    """
    groups = groups.select(F.array_min("members.key").alias("hub"), "members")
    single = groups.select("hub", F.inline("members")).distinct().join(nodes.select("key", "n", "bits"), "key")
    members = single.groupBy("hub").agg(F.collect_list(F.struct("key", "component", "n", "bits")).alias("members"))
    return members.join(groups.groupBy("hub").agg(F.collect_list("members.key").alias("groups")), "hub").select("members", "groups")


def near_duplicate_documents(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets' intersection is at least ``percent`` of their union.

    Words are split at ASCII white space with A-Z in lower case; a set holds the
    distinct runs of five words, or the whole text if it is shorter. Returns per row:
    the id column, n_shingles and component_id (the smallest id reachable by links).
    NULL, empty and blank texts have no shingles and link with nothing. Ids are whole
    numbers; rows that repeat an id count as copies of it.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch.column(1)):
                keys = pa.array([_key(x) if len(x) else None for x in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(sets)], pa.array([len(x) for x in sets], pa.int64()), keys, pa.array([_bit_map(x) for x in sets], pa.binary()), pa.array([spare_entries(x, percent) for x in sets], pa.int64())],
                    ["id", "n", "key", "bits", "spare"],
                )

    rows = written(plain.mapInArrow(describe, "id long, n long, key long, bits binary, spare long"), "shingle-sets")
    total = rows.agg(F.sum("n")).first()[0] or 0
    nodes = written(rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("spare").alias("spare")), "distinct-sets")
    shared = written(_groups(plain, total // BUCKET_SHINGLES + 1, percent), "shared-entries")
    groups = written(_without_spare(shared, nodes), "set-groups")

    side = lambda name: nodes.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    stars = groups.select(F.col("members")[0].alias("a"), F.explode(F.slice("members", 2, F.size("members"))).alias("b")).distinct()

    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(x).to_pylist() for x in ("bits_a", "bits_b", "n_a", "n_b")]
            yield batch.select(["a", "b"]).filter(pa.array([_maybe_close(x, y, n + m, percent) for x, y, n, m in zip(*columns)], pa.bool_()))

    first_pairs = written(stars.join(side("b"), "b").join(side("a"), "a").mapInArrow(rule_out, "a long, b long"), "first-pairs")
    links = _verified(first_pairs, nodes, plain, percent)

    # members of a group that no link has joined yet may still link with each other
    joined = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    known = nodes.join(joined, F.col("key") == F.col("node"), "left").select("key", F.coalesce("component", "key").alias("component"))
    unjoined = (
        groups.where(F.size("members") > 2)
        .select(F.xxhash64("members").alias("group"), F.explode("members").alias("key"))
        .join(known, "key")
        .groupBy("group")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.collect_list(F.struct("key", "component")).alias("members"))
        .where("low <> high")
    )
    open_groups = _by_hub(written(unjoined.select("members"), "open-groups"), nodes)

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, groups in zip(*batch.columns):
                keys, parts, sizes = (members.values.field(x).to_numpy() for x in ("key", "component", "n"))
                maps, order = members.values.field("bits").to_pylist(), np.argsort(keys)
                own = [order[np.searchsorted(keys, x.values.to_numpy(), sorter=order)] for x in groups.values]
                if sum(len(x) ** 2 for x in own) > len(keys) ** 2:  # the groups overlap so much that each pair is compared less often at once
                    own = [order]
                found = [np.zeros((2, 0), np.int64)]
                for x in own:
                    found += [np.stack([keys[x[i]], keys[x[j]]]) for i, j in _open_pairs([maps[n] for n in x], parts[x], sizes[x], percent)]
                pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    more = open_groups.mapInArrow(cross, "a long, b long").distinct().join(first_pairs, ["a", "b"], "left_anti")
    more = written(more, "second-pairs")
    if not more.isEmpty():
        links = links.union(_verified(more, nodes, plain, percent))
    ids = nodes.select("key", "first")
    edges = links.join(ids.select(F.col("key").alias("a"), F.col("first").alias("u")), "a").join(ids.select(F.col("key").alias("b"), F.col("first").alias("v")), "b")
    reached = components(edges.select("u", "v"))
    verdict = ids.join(reached, F.col("first") == F.col("node"), "left").select(F.col("key").alias("of"), F.coalesce("component", "first").alias("component"))
    out = rows.join(verdict, F.col("key") == F.col("of"), "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys that really link, decided on the sets of their documents."""
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    # written first: Spark then knows the size and doesn't shuffle all texts for a few wanted ones
    wanted = written(wanted.join(nodes.select("key", "first"), "key"), "wanted-sets")
    texts = wanted.join(docs.withColumnRenamed("id", "first"), "first").dropDuplicates(["key"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(sets)], pa.array([x.tobytes() for x in sets], pa.binary())], ["key", "elements"])

    sets = written(texts.select("key", "text").mapInArrow(collect, "key long, elements binary"), "candidate-sets")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(sets.select(F.col("key").alias("b"), F.col("elements").alias("y")), "b").join(sets.select(F.col("key").alias("a"), F.col("elements").alias("x")), "a")
    return written(both.mapInArrow(decide, "a long, b long"), "set-links")
