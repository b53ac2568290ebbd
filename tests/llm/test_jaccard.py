import random
import re

import numpy as np
import pytest

from kiln.llm import jaccard


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=75):
    sets = {i: shingles(t) for i, t, *_ in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 2)] = [f"e{rng.random()}"] * rng.randint(0, 2)
    return words


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", " \n", "one", "One", "one two three", "one two three four five", "one two three four five six", "é É", "word " * 50_000]
    for size in (5, 6, 7, 8, 9, 11, 14, 20, 40, 90, 200, 700):
        for _ in range(6):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            texts += [" ".join(edited(rng, base, rng.randint(0, max(1, size // 30)))) for _ in range(6)]
            texts.append(" ".join(base[: size // 2] + passage + base[size // 2 :]))
    texts += [" ".join(passage + [f"own{n}-{i}" for i in range(30)]) for n in range(60)]
    rng.shuffle(texts)
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    out = jaccard.near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(rows)


@pytest.mark.parametrize("percent", [75, 90])
def test_index_never_misses_a_linked_pair(percent):
    rng = np.random.default_rng(6)
    for _ in range(3000):
        size = int(rng.integers(1, 60))
        small = rng.integers(0, 1 << 63, size).astype(np.uint64)
        out = int(rng.integers(0, size // 4 + 1))
        more = rng.integers(0, 1 << 63, int(rng.integers(0, size // 3 + 1))).astype(np.uint64)
        a, b = np.unique(small), np.unique(np.concatenate([small[out:], more]))
        common = len(np.intersect1d(a, b))
        entries, owners = jaccard.index_entries([a, b], percent)
        if common and 100 * common >= percent * (len(a) + len(b) - common):
            assert len(np.intersect1d(entries[owners == 0], entries[owners == 1]))
            assert jaccard._maybe_close(jaccard._bit_map(a), jaccard._bit_map(b), len(a) + len(b), percent)


def test_empty_table(spark):
    assert jaccard.near_duplicate_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bit_maps_go_once_to_groups_that_overlap(spark):
    nodes = spark.createDataFrame([(k, 9, bytes([k])) for k in range(1, 7)], "key long, n long, bits binary")
    groups = [[(1, 1), (2, 1), (3, 3)], [(1, 1), (3, 3), (4, 4)], [(4, 4), (5, 5), (6, 5)]]
    found = jaccard._by_hub(spark.createDataFrame([(x,) for x in groups], "members array<struct<key long, component long>>"), nodes).collect()
    assert sorted((sorted(tuple(m) for m in r.members), sorted(r.groups)) for r in found) == [
        ([(1, 1, 9, b"\1"), (2, 1, 9, b"\2"), (3, 3, 9, b"\3"), (4, 4, 9, b"\4")], [[1, 2, 3], [1, 3, 4]]),
        ([(4, 4, 9, b"\4"), (5, 5, 9, b"\5"), (6, 5, 9, b"\6")], [[4, 5, 6]]),
    ]
