import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from kiln.llm import exact, fuse, jobs


def test_filter_has_no_false_negative_and_few_false_positives():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 100, 5_000, 200_000):
        keys = rng.integers(0, 1 << 63, n).astype(np.uint64)
        built = fuse.build(keys)
        assert fuse.probe(built, keys).all()
        assert fuse.probe(built, rng.integers(0, 1 << 63, 20_000).astype(np.uint64)).mean() < 0.01
    assert len(built) < 1.3 * n


def test_groups_match_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact, "SHARD_DIGESTS", 50)
    rng = random.Random(2)
    texts = [None, "", " ", "É", "é", "Same Text", "same text", "same  text", "x" * 300_000, "X" * 300_000]
    rows = [(i, rng.choice(texts) if i % 3 else f"own {i}", "clash") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    out = {r.doc_id: r for r in exact.deduplicate_batch(docs.where("doc_id > 150"), docs.where("doc_id <= 150")).collect()}
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(i)
    assert len(out) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(out[i]) == (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())


def test_rows_without_an_id_stay_in_the_result(spark, scratch_dir):
    rows = [(None, "a"), (None, "own"), (1, "b"), (8, "A"), (9, "c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in jobs.exact_duplicates(spark, scratch_dir).collect()}
    assert found == {(None, 8, 2, False), (None, None, 1, True), (1, 1, 1, True), (8, 8, 2, True), (9, 9, 1, True)}


def test_empty_sides(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A")], "doc_id long, text string")
    none = docs.where("doc_id > 9")
    assert exact.deduplicate_batch(none, none).collect() == []
    for old, new in ((docs, none), (none, docs)):
        assert {(r.doc_id, r.keep_id, r.group_size) for r in exact.deduplicate_batch(old, new).collect()} == {(1, 2, 2), (2, 2, 2)}
