import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from kiln.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int")
    return packing.pack_documents(docs, FILE, **options).collect()


def test_every_id_lies_in_one_piece_and_sequences_have_no_gap(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    words = ["alpha", "beta", "gamma delta", "ß", "\n\n", "!"]
    rows = [(i, " ".join(words[(i * j) % 6] for j in range(i % 97 * 5)), "hot" if i % 3 else f"s{i % 7}", 1) for i in range(400)]
    rows += [(1000, None, None, 1), (1001, "", "s1", None), (1002, "long " * 30_000, None, 0)]
    pieces = packed(spark, rows)
    expected, by_doc, by_sequence = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        ids = expected.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        assert b"".join(bytes(p.ids) for p in own) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in own} == {len(ids)}
    short = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        assert own[-1].offset + own[-1].length <= 2048
        short += own[-1].offset + own[-1].length < 2048
    assert short <= len({k >> 32 for k in by_sequence})


def test_windows_keep_the_target_mix(spark):
    rows = [(i, "one two three " * 200, "a" if i % 4 else "b", 0) for i in range(200)]
    shares = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double")
    pieces = packed(spark, rows, shares=shares)
    last_b = max(p.sequence_id for p in pieces if p.source == "b")
    early = [p for p in pieces if p.sequence_id < last_b - 1]
    share = sum(p.length for p in early if p.source == "b") / sum(p.length for p in early)
    assert abs(share - 0.5) < 0.03


def test_empty_table_and_repeated_rows(spark):
    assert packed(spark, []) == []
    twice = packed(spark, [(7, "same", "x", 0)] * 2)
    assert len(twice) == 2 and len({p.offset for p in twice}) == 2


def test_texts_of_a_table_in_one_part_are_encoded_by_many_tasks(spark):
    docs = spark.range(100).coalesce(1).selectExpr("id AS doc_id", "repeat('one two ', 50) AS text", "'a' AS source")
    plan = packing.pack_documents(docs, FILE)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan  # Python runs only behind the shuffle
