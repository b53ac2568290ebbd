import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kiln.llm import bpe, packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(5)
    shared = " ".join("".join(rng.choices("abcdeéüß'", k=rng.randint(1, 9))) for _ in range(900))
    texts = [None, "", " ", "\n", "  two  blanks ", "tab\t end\n\n x", "it's <|endoftext|> here <|endoftext|>", "中文没有空格" * 700, "a" * 5000]
    texts += [shared, "x" + shared, "Before it. " + shared[1000:4000] + "\n \n" + shared[2000:], shared, "  a 　b  c\x1c d \x85 e"]
    texts += ["".join(rng.choices([" ", "  ", "\n", "\t", "a", "B1", "don't", "é", "!?", " ", "😀", "7"], k=rng.randint(1, 4000))) for _ in range(60)]
    return texts


def test_encoding_equals_the_tokenizer_and_round_trips(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    expected = Tokenizer.from_file(FILE)
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, FILE).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = expected.encode(text or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(rows[i].ids)).cast("I")) == ids, repr(text)[:60]
        assert rows[i].decoded == expected.decode(ids, skip_special_tokens=False)


def test_shared_passages_give_shared_chunks():
    rng = random.Random(1)
    shared = "".join(rng.choices("abcdefgh ", k=40_000))
    data, ends = bpe.buffers(pa.array([shared, "moved " + shared]))
    raw, at, chunks = data.tobytes(), 0, []
    for cuts in bpe.chunk_ends(data, ends):
        chunks.append({raw[a:b] for a, b in zip([at, *cuts[:-1]], cuts)})
        at = cuts[-1]
    assert len(chunks[0]) > 5
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2


def test_very_long_white_space_equals_the_tokenizer(spark):
    texts = [f"before{x * 1_500_000}after it" for x in (" ", "\t", "\n")] + ["\n \t" * 500_000]
    docs = spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    expected = Tokenizer.from_file(FILE)
    pieces = packing.pack_documents(docs, FILE).select("doc_id", "doc_tokens").distinct().collect()
    rows = {r.doc_id: bytes(r.ids) for r in bpe.encode_documents(docs, FILE).collect()}
    for i, text in enumerate(texts):
        ids = expected.encode(text, add_special_tokens=False).ids
        assert list(memoryview(rows[i]).cast("I")) == ids
        assert {r.doc_tokens for r in pieces if r.doc_id == i} == {len(ids) + 1}


@pytest.mark.parametrize("rows", [0, 3])
def test_digests_of_empty_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame([(1, "same text")] * rows, "doc_id long, text string")
    out = bpe.encoding_digests(docs, FILE).collect()
    assert len(out) == rows and len(set(out)) == min(rows, 1)
