import hashlib
import random

import zstandard

from kiln.llm import fim

unpack = zstandard.ZstdDecompressor().decompress


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(doc_id, text):
    """The row a document gets, by a plain reading of the forms."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(text), form, a, b - a, sha(output), sha(text)


def test_rows_match_a_plain_reading_whatever_the_frame_size(spark, monkeypatch):
    rng = random.Random(4)
    letters = ["a", "é", "日", "😀", "<", "P", "S", "M", ">", "\n", "\0"]
    texts = [None, "", "x", "a<P>b", "<M", "<<S", "S>>"] + ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(250)] + ["é😀 " * 60_000]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (7, "same id again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    want = sorted(((i, *plain(i, t)) for i, t, _ in rows), key=str)
    for units in (5, 1 << 16):
        monkeypatch.setattr(fim, "FRAME_UNITS", units)
        few = docs if units > 5 else docs.where("length(text) < 1000 OR text IS NULL")
        found = sorted((tuple(r) for r in fim.text_digests(fim.rearrange(fim.stored(few))).collect()), key=str)
        assert found == [w for w in want if units > 5 or w[1] < 1000]
    assert fim.text_digests(fim.rearrange(fim.stored(docs.where("false")))).collect() == []


def test_frames_that_are_not_cut_move_unopened(monkeypatch):
    monkeypatch.setattr(fim, "FRAME_UNITS", 4)
    pack = zstandard.ZstdCompressor().compress
    frames = fim.pack(iter(["abcdefgh", "ijklm"]), pack)
    assert [f["end"] for f in frames] == [4, 8, 12, 13]
    opened = []
    pieces = list(fim.read(frames, 2, 12, lambda data: opened.append(data) or unpack(data), whole=True))
    assert pieces[0] == "cd" and [p[0] for p in pieces[1:]] == [4, 4] and len(opened) == 1
    assert "".join(fim.read(frames, 3, 9, unpack)) == "defghi"


def test_another_seed_gives_other_cuts(spark):
    store = fim.stored(spark.createDataFrame([(i, "some longer text") for i in range(50)], "doc_id long, text string"))
    cuts = [[tuple(r) for r in fim.rearrange(store, seed=s).select("doc_id", "prefix_chars").collect()] for s in (1, 1, 2)]
    assert cuts[0] == cuts[1] != cuts[2]
