import random
import re

from kiln.llm import leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=leaks.WINDOW):
    """(words, hit words, items) by looking for each window at each place."""
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[i : i + size]:
                    hit.update(range(at, at + size))
                    names.add(name)
    return len(doc), sorted(hit), sorted(names)


def made_up(rng):
    pick = lambda n: [rng.choice(["a", "b", "Ça", "d9", "E"]) for _ in range(n)]
    items = [(str(i), " ".join(pick(rng.choice([0, 1, 4, 9, 10, 14, 40])))) for i in range(8)] + [("0", "same id"), ("odd", None), ("odd", "!?")]
    texts = [None, "", " .\n", "word", "a" * 3_000]
    for _ in range(60):
        item = rng.choice(items)[1] or ""
        texts.append(rng.choice([" ", ", ", "\n"]).join([*pick(rng.randint(0, 12)), item.upper(), rng.choice(["", "zz"]), *pick(rng.randint(0, 12))]))
    return items, texts


def test_automaton_finds_what_a_search_for_each_window_finds(monkeypatch):
    for size in (1, 7, 1 << 20):
        monkeypatch.setattr(leaks, "SLICE_BYTES", size)
        for seed in range(25):
            items, texts = made_up(random.Random(seed))
            automaton = leaks.Automaton([(name, [w.encode() for w in words(text)]) for name, text in items], 5)
            for text in texts:
                n, spans, names = automaton.scan((text or "").encode())
                assert (n, [i for a, b in spans for i in range(a, b)], sorted(names)) == plain(text, items, 5)


def test_find_leaks_in_blocks_and_pieces(spark, monkeypatch):
    items, texts = made_up(random.Random(3))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, hits long")
    want = sorted((i // 2, *plain(t, items)) for i, t in enumerate(texts))
    for block, piece in ((1 << 18, 1 << 14), (40, 3)):
        monkeypatch.setattr(leaks, "BLOCK_WORDS", block)
        monkeypatch.setattr(leaks, "PIECE_WORDS", piece)
        found = leaks.find_leaks(docs, benchmark).collect()
        assert sorted((r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in found) == want
    nothing = leaks.find_leaks(docs, benchmark.where("false")).collect()
    assert len(nothing) == len(texts) and not any(r.spans for r in nothing)
    assert leaks.find_leaks(docs.where("false"), benchmark).collect() == []


def test_passages_are_cut_and_mostly_copied_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    more = "und dann kam noch sehr viel eigener Text dazu, é."
    rows = [(1, f"Vorher: {item.title()}! {more} {more}", "x"), (2, item, "x"), (3, more, "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    cleaned = leaks.without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: f"Vorher: ! {more} {more}", 3: more, 4: None, 5: ""}
