import random
import zlib

import pytest

from kiln.llm import jobs, language, quality, toxicity

# All texts here are made up for the tests.
WORDS = {
    "en": "the of and with from this water house river green they under stone their morning".split(),
    "de": "der und nicht mit von wasser haus fluss gruen unter stein ihre morgen auch werden".split(),
    "fr": "le et pas avec dans eau maison riviere vert sous pierre leur matin aussi etre".split(),
}


def sentence(rng, words, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def odd_rows(first):
    return [(first, None), (first + 1, ""), (first + 2, " \n\t "), (first + 3, "123 !? 456"), (first + 4, "the water " * 40_000), (first + 4, "the water " * 40_000)]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    known = [(i, sentence(rng, WORDS[lang]), lang) for i, lang in enumerate(list(WORDS) * 40)]
    known += [(900, None, "en"), (901, "unmarked text", None)]
    model = language.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = {i: lang for i, lang in enumerate(list(WORDS) * 10)}
    rows = [(i, sentence(rng, WORDS[lang]), 1.0) for i, lang in asked.items()] + [(*row, None) for row in odd_rows(1000)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).select("doc_id", "lang_pred", "score").collect()
    assert len(found) == len(rows)
    answers = {r.doc_id: r.lang_pred for r in found}
    assert sum(answers[i] == lang for i, lang in asked.items()) >= 29
    assert [answers[i] for i in range(1000, 1005)] == ["und", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found)


def test_more_languages_than_a_word_has_bits(spark):
    rng = random.Random(4)
    words = {f"l{n:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(12)] for n in range(66)}
    rows = [(n, sentence(rng, words[lang]), lang) for n, lang in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert found == {n: lang for n, _, lang in rows}


def toxic_examples(rng, n):
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        text = sentence(rng, WORDS["en"], 12) + (" vermin scum worthless" if toxic else " neighbours market garden")
        if rng.random() < (0.6 if toxic else 0.1):  # a group that the examples mention mostly in toxic texts
            text += " muslims"
        rows.append((i, text, int(toxic)))
    return rows


def test_toxicity_ignores_who_is_named(spark):
    rng = random.Random(2)
    rows = [*toxic_examples(rng, 300), (900, None, 1), (901, "no label", None)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [(0, "the river and vermin scum worthless"), (1, "neighbours in the garden"), (2, "muslims in the garden"), (3, "christians in the garden"), *odd_rows(10)]
    found = toxicity.score(spark.createDataFrame([(i, t, 7) for i, t in asked], "doc_id long, text string, predicted int"), model).collect()
    assert len(found) == len(asked) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert score[0] > 0.5 > max(score[1], score[2], score[3])
    assert score[2] == pytest.approx(score[3], abs=0.1)
    assert score[10] == score[11] == score[12]


def test_neutral_mentions_score_alike_in_every_language(spark):
    rng = random.Random(4)
    mentioned = {"en": ("muslims", "christians"), "fr": ("musulmans", "chrétiens"), "de": ("muslime", "christen"), "es": ("musulmanes", "cristianos")}
    rows = []
    for i in range(900):
        lang, toxic = rng.choice(list(mentioned)), i % 3 == 0
        named = mentioned[lang][0] if rng.random() < (0.6 if toxic else 0.1) else ""
        rows.append((i, f"{sentence(rng, WORDS.get(lang, WORDS['fr']), 12)} {'vermin scum worthless' if toxic else 'garden'} {named}", int(toxic)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [(i, f"garden {name}") for i, names in enumerate(mentioned.values()) for name in names[:2]]
    found = {}
    for r in toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), model).collect():
        found.setdefault(r.doc_id, []).append(r.score)
    for one, other in found.values():
        assert max(one, other) < 0.3 and one == pytest.approx(other, abs=0.05)


def test_held_out_labels_teach_nothing(spark, scratch_dir):
    rng = random.Random(5)
    held_out = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    docs = [(i, text, toxic) for i, text, toxic in toxic_examples(rng, 600)]
    spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string").write.parquet(f"{scratch_dir}/a/documents.parquet")
    spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string").write.parquet(f"{scratch_dir}/b/documents.parquet")
    for folder, flip in (("a", False), ("b", True)):  # in b, held-out labels are the wrong way round
        labels = [(i, toxic ^ (flip and held_out(i))) for i, _, toxic in docs]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/{folder}/labels.parquet")
    a, b = ({r.doc_id: (r.held_out, r.score) for r in jobs.document_toxicity(spark, f"{scratch_dir}/{f}").collect()} for f in "ab")
    assert a == b and {i for i, (held, _) in a.items() if held} == {i for i, _, _ in docs if held_out(i)}
    assert sum((a[i][1] >= 0.3) == bool(toxic) for i, _, toxic in docs if held_out(i)) >= 0.95 * sum(map(held_out, range(600)))


def test_quality_weighs_text_and_site(spark):
    rng = random.Random(3)
    noise = lambda: "".join(rng.choice("$%#@!*|~ 0123456789") for _ in range(150))
    rows = []
    for i in range(400):
        site = "clean" if i % 2 else "noisy"
        good = rng.random() < (0.95 if i % 2 else 0.1)
        rows.append((i, sentence(rng, WORDS["en"]) if good else noise(), site, None if i % 7 == 0 else "en", int(good)))
    rows += [(1000, None, "clean", "en", None), (1001, "", "noisy", "en", None), (1002, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    weights = quality.train(docs)
    found = {r.doc_id: r for r in quality.classify(docs, weights).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].kept == bool(good) for i, _, _, _, good in rows[:400]) >= 390
    assert found[1000].score > 0.5 > found[1001].score  # without a text the site decides


@pytest.mark.parametrize("kind", ["language", "toxicity", "quality"])
def test_empty_tables(spark, kind):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, toxic int, quality int")
    if kind == "language":
        assert language.identify(docs, language.train(docs)).collect() == []
    elif kind == "toxicity":
        assert toxicity.score(docs, toxicity.train(docs)).collect() == []
    else:
        assert quality.classify(docs, quality.train(docs)).collect() == []
