import random

from pyspark.sql import functions as F

from kiln.llm import lines
from kiln.llm.common import likely_among


def tokens(line):
    words = line.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    every = [(i, n, line.lower().split(), tokens(line)) for i, text in sorted(rows) if text for n, line in enumerate(text.split("\n"))]
    gone = set()
    for k, (i, n, words, own) in enumerate(every):
        for _, _, other_words, other in every[:k]:
            if own and (words == other_words or 100 * len(own & other) >= 75 * len(own | other)):
                gone.add((i, n))
                break
    return gone


def test_lines_match_brute_force(spark):
    rng = random.Random(4)
    bases = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 3, 5, 8, 30, 60]))] for _ in range(40)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 5)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n \n\t\n"), (203, "  " + rows[0][1].upper()), (204, "a " * 60_000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, line int")
    found = {(r.doc_id, r.line) for r in lines.repeated_lines(docs).collect()}
    assert found == brute_force(rows)
    gone = spark.createDataFrame(list(found), "doc_id long, line int")
    rest = {r.doc_id: r.text for r in lines.without_lines(docs, gone).collect()}
    assert rest[200] is None and rest[203] == ""
    for i, text in rows[:120]:
        assert rest[i] == "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in found)


def test_empty_table(spark):
    assert lines.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_tokens_that_lines_share_are_kept(spark):
    rows = [("b", 0, 9, [1, 2, 3]), ("a", 4, 7, [3, 5]), ("c", 1, 5, [6, 2, 8, 3]), ("d", 0, 1, [])]
    shared = lines._shared_tokens(spark.createDataFrame(rows, "id string, no int, n int, prefix array<long>"), 3).collect()
    groups = {}
    for r in shared:
        groups.setdefault(r.token, set()).add((r.id, r.no, r.n, r["at"]))
    assert sorted(groups.values(), key=len) == [{("b", 0, 9, 1), ("c", 1, 5, 1)}, {("b", 0, 9, 2), ("a", 4, 7, 0), ("c", 1, 5, 3)}]


def test_rows_with_wanted_keys_are_never_dropped(spark):
    rows = spark.range(20_000).withColumn("word", F.col("id") * 2)
    keys = rows.where("id % 50 = 0").select("id").union(spark.sql("SELECT CAST(NULL AS LONG)"))
    left = likely_among(rows, keys, "id")
    found = {r.id for r in left.collect()}
    assert left.columns == rows.columns and found >= set(range(0, 20_000, 50)) and len(found) < 500
