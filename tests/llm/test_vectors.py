import numpy as np

from kiln.llm import vectors
from kiln.operators.components import components


def expected(rows, threshold=0.95):
    unit = {}
    for i, v in rows:
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, np.float32).astype(float)
            unit[i] = x / np.linalg.norm(x)
    links = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold} if i in unit else set() for i, _ in rows}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 60)
    monkeypatch.setattr(vectors, "TILE", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.2).tolist()) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(40)] + [(400, [2 * x for x in rows[5][1]])]
    rows += [(500, None), (501, []), (502, [0.0] * 8), (503, [1.0, None] * 4), (504, [float("nan")] * 8), (505, [float("inf")] * 8), (506, [1.0, 2.0]), (507, [2.0, 4.0]), (508, [1e-30] * 8), (509, [3e30] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, copies int")
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(table).collect()}
    assert out == expected(rows)


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(8, 30)] + [(50, 50), (61, 60), (60, 61), (62, 61)]
    out = {r.node: r.component for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert out == {x: 100 for x in range(100, 141)} | {x: 7 for x in range(7, 30)} | {60: 60, 61: 60, 62: 60}
