import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import neighbours
from tickflow.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, asks, count=10):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, x = np.array([i for i, _ in good]), np.array([v for _, v in good])
    result = {}
    for i, v in good:
        if asks(i):
            d = np.sqrt(((x - v) ** 2).sum(1))
            order = [k for k in np.lexsort((ids, d)) if ids[k] != i][:count]
            result[i] = [(int(ids[k]), float(d[k])) for k in order]
    return result


def found(spark, rows, every):
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(5000, 24)) + rng.normal(size=(12, 24))[rng.integers(0, 12, 5000)] * 2
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    rows += [(5000 + i, rows[40][1]) for i in range(500)]  # a common vector
    want = brute(rows, lambda i: i % 40 == 0)
    got = found(spark, rows, 40)
    assert set(got) == set(want)
    assert np.mean([len({a for a, _ in got[q]} & {a for a, _ in want[q]}) / 10 for q in want]) >= 0.9
    assert [a for a, _ in got[40]] == [a for a, _ in want[40]]
    for q in want:
        exact = dict(want[q])
        assert all(abs(d - exact[a]) < 1e-9 for a, d in got[q] if a in exact)


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0])]
    rows += [(7, [1.0]), (8, []), (9, [1.0, 0.0]), (10, [1.0, 2.0])]
    got = found(spark, rows, 1)
    assert {q: [a for a, _ in n] for q, n in got.items()} == {0: [9, 1, 10], 1: [0, 9, 10], 9: [0, 1, 10], 10: [1, 0, 9]}
    assert found(spark, [(1, None)], 1) == {}


def recall(got, want):
    return np.mean([len({a for a, _ in got[q]} & {a for a, _ in want[q]}) / 10 for q in want])


def test_descents_go_on_until_the_graph_settles(spark, monkeypatch):
    """From a poor start, a fixed number of descents would leave the graph unfinished."""
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    monkeypatch.setattr(neighbours, "STARTS", 3)
    monkeypatch.setattr(neighbours, "BEAM", 30)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(np.random.default_rng(2).normal(size=(6000, 12)))]
    assert recall(found(spark, rows, 60), brute(rows, lambda i: i % 60 == 0)) >= 0.95


def test_an_outlier_leaves_other_results_alone(spark):
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(np.random.default_rng(3).normal(size=(2000, 16)))]
    rows.append((2001, [1e9] + [0.0] * 15))
    assert recall(found(spark, rows, 40), brute(rows, lambda i: i % 40 == 0)) >= 0.95
