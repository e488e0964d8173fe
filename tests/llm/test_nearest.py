import numpy as np

from gatesift.llm import nearest
from gatesift.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, query long, list string"


def exact(vectors, queries, k):
    ids, table = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    found = {}
    for q in queries:
        apart = np.sqrt(((table - np.array(vectors[q], np.float64)) ** 2).sum(1))
        apart[ids == q] = np.inf
        found[q] = [(int(ids[i]), apart[i]) for i in np.lexsort((ids, apart))[: min(k, len(ids) - 1)]]
    return found


def search(spark, rows, k=10):
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PIECE_VECTORS", 100)  # lists of several pieces
    monkeypatch.setattr(nearest, "SAMPLE_VECTORS", 1000)
    rng = np.random.default_rng(2)
    table = (rng.standard_normal((3000, 48)) + 0.7 * rng.standard_normal((20, 48))[rng.integers(0, 20, 3000)]).astype(np.float32)
    vectors = dict(enumerate(table.tolist()))
    got, want = search(spark, [(i, v, 0, "x") for i, v in vectors.items()]), exact(vectors, range(0, 3000, 20), 10)
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    shared = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert shared >= 0.9 * sum(map(len, want.values()))


def test_copies_ties_and_values_without_a_direction(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-2, 3, 6).astype(float).tolist() for i in range(1, 60)}  # many equal distances
    vectors = {i: v for i, v in vectors.items() if any(v)} | {i: [1.0, 2.0, 0.0, 0.0, 1.0, 1.0] for i in range(100, 180)}
    odd = [(200, None), (220, [0.0] * 6), (240, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (260, [float("nan")] + [1.0] * 5),
           (280, [float("inf")] + [1.0] * 5), (300, [1.0, 2.0]), (320, []), (None, [1.0] * 6)]
    rows = [(i, v, 0, "x") for i, v in [*vectors.items(), *odd]]
    assert search(spark, rows + rows[:5]) == exact(vectors, [q for q in vectors if q % 20 == 0], 10)


def test_small_tables(spark):
    assert search(spark, []) == {} and search(spark, [(20, [1.0, 1.0], 0, "x")]) == {}
    assert search(spark, [(20, [1.0, 0.0], 0, "x"), (21, [1.0, 2.0], 0, "x")]) == {20: [(21, 2.0)]}
