import numpy as np

from pulsekit.llm.neighbours import nearest_vectors
from pulsekit.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(ids, vectors, asked, k):
    out = {}
    for i in asked:
        others = ids != ids[i]
        scores = (vectors[others] * vectors[i]).sum(axis=1)
        best = np.lexsort((ids[others], -scores))[:k]
        out[ids[i]] = list(zip(ids[others][best].tolist(), scores[best].tolist()))
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: r["rank"]):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(got, expected):
    return np.mean([len({v for v, _ in got[q]} & {v for v, _ in best}) / len(best) for q, best in expected.items()])


def test_recall_on_clustered_vectors_of_different_length(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 32))[rng.integers(0, 60, 3000)] + 0.4 * rng.normal(size=(3000, 32))) * rng.uniform(0.5, 2, (3000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    expected = brute_force(np.arange(3000), vectors, range(0, 3000, 20), 20)
    got = found(nearest_vectors(table, table.where("vec_id % 20 = 0")))
    assert got.keys() == expected.keys() and all(len(best) == 20 for best in got.values())
    assert recall(got, expected) >= 0.9
    for query, best in got.items():
        assert np.allclose([s for _, s in best], [(vectors[v] * vectors[query]).sum() for v, _ in best], rtol=1e-12)


def test_recall_on_stored_embeddings(spark, sf_small):
    table = read_table(spark, sf_small, "embeddings").select("vec_id", "embedding")
    rows = [r for r in table.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    expected = brute_force(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    assert recall(found(nearest_vectors(table, table.where("vec_id % 20 = 0"))), expected) >= 0.9


def test_ties_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0]), (1, [2.0, 1.0]), (6, None), (7, []), (8, [0.0, 0.0]), (9, [1.0, None]), (10, [nan, 1.0]), (11, [inf, 1.0]), (12, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as rank")
    got = found(nearest_vectors(table, table))
    assert got[5] == [(1, 2.0), (3, 1.0), (4, 1.0)] and sorted(got) == [1, 3, 4, 5]
    assert nearest_vectors(table.limit(0), table).count() == nearest_vectors(table, table.limit(0)).count() == 0
