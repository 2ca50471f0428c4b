"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import max_score, nearest, queries, vectors


def table(spark, rows):
    made = spark.createDataFrame([(i, v, "mine") for i, v in rows], "vec_id long, v array<double>, score string")
    return vectors.vectors(made, F.col("vec_id"), F.col("v"))


def answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def products(rows, k):
    ids = np.array([i for i, _ in rows])
    m = np.array([v for _, v in rows])
    return {
        int(i): sorted(((int(j), int(s)) for j, s in zip(ids, m @ q) if j != i), key=lambda x: (-x[1], x[0]))[:k]
        for i, q in zip(ids, m)
    }


@pytest.mark.parametrize("spread", [1, 30, 10**8])
def test_products_equal_brute_force(spark, spread):
    draw = np.random.default_rng(spread)
    rows = [(i, v) for i, v in enumerate((draw.integers(-3, 4, (300, 12)) * spread).astype(float).tolist())]
    rows += [(1000 + i, rows[0][1]) for i in range(60)] + [(2000, [0.0] * 12)]
    t = table(spark, rows)
    assert answers(max_score.top_products(t, t, k=7, shard_rows=90, block_rows=150)) == products(rows, 7)


def test_weak_terms_are_not_traversed():
    class Postings:
        def __init__(self, rows):
            self.columns, self.traversed = rows.T, set()

        def __getitem__(self, at):
            if not isinstance(at, tuple):
                self.traversed |= set(at.tolist())
            return self.columns[at]

    draw = np.random.default_rng(3)
    rows = draw.integers(-2, 3, (500, 40)).astype(float)
    rows[:, :4] *= 1000
    postings, ids = Postings(rows), np.arange(500)
    _, found, scores = max_score._probe_one(postings, ids, rows.min(axis=0), rows.max(axis=0), rows[0], 0, 1)
    best = max(range(1, 500), key=lambda i: (rows[i] @ rows[0], -i))
    assert (found.tolist(), scores.tolist()) == ([best], [rows[best] @ rows[0]])
    assert len(postings.traversed) < 40


@pytest.mark.parametrize("find", [max_score.top_products, nearest.nearest_neighbours])
def test_no_side_of_a_search_is_broadcast(spark, find):
    t = table(spark, [(i, [float(i % 7), float(i % 11)]) for i in range(60)])
    found = find(t, t, k=3, shard_rows=20, block_rows=30)
    assert found.count() == 180
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString() and "Join" not in found._jdf.queryExecution().analyzed().toString()


def test_walks_find_neighbours_across_clusters():
    draw = np.random.default_rng(8)
    # Clusters far apart, each larger than the candidates for a link.
    m = 50 * draw.normal(size=(12, 16))[np.arange(3000) % 12] + draw.normal(size=(3000, 16))
    graph = nearest.Graph.build(m)
    found = graph.nearest(m[::30], 64)
    best = np.argsort(((m[::30, None] - m) ** 2).sum(axis=2), axis=1)[:, :10]
    assert sum(len(set(a) & set(b)) for a, b in zip(found.tolist(), best.tolist())) >= 0.95 * 1000


def test_neighbours_reach_recall(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(10, 32))
    m = centres[draw.integers(0, 10, 3000)] + 0.5 * draw.normal(size=(3000, 32))
    m[100:400] = m[7]
    t = table(spark, list(enumerate(m.tolist())))
    found = answers(nearest.nearest_neighbours(t, t.where("id % 30 = 0"), k=10, shard_rows=1000, block_rows=60))
    hits = 0
    for i, got in found.items():
        d = np.sqrt(((m - m[i]) ** 2).sum(axis=1))
        best = [j for j in np.lexsort((np.arange(3000), d)).tolist() if j != i][:10]
        hits += len({j for j, _ in got} & set(best))
        assert [s for _, s in got] == pytest.approx([d[j] for j, _ in got], abs=1e-12)
    assert len(found) == 100 and hits >= 0.95 * 1000


@pytest.mark.parametrize("find", [max_score.top_products, nearest.nearest_neighbours])
def test_odd_vectors(spark, find):
    rows = [
        (1, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [5.0, 5.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]),
        (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [1.0, 2.0]), (7, [1.0]),
    ]
    t = table(spark, rows)
    got = answers(find(t, t, k=5))
    assert {q: {i for i, _ in f} for q, f in got.items()} == {1: {6, 7}, 6: {1, 7}, 7: {1, 6}}
    assert find(t.where("false"), t.where("false"), k=5).count() == 0
    assert find(t.where("id = 1"), t.where("id = 1"), k=5).count() == 0


@pytest.mark.parametrize("query", [queries.embedding_top_products, queries.embedding_neighbours])
def test_odd_embeddings(spark, odd_dir, query):
    assert query(spark, odd_dir).where("score is null or query_id = vec_id").count() == 0


def test_products_leave_out_infinite_embeddings(spark, tmp_path):
    rows = [(20, [1.0, 2.0]), (40, [float("nan"), 1.0]), (60, [float("inf"), 1.0]), (80, [float("-inf"), 1.0]), (3, [float("inf"), 2.0]), (4, [0.5, 0.5])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert answers(queries.embedding_top_products(spark, str(tmp_path))) == {20: [(4, 64 * 32 + 128 * 32)]}
