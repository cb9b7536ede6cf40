"""Top-k search against all inner products."""

import numpy as np

from herdsight.llm import topk
from herdsight.llm.topk import top_inner_products


def plain(rows, k):
    rows = [(i, v) for i, v in rows if i is not None and v is not None and len(v) == 8 and None not in v]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = []
    for i, v in rows:
        if i % 20 == 0:
            scores = sorted((-int(s), int(j)) for s, j in zip(vectors @ np.array(v), ids) if j != i)
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_results_match_all_products(spark):
    random = np.random.default_rng(4)
    centers = random.integers(-60, 60, (9, 8))
    rows = [(i, (centers[i % 9] + random.integers(-4, 5, 8)).astype(float).tolist()) for i in range(3000)]
    rows += [(i, [3.0] * 8) for i in range(3000, 4000)]  # many ties
    rows += [(4020, None), (4040, [1.0] * 7 + [None]), (4060, [1.0] * 3), (None, [1.0] * 8), (4080, [0.0] * 8), (4100, [900.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(5)
    for some, k in ((df, 20), (df.where("vec_id < 15"), 20), (df.where("vec_id between 2990 and 3050"), 3)):
        got = top_inner_products(some, some.where("vec_id % 20 = 0"), k)
        assert sorted(map(tuple, got.collect())) == plain([tuple(r) for r in some.collect()], k)
    assert top_inner_products(df.where("false"), df.where("false"), 5).count() == 0


def test_a_longer_vector_excludes_only_itself(spark):
    rows = [(i, [float(i)] * 8) for i in range(30)]
    df = spark.createDataFrame([*rows, (40, [1.0] * 9)], "vec_id long, vector array<double>")
    assert sorted(map(tuple, top_inner_products(df, df.where("vec_id % 20 = 0"), 5).collect())) == plain(rows, 5)


def test_far_shards_are_not_searched(spark, monkeypatch):
    """Clusters far apart: each query needs the vectors of its own cluster alone, and still finds the best."""
    monkeypatch.setattr(topk, "SHARD", 50)
    searched, search = [], topk.materialize
    monkeypatch.setattr(topk, "materialize", lambda df, name: searched.append((name, found := search(df, name))) or found)
    random = np.random.default_rng(5)
    centres = np.eye(8) * 1000
    rows = [(i, (centres[i % 8] + random.integers(-9, 10, 8)).tolist()) for i in range(800)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = topk.top_inner_products(table, table.where("vec_id < 8"), k=5)
    matrix = np.array([v for _, v in rows])
    for r in got.where("rank = 1").collect():
        scores = matrix @ matrix[r.query_id]
        scores[r.query_id] = -np.inf
        assert r.score == scores.max()
    counts = {name: df.count() for name, df in searched}
    assert counts["pairs"] < counts["queries"] * counts["index"]
