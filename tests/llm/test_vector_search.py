import numpy as np

from hourwise.llm import vector_search as vs
from hourwise.llm.queries import nearest_vectors, table


def literal(rows, k, chosen):
    """Every pair, by Python's whole numbers."""
    out = set()
    for q, a in rows:
        if chosen(q):
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


def test_matches_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [
            (r.vec_id, [int(np.floor(1024 * float(x))) for x in r.embedding])
            for r in table(spark, folder, "embeddings").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)
        ]
        got = {tuple(r) for r in nearest_vectors(spark, folder).collect()}
        assert got == literal(rows, 10, lambda i: i % 100 == 0)


def test_ties_few_candidates_and_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.5]), (5, [1.0, 0.5]), (3, [1.0, 0.5]), (7, None), (8, [1.0, None]), (9, [nan, 1.0]), (10, [inf, 1.0]), (None, [1.0, 1.0]), (4, [2.0]), (6, [])]
    df = spark.createDataFrame(rows, "id long, e array<double>").select("id", vs.quantised("e", 1024).alias("vector"))
    got = [tuple(r) for r in vs.top_k(df.where("id = 0"), df, 9).orderBy("rank").collect()]
    one = 1024 * 1024
    assert got == [(0, 1, 4, 2 * one), (0, 2, 3, one + one // 4), (0, 3, 5, one + one // 4), (0, 4, 6, 0)]
    assert vs.top_k(df.limit(0), df, 3).count() == 0


def test_groups_blocks_and_large_numbers(spark):
    rng = np.random.default_rng(2)
    for most in (50, 2**29):
        rows = [(i, rng.integers(-most, most, 6).tolist()) for i in range(700)] + [(i, [most] * 6) for i in range(700, 1000)]
        df = spark.createDataFrame(rows, "id long, vector array<long>")
        found = vs.top_k(df.where("id % 70 = 0"), df, 5, per_task=(4, 300))
        assert {tuple(r) for r in found.collect()} == literal(rows, 5, lambda i: i % 70 == 0)


def test_blocks_below_the_kth_score_are_left_out(monkeypatch):
    x = np.array([[i // 300 * 100, 1] for i in range(3000)], np.int64)
    touched = []
    unique = np.unique
    monkeypatch.setattr(vs.np, "unique", lambda a: touched.append(len(a)) or unique(a))
    score, ids = vs.search(np.array([-1]), np.array([[1, 0]]), np.arange(3000), x, 3)
    assert ids.tolist() == [[2700, 2701, 2702]] and len(touched) <= 3
