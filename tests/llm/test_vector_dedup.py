import numpy as np
import pytest

from hourwise.llm import vector_dedup as vd
from hourwise.llm.graph import components
from hourwise.llm.queries import table


def brute_force(rows, similarity):
    """Links and smallest id reachable of (id, vector) rows, from all pairs."""
    sound = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    width = max((len(v) for (_, v), ok in zip(rows, sound) if ok), default=0)
    x = np.array([[*v, *[0] * (width - len(v))] if ok else [np.nan] * width for (_, v), ok in zip(rows, sound)], float).reshape(len(rows), width)
    linked = (x @ x.T) / np.linalg.norm(x, axis=1) / np.linalg.norm(x, axis=1)[:, None] >= similarity
    np.fill_diagonal(linked, False)
    root = components(len(rows), *np.nonzero(linked))
    least = {}
    for (i, _), r in zip(rows, root):
        least[r] = min((n for n in (i, least.get(r)) if n is not None), default=None)
    return sorted(((i, int(n), least[r], i is None or i == least[r]) for (i, _), n, r in zip(rows, linked.sum(1), root)), key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def made_up(n, seed):
    """Chains, tight groups and scattered vectors, some repeated or longer."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(12, 8))
    x = middles[rng.integers(0, 12, n)] + rng.normal(size=(n, 8)) * rng.choice([0.01, 0.2, 2], n)[:, None]
    x[rng.integers(0, n, n // 8)] = x[0]
    return [(int(i), (v * s).tolist()) for i, v, s in zip(rng.permutation(n), x, rng.uniform(0.1, 9, n))]


@pytest.mark.parametrize("similarity", [0.95, 0.6, -0.2])
def test_matches_all_pairs_over_many_cells_and_chunks(spark, monkeypatch, similarity):
    for name, value in {"CELL": 40, "CHUNK": 16, "BLOCK": 5, "LEAST_SAMPLE": 64}.items():
        monkeypatch.setattr(vd, name, value)
    rows = made_up(400, seed=2)
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    assert found(vd.near_duplicates(df, similarity)) == brute_force(rows, similarity)


def test_odd_vectors(spark):
    """Null, zero, empty, infinite, huge, tiny and shorter vectors; repeated ids and
    rows, ids that are missing, and columns named as the results are."""
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0], [1.0, 0.0], [1e300, 1e299], [1e-300, 0.0], [0.0, 1.0], [0.0, 1.0], [-1.0, 0.0]]
    rows = [(i % 11, v) for i, v in enumerate(vectors)] + [(None, [0.0, 2.0]), (None, [1.0, -1.0]), (None, None)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id LONG, embedding ARRAY<DOUBLE>, component_id STRING, size INT")
    rescaled = [(i, None if v is None else [x if x is None or not 1e-9 < abs(x) / 1e290 < inf else x / 1e300 for x in v]) for i, v in rows]
    rescaled = [(i, [1.0, 0.0] if v == [1e-300, 0.0] else v) for i, v in rescaled]
    assert found(vd.near_duplicates(df)) == brute_force(rescaled, 0.95)
    assert vd.near_duplicates(df.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables_match_all_pairs(spark, request, folder):
    vectors = table(spark, request.getfixturevalue(folder), "embeddings")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    assert found(vd.near_duplicates(vectors)) == brute_force(rows, 0.95)
