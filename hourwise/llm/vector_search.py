"""Exact top-k inner products by blocks with upper bounds.

Candidates stand in ranges of similar vectors. A block's largest and smallest
value per dimension bound its score for any query. Each query scores its blocks
from the highest bound down, and stops once a bound lies below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256


def quantised(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector is null or holds a
    null or non-finite component."""
    whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to one width."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def search(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best candidates of each query, best first, of
    equal ones the smaller id. A candidate with the query's own id is left out;
    missing places have score -inf."""
    # Doubles hold every sum exactly up to 2**53, and extended ones to 2**63.
    largest = max(1, x.shape[1]) * float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0))
    kind = np.float64 if largest < 2**53 else np.longdouble
    pivots = x[:: max(1, len(x) // 64)].astype(float)
    order = np.lexsort((ids, (x.astype(float) @ pivots.T).argmax(1)))
    ids, x, q = ids[order], x[order].astype(kind), q.astype(kind)
    starts = np.arange(0, len(x), BLOCK)
    high, low = np.maximum.reduceat(x, starts), np.minimum.reduceat(x, starts)
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    score, best = np.full((len(q), k), -np.inf, kind), np.zeros((len(q), k), np.int64)
    active = np.arange(len(q))
    for turn in range(len(starts)):
        block = turns[active, turn]
        still = bounds[active, block] >= score[active, -1]
        active, block = active[still], block[still]
        if not len(active):
            break
        for b in np.unique(block):
            who, own = active[block == b], slice(starts[b], starts[b] + BLOCK)
            s = q[who] @ x[own].T
            s[q_ids[who][:, None] == ids[own]] = -np.inf
            news = ((s >= score[who, -1:]) & (s > -np.inf)).any(1)
            who, s = who[news], s[news]
            s = np.concatenate([score[who], s], 1)
            i = np.concatenate([best[who], np.broadcast_to(ids[own], (len(who), len(ids[own])))], 1)
            top = np.lexsort((i, -s), axis=1)[:, :k]
            score[who], best[who] = np.take_along_axis(s, top, 1), np.take_along_axis(i, top, 1)
    return score, best


def top_k(queries: DataFrame, candidates: DataFrame, k: int, per_task: tuple[int, int] = (1 << 13, 1 << 15)) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` from 1,
    ``id`` and ``score``. Both tables have ``id`` and whole-number ``vector``.

    Rows with a null in either take no part. Of queries with the same id one, the
    smallest vector, is asked. Missing components of a shorter vector are 0, and
    scores beyond 64 bits stop at the limit. A task meets at most about
    ``per_task`` queries and candidates.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.where(whole).groupBy("id").agg(F.min("vector").alias("vector"))
    candidates = candidates.where(whole).select("id", "vector")
    groups, parts = (1 + df.count() // most for df, most in zip((queries, candidates), per_task))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = queries.select("id", "vector", own(groups).alias("group"), each(parts).alias("part")).groupBy("group", "part")
    met = candidates.select("id", "vector", own(parts).alias("part"), each(groups).alias("group")).groupBy("group", "part")

    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        width = max(q["vector"].map(len).max(), c["vector"].map(len).max())
        score, ids = search(q["id"].to_numpy(), _matrix(q["vector"], width), c["id"].to_numpy(), _matrix(c["vector"], width), k)
        row, place = np.nonzero(score > -np.inf)
        limits = np.iinfo(np.int64)
        whole = np.array([min(max(int(s), limits.min), limits.max) for s in score[row, place]], np.int64)
        return pd.DataFrame({"query_id": q["id"].to_numpy()[row], "id": ids[row, place], "score": whole})

    found = asked.cogroup(met).applyInPandas(best, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
