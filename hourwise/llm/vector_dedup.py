"""Near-duplicate vectors by cosine, and one representative of each group.

Spherical k-means, fitted to a bounded sample, assigns every vector to a cell, and
blocks of cosine products compare the vectors of a cell. No pair is missed between
cells: two vectors at an angle of at most t lie on both sides of the plane between
their cells' centres, so neither is further from it than t. A vector that close to
the plane visits the other cell too, if that one comes first.

Equal vectors count as one until the end. Tasks return how many links each vector
has and one link to its group, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.graph import components, connected_components, join_totals
from hourwise.session import work_dir

#: Cells have about so many vectors, unless that takes too many cells.
CELL, MAX_CELLS = 1 << 13, 1 << 10
#: Vectors per cell that the centres are fitted to, and at least in all.
SAMPLE, LEAST_SAMPLE = 32, 1 << 11
ROUNDS = 10
#: Vectors of one cell in a chunk; a task compares two chunks.
CHUNK = 1 << 13
#: Rows of cosine products made at a time.
BLOCK = 1 << 8
#: More than rounding can change in the product of two unit vectors.
ROUNDING = 1e-9


def comparable(vector: str) -> Column:
    """Whether a vector has a direction: not null, not zero, and finite throughout."""
    sound = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, sound) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of length one, in double precision, filled up with zeros to one width."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    out /= np.abs(out).max(1, keepdims=True, initial=0)  # so that no square overflows or vanishes
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: directions of the means of the vectors nearest to each."""
    found = sample[np.random.default_rng(0).permutation(len(sample))[:cells]]
    for _ in range(ROUNDS):
        nearest = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > ROUNDING, sums / np.maximum(length, ROUNDING), found)
    return found


def cells_of(x: np.ndarray, centre: np.ndarray, similarity: float) -> list[np.ndarray]:
    """Each vector's own cell, then the earlier ones that may hold a vector at least
    so similar."""
    near = x @ centre.T
    own = near.argmax(1)
    apart = np.linalg.norm(centre[own][:, None] - centre, axis=2) if len(centre) > 1 else np.zeros_like(near)
    reach = math.sqrt(1 - similarity**2) if similarity > 0 else 1.0
    visits = near[np.arange(len(x)), own][:, None] - near <= reach * apart + ROUNDING
    visits &= np.arange(len(centre)) < own[:, None]
    return [np.append(home, np.flatnonzero(row)) for home, row in zip(own, visits)]


def compare(x: np.ndarray, y: np.ndarray | None, x_size: np.ndarray, y_size: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one of x and y links with between x and y, or within x
    if there is no y, and the first vector of its group. Sizes count equal vectors."""
    within = y is None
    first = 0 if within else len(x)
    y, y_size = (x, x_size) if within else (y, y_size)
    n = first + len(y)
    links, group = np.zeros(n), np.arange(n)
    columns = np.arange(first, n)
    for start in range(0, len(x), BLOCK):
        rows = np.arange(start, min(start + BLOCK, len(x)))
        linked = x[rows] @ y.T >= similarity
        if within:
            linked[np.arange(len(rows)), rows] = False
        links[rows] += linked @ y_size
        if not within:
            links[columns] += x_size[rows] @ linked
        while (across := linked & (group[rows][:, None] != group[columns])).any():
            joins = np.flatnonzero(across.any(1))
            u, v = group[rows[joins]], group[columns[across[joins].argmax(1)]]
            group = components(n, u, v)[group]
    return links.astype(np.int64), group


def near_duplicates(vectors: DataFrame, similarity: float = 0.95, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The key, ``n_links`` (other rows at least so similar), ``component_id`` (the
    smallest key that links lead to, its own included) and ``kept`` of every row.

    One row of a group is kept, that with the smallest key; rows that repeat that
    key stay too. A row without a key is never the smallest and always stays. A
    vector that is null, zero, or holds a null or non-finite component links with
    nothing. Components that a shorter vector lacks are 0.
    """
    work_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.when(comparable(vector), F.col(vector).cast("array<double>")).alias("x"))
    # Two hashes tell vectors apart where they need not be sent along.
    name = F.when(F.col("x").isNotNull(), F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))).alias("name")
    distinct = (
        rows.where("x IS NOT NULL").groupBy("x").agg(F.min("id").alias("least"), F.count("*").alias("size"))
        .select(F.monotonically_increasing_id().alias("node"), name, "x", "least", "size").checkpoint()
    )
    found = _links(distinct, similarity).checkpoint()
    groups = connected_components(found.where("node != root").select(F.col("node").alias("u"), F.col("root").alias("v")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        distinct.drop("x").join(counts, "node", "left").join(groups, "node", "left")
        .select("name", "least", "size", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
        .checkpoint()
    )
    smallest = nodes.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("size")).checkpoint()
    known = join_totals(nodes.select("name", "n_links", "component"), smallest, "component").select("name", "n_links", "component_id")
    sizes = nodes.select("name", "size")
    rows = rows.select("id", name).checkpoint()
    linked = join_totals(rows.where("name IS NOT NULL"), known.join(sizes, "name").checkpoint(), "name")
    alone = rows.where("name IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", "n_links", "component_id").union(alone).select(
        F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def _links(distinct: DataFrame, similarity: float) -> DataFrame:
    """``links`` of each ``node`` and the ``root`` of its group, by task that found any."""
    total, width = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    cells = min(MAX_CELLS, 1 + total // CELL)
    wanted = max(LEAST_SAMPLE, SAMPLE * cells)
    sample = distinct.select("x").where(F.rand(0) < 2 * wanted / max(1, total)).limit(wanted).toPandas()["x"]
    centre = centres(unit(sample, width or 0), cells) if len(sample) else np.ones((1, width or 0))

    @F.pandas_udf("array<int>")
    def cells_met(x: pd.Series) -> pd.Series:
        parts = (x[i : i + BLOCK] for i in range(0, len(x), BLOCK))
        return pd.Series([c for part in parts for c in cells_of(unit(part, width), centre, similarity)])

    met = distinct.select("node", "x", "size", F.posexplode(cells_met("x")).alias("visit", "cell")).withColumn("visit", F.col("visit") > 0).checkpoint()
    # At most two rows for each cell.
    chunks = met.groupBy("cell").agg(*(F.ceil(F.count_if(is_visit) / CHUNK).cast("int").alias(n) for n, is_visit in (("homes", ~F.col("visit")), ("visits", F.col("visit")))))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("visit"), F.col("visits")).otherwise(F.col("homes"))).cast("int")
    each = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    # Chunks of a cell meet each other once, and every chunk of visitors.
    pair = lambda visit, a, b, second: F.struct(F.lit(visit).alias("visit"), a.alias("a"), b.alias("b"), second.alias("second"))
    me = F.col("chunk")
    tasks = F.when(F.col("visit"), F.transform(each("homes"), lambda h: pair(True, h, me, F.lit(True)))).otherwise(
        F.concat(
            F.transform(each("homes"), lambda h: pair(False, F.least(h, me), F.greatest(h, me), h < me)),
            F.transform(each("visits"), lambda v: pair(True, me, v, F.lit(False))),
        )
    )
    dealt = met.join(F.broadcast(chunks), "cell").withColumn("chunk", own).select("node", "x", "size", "cell", F.explode(tasks).alias("task"))

    def work(task: pd.DataFrame) -> pd.DataFrame:
        second = task["second"].to_numpy()
        order = np.argsort(second, kind="stable")
        x, size, node = unit(task["x"], width)[order], task["size"].to_numpy(float)[order], task["node"].to_numpy()[order]
        n = len(x) - second.sum()
        same = not task["visit"].iloc[0] and task["a"].iloc[0] == task["b"].iloc[0]
        links, group = compare(x[:n], None if same else x[n:], size[:n], size[n:], similarity)
        return pd.DataFrame({"node": node, "root": node[group], "links": links})[links > 0]

    return (
        dealt.select("node", "x", "size", "cell", "task.*")
        .groupBy("cell", "visit", "a", "b").applyInPandas(work, "node long, root long, links long")
    )
