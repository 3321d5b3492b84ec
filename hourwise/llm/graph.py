"""Connected components, within a task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.session import work_dir


def components(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest node that links (u, v) lead to, for each of the nodes 0..n-1."""
    root = np.arange(n)
    while True:
        a, b = root[u], root[v]
        apart = a != b
        if not apart.any():
            return root
        u, v = u[apart], v[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(root, nearer := root[root]):
            root = nearer


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among it and them: its larger
    neighbours, or its smaller ones and itself."""
    both = links.union(links.select("v", "u")) if larger else links
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.where("v > u") if larger else links.union(links.select("u", "u"))
    return moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node in
    the links (u, v).

    Alternates large and small stars until nothing moves. Each node's links are
    only counted and re-pointed, never gathered, so a node may have any number.
    """
    work_dir(links.sparkSession)
    links = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        links = _star(_star(links, larger=True), larger=False).checkpoint()
    ends = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(ends)


def join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """``rows.join(totals, key)`` for totals with one row per key and ``size``, how
    many of the rows have it.

    Keys that over a thousandth of the rows have, of which there are fewer than a
    thousand, are sent to every task. Only the others are shuffled, so that no key
    makes one task large. Both tables are read twice and should be stored.
    """
    least = (totals.agg(F.sum("size")).first()[0] or 0) / 1000
    common = F.broadcast(totals.where(F.col("size") > least))
    rare = rows.join(common, key, "left_anti").join(totals.where(F.col("size") <= least), key)
    return rows.join(common, key).unionByName(rare)
