"""A regression forest over hourly series, grown one level at a time.

The hours of one series (branch, service type, city) differ only in week, weekday and
hour, so a series is a small grid of cells and every node of a tree a box in it. For
each level, tasks count the sampled hours and orders per node and feature value, one
series at a time. Spark then brings the counts of each node together, and its best split is
picked there. Only splits reach the driver.

The sample of a tree depends on the seed, the tree and the series, not on how the rows
are dealt out, so the same history always gives the same forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.config import ForestParams
from hourwise.session import stored

FEATURES = ["branch_id", "service_type_id", "weekday", "hour", "week_index"]
BRANCH, SERVICE_TYPE, WEEKDAY, HOUR, WEEK = range(5)
# Nodes whose counts a task holds at once, at about 2 kB each.
NODES_PER_PASS = 50_000
# Counts per branch that a task gathers before it hands them on.
COUNTS_PER_PASS = 4_000_000
NODES_PER_BATCH = 2_000
# Hourly rows that a task packs at once, at about 50 bytes each.
HOURS_PER_PASS = 6_000_000
SERIES = (
    "branch_id BIGINT, service_type_id BIGINT, key BIGINT, first_week BIGINT, last_week BIGINT, "
    "n_hours BIGINT, n_orders BIGINT, hours BINARY, orders BINARY"
)
COUNTS = (
    "node INT, n ARRAY<BIGINT>, orders ARRAY<BIGINT>, "
    "branches ARRAY<BIGINT>, branch_n ARRAY<BIGINT>, branch_orders ARRAY<BIGINT>"
)
SPLITS = (
    "node INT, gain DOUBLE, feature INT, threshold DOUBLE, "
    "left_n BIGINT, left_orders BIGINT, n BIGINT, orders BIGINT"
)
SERIES_COLUMNS, COUNT_COLUMNS, SPLIT_COLUMNS = ([c.split()[0] for c in s.split(", ")] for s in (SERIES, COUNTS, SPLITS))
# A split must explain more than rounding errors.
LEAST_GAIN = 1e-11


@dataclass(frozen=True)
class Frame:
    """The weeks and service types of a history, which span its grids of cells, and its
    mean demand."""

    first_week: int
    n_weeks: int
    service_types: tuple[int, ...]
    mean: float

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.n_weeks, 7, 24


@dataclass(frozen=True)
class Forest:
    """Grown trees as one table of nodes, the roots first. A row goes to ``left`` if its
    ``feature`` is at most ``threshold``, else to the node after; leaves lead to themselves."""

    nodes: pd.DataFrame

    @property
    def num_trees(self) -> int:
        return int((self.nodes["depth"] == 0).sum())

    @property
    def depth(self) -> int:
        return int(self.nodes["depth"].max())

    def importances(self) -> list[float]:
        """The share of each feature in what the splits explain, averaged over the trees."""
        gains = self.nodes.pivot_table("gain", "tree", "feature", "sum", fill_value=0).reindex(columns=range(5), fill_value=0)
        total = gains.sum(axis=1)
        shares = gains[total > 0].div(total[total > 0], axis=0)
        return shares.mean().tolist() if len(shares) else [0.0] * 5

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows``, which hold the features as ``f_`` columns, with the mean ``prediction``
        of all trees."""
        feature, threshold, left, value = (self.nodes[c].to_numpy() for c in ("feature", "threshold", "left", "value"))
        num_trees, depth = self.num_trees, self.depth

        def predict(*columns: pd.Series) -> pd.Series:
            features, every = np.column_stack(columns), np.arange(len(columns[0]))
            total = np.zeros(len(every))
            for root in range(num_trees):
                node = np.full(len(every), root)
                for _ in range(depth):
                    node = left[node] + (features[every, feature[node]] > threshold[node])
                total += value[node]
            return pd.Series(total / num_trees)

        return rows.withColumn("prediction", F.pandas_udf(predict, "double")(*[F.col(f"f_{c}") for c in FEATURES]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes.reset_index(names="node")).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Forest":
        return Forest(spark.read.parquet(path).toPandas().sort_values("node", ignore_index=True).drop(columns="node"))


def pack_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hourly rows as one grid of cells per series (see ``SERIES``).

    A series whose rows lie in several tasks or groups has several grids; their counts
    add up to the same.
    """
    columns = ["branch_id", "service_type_id", "key", "week", "slot", "demand"]

    def packed(rows: list[np.ndarray]) -> pa.RecordBatch:
        branch, service_type, key, week, slot, demand = (np.concatenate(c) for c in zip(*rows))
        order = np.argsort(key, kind="stable")
        found = []
        for own in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            first, last = int(week[own].min()), int(week[own].max())
            cells, size = (week[own] - first) * 168 + slot[own], (last - first + 1) * 168
            hours, orders = np.bincount(cells, minlength=size), np.bincount(cells, demand[own], size)
            found.append((*(int(c[own[0]]) for c in (branch, service_type, key)), first, last, len(own), int(orders.sum()), narrow(hours), narrow(orders)))
        return pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=SERIES_COLUMNS), preserve_index=False)

    rows, size = [], 0
    for batch in batches:
        rows.append([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])
        size += batch.num_rows
        if size > HOURS_PER_PASS:
            yield packed(rows)
            rows, size = [], 0
    if size:
        yield packed(rows)


def narrow(counts: np.ndarray) -> bytes:
    """Counts as bytes, with as many for each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def series_cells(history: DataFrame) -> tuple[DataFrame, Frame]:
    """The cells of each series with their hours and demand, stored, as every level
    reads them again."""
    key = F.xxhash64("branch_id", "service_type_id", "city").alias("key")
    slot = (F.col("weekday") - 1) * 24 + F.col("hour")
    rows = history.select(
        "branch_id", "service_type_id", key, F.col("week_index").alias("week"), slot.alias("slot"), F.col("demand").cast("long").alias("demand")
    )
    series = stored(rows.mapInArrow(pack_series, SERIES), "series")
    types = F.sort_array(F.collect_set("service_type_id"))
    first, last, types, mean = series.agg(F.min("first_week"), F.max("last_week"), types, F.sum("n_orders") / F.sum("n_hours")).first()
    if first is None:
        raise ValueError("there is no history to grow a forest on")
    return series, Frame(first, last - first + 1, tuple(types), mean)


def sample_limits(rate: float) -> np.ndarray:
    """A bootstrap sample holds a row once for each limit that its draw, one of 65,536
    equally likely numbers, reaches: Poisson counts with mean ``rate``."""
    chances = np.cumprod([np.exp(-rate), *(rate / np.arange(1, 20))])
    times = np.searchsorted(np.cumsum(chances), (np.arange(65_536) + 0.5) / 65_536)
    return np.searchsorted(times, np.arange(1, times[-1] + 1)).astype(np.uint16)


def count_columns(frame: Frame) -> tuple[np.ndarray, np.ndarray]:
    """The feature and value that each of a node's counts is for."""
    features = np.repeat([WEEKDAY, HOUR, WEEK, SERVICE_TYPE], [7, 24, frame.n_weeks, len(frame.service_types)])
    return features, np.concatenate([np.arange(1, 8), np.arange(24), np.arange(frame.n_weeks) + frame.first_week, frame.service_types])


def count_nodes(batches: Iterator[pa.RecordBatch], frame: Frame, tree: np.ndarray, low: np.ndarray, high: np.ndarray, params: ForestParams) -> Iterator[pa.RecordBatch]:
    """Sampled hours and their orders per node, for each value of ``count_columns`` and
    for each branch (see ``COUNTS``).

    Node i belongs to ``tree[i]``, in ascending order, and holds the rows with features
    above ``low[i]`` and up to ``high[i]``.
    """
    limits, n_cells, n_weeks = sample_limits(params.subsampling_rate), int(np.prod(frame.shape)), frame.n_weeks
    counts = np.zeros((len(tree), 2, len(count_columns(frame)[0])))
    inside = lambda feature, values: (low[:, feature, None] < values) & (values <= high[:, feature, None])
    # Which weeks and which hours of the week lie in a node.
    weeks_in = inside(WEEK, np.arange(n_weeks) + frame.first_week).astype(np.float32)
    slots_in = (inside(WEEKDAY, np.arange(1, 8))[:, :, None] & inside(HOUR, np.arange(24))[:, None]).reshape(-1, 168).astype(np.float32)
    # Which weekday and which hour of the day an hour of the week is.
    slot_values = np.hstack([np.repeat(np.eye(7), 24, axis=0), np.tile(np.eye(24), (7, 1))]).astype(np.float32)
    times, reached = np.empty(n_cells, np.uint8), np.empty(n_cells, bool)
    seed = lambda tree, key: np.array([params.seed % 2**32, tree, key % 2**32, key % 2**64 >> 32], np.uint32)
    by_branch, pending = [], 0

    def rows():
        node, branch, n, orders = (np.concatenate(c) for c in zip(*by_branch))
        order = np.argsort(node, kind="stable")
        nodes, starts = np.unique(node[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        for i in range(0, len(nodes), NODES_PER_BATCH):
            part = slice(i, i + NODES_PER_BATCH)
            own, own_nodes = order[starts[i] : ends[part][-1]], nodes[part]
            every = np.arange(len(own_nodes) + 1) * counts.shape[2]
            branches = np.append(starts[part], ends[part][-1]) - starts[i]
            lists = [(every, counts[own_nodes, 0]), (every, counts[own_nodes, 1]), (branches, branch[own]), (branches, n[own]), (branches, orders[own])]
            lists = [pa.ListArray.from_arrays(at.astype(np.int32), values.ravel().astype(np.int64)) for at, values in lists]
            yield pa.RecordBatch.from_arrays([pa.array(own_nodes.astype(np.int32)), *lists], COUNT_COLUMNS)

    for batch in batches:
        for series in batch.to_pylist():
            branch, service_type, key = series["branch_id"], series["service_type_id"], series["key"]
            size = (series["last_week"] - series["first_week"] + 1) * 168
            cells = np.zeros((2, n_cells))
            start = (series["first_week"] - frame.first_week) * 168
            for kind, packed in enumerate((series["hours"], series["orders"])):
                cells[kind, start : start + size] = np.frombuffer(packed, f"u{len(packed) // size}")
            # Sums of single precision are exact while they are small.
            exact = np.float32 if cells.sum(axis=1).max() * len(limits) < 2**24 else np.float64
            cells = cells.astype(exact)
            type_column = counts.shape[2] - len(frame.service_types) + frame.service_types.index(service_type)
            point = np.array([branch, service_type])
            own_nodes = np.flatnonzero(((low[:, :2] < point) & (point <= high[:, :2])).all(axis=1))
            for own in np.split(own_nodes, np.flatnonzero(np.diff(tree[own_nodes])) + 1) if len(own_nodes) else ():
                np.copyto(times, 0)
                draws = np.random.SFC64(seed(tree[own[0]], key)).random_raw(n_cells // 4).view(np.uint16)
                for limit in limits:
                    times += np.greater_equal(draws, limit, out=reached).view(np.uint8)
                sampled = (cells * times.astype(exact)).reshape(2, n_weeks, 168)
                weeks, slots = weeks_in[own].astype(exact, copy=False), slots_in[own].astype(exact, copy=False)
                by_week = (slots @ sampled.reshape(-1, 168).T).reshape(-1, 2, n_weeks) * weeks[:, None]
                by_slot = (np.matmul(weeks, sampled) * slots).reshape(-1, 168) @ slot_values.astype(exact, copy=False)
                whole = by_week.sum(axis=2)
                found = np.zeros((len(own), 2, counts.shape[2]))
                found[:, :, :31] = by_slot.reshape(2, -1, 31).transpose(1, 0, 2)
                found[:, :, 31 : 31 + n_weeks] = by_week
                found[:, :, type_column] = whole
                counts[own] += found
                by_branch.append((own, np.full(len(own), branch), *whole.T))
                pending += len(own)
            if pending > COUNTS_PER_PASS:
                yield from rows()
                counts[:], by_branch, pending = 0, [], 0
    if by_branch:
        yield from rows()


def best_splits(batches: Iterator[pa.RecordBatch], frame: Frame, n_nodes: int, params: ForestParams, bins: int) -> Iterator[pa.RecordBatch]:
    """The split of each node that explains most of the variance, with the counts of the
    node and of its left side; ``gain`` is NaN where no split is possible (see ``SPLITS``).
    All counts of a node lie in one task.

    A split lies just above a value, so that values the sample lacks stay with the next
    one. A feature with more than ``bins`` values in a node is only split between as many
    groups of equal size.
    """
    features, values = count_columns(frame)
    counts, by_branch = np.zeros((2, n_nodes, len(features)), np.int64), []
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        lists = [batch.column(c).flatten().to_numpy() for c in range(1, 6)]
        for kind in (0, 1):
            for node, found in zip(nodes, lists[kind].reshape(len(nodes), -1)):
                counts[kind, node] += found
        by_branch.append((np.repeat(nodes, batch.column(3).value_lengths().to_numpy()), *lists[2:]))
    if not by_branch:
        return
    # One row per node, feature and value, in this order.
    node, column = np.nonzero(counts[0])
    branch_node, branch, *branch_counts = (np.concatenate(c) for c in zip(*by_branch))
    node, feature = np.append(branch_node, node), np.append(np.full(len(branch), BRANCH), features[column])
    value, (at_value, orders) = np.append(branch, values[column]), (np.append(b, c[counts[0] > 0]) for b, c in zip(branch_counts, counts))
    order = np.lexsort((value, feature, node))
    order = order[at_value[order] > 0]
    node, feature, value, at_value, orders = (c[order] for c in (node, feature, value, at_value, orders))
    if not len(node):
        return
    starts = lambda *keys: np.flatnonzero(np.append(True, np.any([np.diff(k) != 0 for k in keys], axis=0)))
    same = starts(node, feature, value)
    node, feature, value = node[same], feature[same], value[same]
    at_value, orders = np.add.reduceat(at_value, same), np.add.reduceat(orders, same)

    group = starts(node, feature)
    n_values = np.diff(np.append(group, len(node)))
    spread = lambda per_group: np.repeat(per_group, n_values)
    so_far = lambda c: np.cumsum(c) - spread(np.cumsum(c)[group] - c[group])
    left_n, left_orders, n, total = so_far(at_value), so_far(orders), spread(np.add.reduceat(at_value, group)), spread(np.add.reduceat(orders, group))
    explained = lambda orders, n: orders.astype(float) * orders / np.maximum(n, 1)
    least = params.min_instances_per_node
    possible = (left_n >= least) & (n - left_n >= least) & (left_n < n)
    possible &= (spread(n_values) <= bins) | (left_n * bins // n > (left_n - at_value) * bins // n)
    gain = explained(left_orders, left_n) + explained(total - left_orders, n - left_n) - explained(total, n)
    gain = np.where(possible & (gain > LEAST_GAIN * explained(total, n)), gain, -np.inf)
    # The first of the best rows of each node.
    first = starts(node)
    best = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, first), np.diff(np.append(first, len(node)))))
    best = best[starts(node[best])]
    gain = np.where(np.isinf(gain[best]), np.nan, gain[best])
    columns = [node[best].astype(np.int32), gain, feature[best].astype(np.int32), value[best] + 0.5, *(c[best] for c in (left_n, left_orders, n, total))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], SPLIT_COLUMNS)


def grow_forest(history: DataFrame, params: ForestParams, bins: int) -> Forest:
    """Grow all trees of a forest on the hourly rows of a history, whose demand is a
    whole number and never below 0."""
    series, frame = series_cells(history)
    roots = np.arange(params.num_trees)
    leaves = lambda tree, at, depth, value: pd.DataFrame(
        {"tree": tree, "depth": depth, "feature": 0, "threshold": np.inf, "left": at, "value": value, "gain": 0.0}
    )
    levels, size = [leaves(roots, roots, 0, frame.mean)], len(roots)
    # The nodes of the last level that may be split: their places in it, trees and boxes.
    at, tree, low, high = roots, roots, np.full((size, 5), -np.inf), np.full((size, 5), np.inf)
    for depth in range(params.max_depth):
        if not len(at):
            break
        found = []
        for i in range(0, len(at), NODES_PER_PASS):
            part = slice(i, i + NODES_PER_PASS)
            count = partial(count_nodes, frame=frame, tree=tree[part], low=low[part], high=high[part], params=params)
            choose = partial(best_splits, frame=frame, n_nodes=len(tree[part]), params=params, bins=bins)
            splits = series.mapInArrow(count, COUNTS).repartition("node").mapInArrow(choose, SPLITS).toPandas()
            found.append(splits.assign(node=splits["node"] + i))
        found, level = pd.concat(found).sort_values("node"), levels[-1]
        if depth == 0:
            level.loc[found["node"], "value"] = (found["orders"] / found["n"]).to_numpy()
        found = found[found["gain"].notna()]
        node, feature, threshold = (found[c].to_numpy() for c in ("node", "feature", "threshold"))
        pairs = 2 * np.arange(len(node))
        level.loc[at[node], ["feature", "left"]] = np.column_stack([feature, size + pairs])
        level.loc[at[node], ["threshold", "gain"]] = found[["threshold", "gain"]].to_numpy()
        n = np.column_stack([found["left_n"], found["n"] - found["left_n"]]).ravel()
        orders = np.column_stack([found["left_orders"], found["orders"] - found["left_orders"]]).ravel()
        tree, low, high = (np.repeat(x[node], 2, axis=0) for x in (tree, low, high))
        high[pairs, feature] = low[pairs + 1, feature] = threshold
        levels.append(leaves(tree, size + np.arange(len(n)), depth + 1, orders / n))
        size += len(n)
        # A node without orders has nothing left to tell apart.
        at = np.flatnonzero((orders > 0) & (n >= 2 * params.min_instances_per_node))
        tree, low, high = tree[at], low[at], high[at]
    return Forest(pd.concat(levels, ignore_index=True))
