"""From raw orders to the dense hourly training table.

A *series* is one (branch, city, service type). Orders are counted per series
and hour *before* anything is joined, so the hot branch (the hub may hold a
large share of all orders) reaches every join as at most one row per hour and
service type. The dense grid is generated with ``sequence`` + ``explode`` on a
repartitioned series table, never with a cartesian join, so each task builds
the hours of its own series.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.time import (
    at_hour,
    day_features,
    day_start,
    floor_hour,
    hour_sequence,
    ntz,
)

ORDER_COLUMNS = ["order_id", "ready_ts", "branch_id", "service_type_id"]
SERIES_KEYS = ["branch_id", "service_type_id", "city"]
# Grids and everything joined to them are hash-partitioned by these keys, a
# subset of every later join and grouping key, so the grids never move.
PARTITION_KEYS = ["branch_id", "service_type_id"]
HOURLY_KEYS = ["branch_id", "service_type_id", "city", "hour_ts"]
CALENDAR_COLUMNS = ["iso_year", "iso_week", "weekday", "hour", "week_index"]
HISTORY_COLUMNS = ["branch_id", "service_type_id", "city", "hour_ts", *CALENDAR_COLUMNS, "demand"]

# Generated grid rows per task; narrow rows, so about 100 MB per task.
GRID_ROWS_PER_TASK = 4_000_000


class NoActiveOrders(ValueError):
    """There is no order to build a history from."""


def active_orders(orders: DataFrame, since: dt.date) -> DataFrame:
    """Orders that count as demand: ready at or after ``since``, not cancelled.

    A null ready time never qualifies. Null ids and keys, repeats and
    pre-booked orders stay. Both predicates reach the Parquet scan.
    """
    return orders.where((F.col("ready_ts") >= ntz(since)) & F.col("cancel_ts").isNull()).select(
        *ORDER_COLUMNS
    )


def keyed_orders(active: DataFrame) -> DataFrame:
    """Active orders that name both a branch and a service type."""
    return active.where(F.col("branch_id").isNotNull() & F.col("service_type_id").isNotNull())


def orders_with_city(active: DataFrame, cities: DataFrame) -> DataFrame:
    """Each active order paired with every mapping row of its branch.

    Unmatched orders (and orders without a branch) keep one row with a null
    city; a repeated mapping row repeats the order. ``hour_ts`` is the ready
    hour in wall-clock time.
    """
    return active.join(cities, "branch_id", "left").select(
        "order_id",
        floor_hour(F.col("ready_ts")).alias("hour_ts"),
        "branch_id",
        "service_type_id",
        "city",
    )


def _bounds_columns(as_of: dt.date) -> list[Column]:
    end = floor_hour(F.col("last_ts"))
    yesterday = F.lit(as_of - dt.timedelta(days=1))
    return [
        day_start(F.col("first_ts")).alias("start_ts"),
        end.alias("end_ts"),
        at_hour(F.least(F.to_date(end), yesterday), 23).alias("cut_ts"),
    ]


def history_bounds(keyed: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: first hour (midnight of the first order's day), last order hour,
    and the training cut, 23:00 on the earlier of the last order's day and the
    day before ``as_of``. Null columns when there is no order."""
    agg = keyed.agg(F.min("ready_ts").alias("first_ts"), F.max("ready_ts").alias("last_ts"))
    return agg.select(*_bounds_columns(as_of))


@dataclass(frozen=True)
class HistoryWindow:
    """The collected time frame of a history, plus what sizes its grid."""

    start_ts: dt.datetime
    end_ts: dt.datetime
    cut_ts: dt.datetime
    service_types: tuple[int, ...]
    n_branches: int

    @property
    def train_end_ts(self) -> dt.datetime:
        return min(self.end_ts, self.cut_ts)

    def n_hours(self, end: dt.datetime | None = None) -> int:
        end = end or self.end_ts
        return max(0, int((end - self.start_ts).total_seconds() // 3600) + 1)


def collect_window(keyed: DataFrame, as_of: dt.date) -> HistoryWindow:
    """Run the one-row bounds aggregate and bring its scalars to the driver.

    Service types are a short code list, so their distinct set travels with
    the bounds; the branch count is an estimate used only to size the grid.
    """
    row = (
        keyed.agg(
            F.min("ready_ts").alias("first_ts"),
            F.max("ready_ts").alias("last_ts"),
            F.sort_array(F.collect_set("service_type_id")).alias("types"),
            F.approx_count_distinct("branch_id").alias("n_branches"),
        )
        .select(*_bounds_columns(as_of), "types", "n_branches")
        .first()
    )
    if row is None or row["start_ts"] is None:
        raise NoActiveOrders(
            "no active orders: no order is ready on or after the history start, "
            "uncancelled and with a branch and service type"
        )
    return HistoryWindow(
        row["start_ts"], row["end_ts"], row["cut_ts"], tuple(row["types"]), int(row["n_branches"])
    )


def series_branches(keyed: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (branch, city) of active orders, city null when unmapped."""
    branches = keyed.select("branch_id").distinct()
    return branches.join(cities, "branch_id", "left").select("branch_id", "city").distinct()


def mapped_branches(series: DataFrame) -> DataFrame:
    """The series branches that have a city; only they are trained."""
    return series.where(F.col("city").isNotNull())


def series_service_types(keyed: DataFrame) -> DataFrame:
    """Distinct service types of active orders."""
    return keyed.select("service_type_id").distinct()


def hourly_counts(keyed: DataFrame, parts: int | None = None) -> DataFrame:
    """Orders per branch, service type and ready hour; null ids do not count.

    A group of only null ids still gets a row, with 0. With ``parts`` the orders are
    dealt out by series first and counted there. Most hours of a series have one order
    or none, so counts per input file would be as many as the orders and fill the memory.
    """
    hours = keyed.select(*PARTITION_KEYS, floor_hour(F.col("ready_ts")).alias("hour_ts"), F.when(F.col("order_id").isNotNull(), 1).alias("order"))
    if parts is not None:
        hours = by_series(hours, parts)
    return hours.groupBy(*PARTITION_KEYS, "hour_ts").agg(F.count("order").alias("demand"))


def city_multiplicity(cities: DataFrame) -> DataFrame:
    """How many mapping rows pair each branch with each non-null city."""
    return (
        cities.where(F.col("city").isNotNull())
        .groupBy("branch_id", "city")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def hourly_demand(keyed: DataFrame, cities: DataFrame, parts: int | None = None) -> DataFrame:
    """Sparse demand per branch, city, service type and hour with orders.

    Counting first and multiplying by the mapping multiplicity equals counting
    every (order, mapping row) pair, without materialising the pairs.
    """
    return (
        hourly_counts(keyed, parts)
        .join(city_multiplicity(cities), "branch_id")
        .select(
            "branch_id",
            "service_type_id",
            "city",
            "hour_ts",
            (F.col("demand") * F.col("n_rows")).cast("long").alias("demand"),
        )
    )


def grid_partitions(spark: SparkSession, n_rows: int) -> int:
    """Tasks for a generated grid: the shuffle width, or more for big grids."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(base, math.ceil(n_rows / GRID_ROWS_PER_TASK))


def service_type_array(types: tuple[int, ...]) -> Column:
    return F.array(*[F.lit(int(t)) for t in types]).cast("array<int>")


def series_partitions(window: HistoryWindow, spark: SparkSession) -> int:
    """Tasks for every grid of a run, sized by the history grid.

    The same number is used for the history and the future grid, so the
    tables derived from them stay co-partitioned.
    """
    est = max(1, window.n_branches) * max(1, len(window.service_types)) * window.n_hours()
    return grid_partitions(spark, est)


def by_series(df: DataFrame, parts: int) -> DataFrame:
    """Hash-partition by branch and service type into ``parts`` tasks."""
    return df.repartition(parts, *PARTITION_KEYS)


def series_table(pairs: DataFrame, window: HistoryWindow) -> DataFrame:
    """Every (branch, city) pair × every service type, hash-partitioned by series
    so that whatever is exploded from it is generated in parallel."""
    series = pairs.withColumn(
        "service_type_id", F.explode(service_type_array(window.service_types))
    )
    return by_series(series, series_partitions(window, pairs.sparkSession))


def expand_series(
    pairs: DataFrame, window: HistoryWindow, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Every (branch, city) pair × every service type × every hour start..end.

    The hours are exploded where the series lies, so each task holds whole series.
    """
    return series_table(pairs, window).withColumn(
        "hour_ts", F.explode(hour_sequence(ntz(start), ntz(end)))
    )


def history_grid(keyed: DataFrame, cities: DataFrame, window: HistoryWindow) -> DataFrame:
    """Every series (unmapped branches included) × every history hour."""
    pairs = series_branches(keyed, cities)
    return expand_series(pairs, window, window.start_ts, window.end_ts).select(
        "branch_id", "city", "service_type_id", "hour_ts"
    )


def densify(days: DataFrame, demand: DataFrame) -> DataFrame:
    """One row per series and ``day``, with the demand of its 24 hours in ``by_hour``,
    0 for hours without orders, and their sum in ``day_demand``. ``demand`` lies within
    the series and days.

    The days join the sparse demand as rows without an hour and one aggregate fills
    them. So no row per hour is sorted or joined; they are exploded last. Nothing is
    shuffled either if both are dealt out by series into as many tasks.
    """
    hour_ts = F.col("hour_ts")
    orders = demand.select(*SERIES_KEYS, F.to_date(hour_ts).alias("day"), F.hour(hour_ts).alias("hour"), "demand")
    rows = orders.unionByName(days.select(*SERIES_KEYS, "day"), allowMissingColumns=True)
    hours = [F.sum(F.when(F.col("hour") == h, F.col("demand"))) for h in range(24)]
    return rows.groupBy(*SERIES_KEYS, "day").agg(
        F.array(*[F.coalesce(n, F.lit(0).cast("long")) for n in hours]).alias("by_hour"),
        F.coalesce(F.sum("demand"), F.lit(0).cast("long")).alias("day_demand"),
    )


def each_hour(daily: DataFrame) -> DataFrame:
    """The rows of ``daily_demand`` hour by hour, other columns kept."""
    hour_ts = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    others = [c for c in daily.columns if c != "by_hour"]
    hours = daily.select(*others, F.posexplode("by_hour").alias("hour", "demand"))
    return hours.withColumn("hour_ts", hour_ts)


def daily_demand(
    pairs: DataFrame, demand: DataFrame, window: HistoryWindow, end: dt.datetime, days: list[dt.date] | None = None
) -> DataFrame:
    """Hourly ``demand`` of every (branch, city) pair and service type by day (see
    ``densify``), from the start to ``end`` or on the given ``days`` only. ``by_hour``
    is shorter on the last day if ``end`` is not its last hour."""
    first, last = (min(days), max(days)) if days else (window.start_ts.date(), end.date())
    day = F.explode(F.when(F.lit(last) >= F.lit(first), F.sequence(F.lit(first), F.lit(last))))
    grid = series_table(pairs, window).withColumn("day", day)
    demand = demand.where(F.col("hour_ts") <= ntz(end))
    if days:
        grid, demand = grid.where(F.col("day").isin(days)), demand.where(F.to_date("hour_ts").isin(days))
    daily = densify(grid, demand)
    hours = F.when(F.col("day") == F.lit(end.date()), end.hour + 1).otherwise(24)
    return daily if end.hour == 23 else daily.withColumn("by_hour", F.slice("by_hour", 1, hours))


def dense_hourly_demand(
    keyed: DataFrame, cities: DataFrame, window: HistoryWindow, end: dt.datetime | None = None
) -> DataFrame:
    """Demand of every mapped series for every hour from the start to ``end``
    (the last order's hour by default), zeros included."""
    end = end or window.end_ts
    pairs = mapped_branches(series_branches(keyed, cities))
    parts = series_partitions(window, keyed.sparkSession)
    daily = daily_demand(pairs, hourly_demand(keyed, cities, parts), window, end)
    return each_hour(daily).select(*HOURLY_KEYS, "demand")


def training_days(
    pairs: DataFrame, demand: DataFrame, window: HistoryWindow, days: list[dt.date] | None = None
) -> DataFrame:
    """The training table by series and day, on the given ``days`` only if there are any.

    ISO year, week, weekday and running week index are the same all day, so they are
    worked out before the hours are exploded.
    """
    daily = daily_demand(pairs, demand, window, window.train_end_ts, days)
    return daily.select("*", *day_features(F.col("day"), ntz(window.start_ts)))


def daily_history(keyed: DataFrame, cities: DataFrame, window: HistoryWindow) -> DataFrame:
    """The training table with one row per series and day, as runs store it."""
    pairs = mapped_branches(series_branches(keyed, cities))
    parts = series_partitions(window, keyed.sparkSession)
    return training_days(pairs, hourly_demand(keyed, cities, parts), window)


def training_history(keyed: DataFrame, cities: DataFrame, window: HistoryWindow) -> DataFrame:
    """The training table: dense mapped demand up to the cut, with calendar."""
    return history_rows(daily_history(keyed, cities, window))


def history_rows(daily: DataFrame) -> DataFrame:
    """The training table's rows per hour from those per day."""
    return each_hour(daily).select(*HISTORY_COLUMNS)


def forest_rows(daily: DataFrame, window: HistoryWindow) -> DataFrame:
    """The training table as forests read it: whole series, dealt out to one task per
    core, or to a multiple if a task got more than ``GRID_ROWS_PER_TASK`` hours.

    For every level of the trees each task sends counts for all their nodes, so the cost
    of a fit grows with the tasks.
    """
    n_rows = window.n_branches * len(window.service_types) * window.n_hours()
    cores = daily.sparkSession.sparkContext.defaultParallelism
    return history_rows(by_series(daily, cores * max(1, math.ceil(n_rows / GRID_ROWS_PER_TASK / cores))))
