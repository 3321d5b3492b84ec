"""Reports on the orders and series behind the forecast.

Each report aggregates per branch (or per branch and hour/day) *before* it
joins the city mapping, so a branch holding a large share of the orders
reaches any join or shuffle as a handful of pre-aggregated rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.time import floor_hour, ntz, week_monday
from hourwise.operators.cities import without_edges
from hourwise.operators.history import HistoryWindow, city_multiplicity, hourly_counts

SERIES = ["branch_id", "service_type_id", "city"]
#: Orders that one task groups by id, in a few hundred MB.
IDS_PER_TASK = 500_000


def unmapped_branches(keyed: DataFrame, cities: DataFrame) -> DataFrame:
    """Branches with active orders but no mapping row with a city."""
    per_branch = keyed.groupBy("branch_id").agg(
        F.count("order_id").alias("n_orders"),
        F.min("ready_ts").alias("first_ready_ts"),
        F.max("ready_ts").alias("last_ready_ts"),
    )
    mapped = cities.where(F.col("city").isNotNull()).select("branch_id").distinct()
    return per_branch.join(mapped, "branch_id", "left_anti")


def fold_city(city):
    """City name without surrounding white space, lower-cased."""
    return F.lower(without_edges(city))


def conflicting_branch_cities(cities: DataFrame) -> DataFrame:
    """Branches with more than one mapping row, and how many cities they name."""
    return (
        cities.groupBy("branch_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("city")).alias("cities"),
            F.countDistinct(fold_city(F.col("city"))).alias("n_cities_folded"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "branch_id",
            "n_rows",
            F.size("cities").cast("long").alias("n_cities"),
            "n_cities_folded",
            "cities",
        )
    )


def duplicate_order_ids(orders: DataFrame, since: dt.date) -> DataFrame:
    """Order ids with more than one row: rows, distinct ready times, active rows.

    Nearly every id is a group of its own, which no task can combine beforehand. So
    the number of tasks grows with the orders, and the memory of one task does not.
    """
    active = (F.col("ready_ts") >= ntz(since)) & F.col("cancel_ts").isNull()
    known = orders.where(F.col("order_id").isNotNull())
    tasks = max(int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(known.count() / IDS_PER_TASK))
    return (
        known.select("order_id", "ready_ts", "cancel_ts")
        .repartition(tasks, "order_id")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("ready_ts").alias("n_ready_ts"),
            F.count(F.when(active, F.lit(1))).alias("n_active"),
        )
        .where(F.col("n_rows") > 1)
    )


def series_activity(keyed: DataFrame) -> DataFrame:
    """First and last hour, orders and hours with orders per branch and type.

    Built on the hourly counts, so no distinct-count over raw orders is needed.
    """
    return (
        hourly_counts(keyed)
        .groupBy("branch_id", "service_type_id")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            F.sum("demand").cast("long").alias("n_orders"),
            F.count(F.lit(1)).alias("n_hours"),
        )
    )


def prebooked_orders(keyed: DataFrame, cut_ts: dt.datetime) -> DataFrame:
    """Orders whose ready hour lies after the training cut, per day and type."""
    return (
        keyed.where(floor_hour(F.col("ready_ts")) > ntz(cut_ts))
        .groupBy(F.to_date("ready_ts").alias("ready_date"), "service_type_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("order_id").alias("n_orders"))
    )


def daily_city_demand(keyed: DataFrame, cities: DataFrame) -> DataFrame:
    """Active orders per city, service type and ready day, as the join counts them."""
    per_branch = keyed.groupBy(
        "branch_id", "service_type_id", F.to_date("ready_ts").alias("ready_date")
    ).agg(F.count("order_id").alias("n"))
    return (
        per_branch.join(city_multiplicity(cities), "branch_id")
        .groupBy("city", "service_type_id", "ready_date")
        .agg(F.sum(F.col("n") * F.col("n_rows")).cast("long").alias("n_orders"))
    )


def cancellation_share(orders: DataFrame, since: dt.date) -> DataFrame:
    """Weekly share of cancelled orders per branch and service type."""
    return (
        orders.where(
            (F.col("ready_ts") >= ntz(since))
            & F.col("order_id").isNotNull()
            & F.col("branch_id").isNotNull()
            & F.col("service_type_id").isNotNull()
        )
        .groupBy("branch_id", "service_type_id", week_monday(F.col("ready_ts")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count("cancel_ts").alias("n_cancelled"))
        .withColumn("cancel_share", F.col("n_cancelled") / F.col("n_orders"))
    )


def peak_hours(history: DataFrame) -> DataFrame:
    """Hour of day with the highest mean demand per series, lowest hour on ties."""
    by_hour = history.groupBy(*SERIES, "hour").agg(F.avg("demand").alias("mean_demand"))
    best = by_hour.groupBy(*SERIES).agg(
        F.max(F.struct(F.col("mean_demand"), (-F.col("hour")).alias("neg_hour"))).alias("best")
    )
    return best.select(
        *SERIES,
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.mean_demand").alias("mean_demand"),
    )


def top_branches_by_city(
    orders: DataFrame, cities: DataFrame, start: dt.date, end: dt.date, k: int = 3
) -> DataFrame:
    """The ``k`` branches with most orders per city in ``[start, end)``.

    Ties go to the lower branch id. Spark limits each window group before the
    shuffle, so only ``k`` candidates per city and task are exchanged.
    """
    counts = (
        orders.where(
            (F.col("ready_ts") >= ntz(start))
            & (F.col("ready_ts") < ntz(end))
            & F.col("cancel_ts").isNull()
            & F.col("order_id").isNotNull()
            & F.col("branch_id").isNotNull()
            & F.col("service_type_id").isNotNull()
        )
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    pairs = cities.where(F.col("city").isNotNull()).select("branch_id", "city").distinct()
    ranked = counts.where(F.col("n_orders") > 0).join(pairs, "branch_id")
    w = Window.partitionBy("city").orderBy(F.col("n_orders").desc(), F.col("branch_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("city", "rank", "branch_id", "n_orders")
    )


def series_sparsity(history: DataFrame) -> DataFrame:
    """Hours, zero hours, their share and total demand per training series."""
    return (
        history.groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.count(F.when(F.col("demand") == 0, F.lit(1))).alias("zero_hours"),
            F.sum("demand").cast("long").alias("total_demand"),
        )
        .select(
            *SERIES,
            "n_hours",
            "zero_hours",
            (F.col("zero_hours") / F.col("n_hours")).alias("zero_share"),
            "total_demand",
        )
    )


def hourly_demand_quantiles(history: DataFrame) -> DataFrame:
    """Median and 95th percentile of hourly demand per series: the demand with which
    that share of the hours is reached, in ascending order.

    A series has many hours but few different demands, so the hours of each demand are
    counted where they lie and only the counts are sorted.
    """
    counts = history.groupBy(*SERIES, "demand").agg(F.count(F.lit(1)).alias("n"), F.count("demand").alias("n_known"))
    series = Window.partitionBy(*SERIES)
    upto = F.sum("n_known").over(series.orderBy("demand"))
    ranked = counts.withColumns({"upto": upto, "of": F.sum("n_known").over(series)})
    quantile = lambda percent: F.min(F.when(F.col("upto") >= F.ceil(F.col("of") * percent / 100), F.col("demand"))).cast("long")
    return ranked.groupBy(*SERIES).agg(
        F.sum("n").alias("n_hours"),
        F.max("demand").cast("long").alias("max_demand"),
        quantile(50).alias("p50"),
        quantile(95).alias("p95"),
    )


def approx_distinct_orders_daily(
    keyed: DataFrame, cities: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Exact pair count and estimated distinct orders per city and ready day.

    One HLL sketch per branch and day is built where the orders are, then the
    sketches of a city's branches are merged: no raw order id is shuffled to
    the city, and a busy branch contributes one sketch per day.
    """
    per_branch = keyed.groupBy("branch_id", F.to_date("ready_ts").alias("ready_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("order_id", lg_config_k).alias("sketch"),
    )
    return (
        per_branch.join(city_multiplicity(cities), "branch_id")
        .groupBy("city", "ready_date")
        .agg(
            F.sum(F.col("n") * F.col("n_rows")).cast("long").alias("n_rows"),
            F.hll_union_agg("sketch", True).alias("sketch"),
        )
        .select("city", "ready_date", "n_rows", F.hll_sketch_estimate("sketch").alias("approx_orders"))
    )


def late_entered_orders(keyed_audit: DataFrame) -> DataFrame:
    """Per ready day: active rows, rows entered after their ready hour ended,
    and the largest such delay in whole seconds."""
    late = F.col("created_ts") >= floor_hour(F.col("ready_ts")) + F.expr("INTERVAL 1 HOUR")
    delay = F.expr("timestampdiff(SECOND, ready_ts, created_ts)")
    return keyed_audit.groupBy(F.to_date("ready_ts").alias("ready_date")).agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.max(F.when(late, delay)).cast("long").alias("max_delay_s"),
    )


QUARANTINE_CHECKS = [
    ("order_id", "null_order_id"),
    ("ready_ts", "null_ready_ts"),
    ("branch_id", "null_branch_id"),
    ("service_type_id", "null_service_type_id"),
]


def with_defect(orders: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, null when the row is usable."""
    reason = F.lit(None).cast("string")
    for column, name in reversed(QUARANTINE_CHECKS):
        reason = F.when(F.col(column).isNull(), F.lit(name)).otherwise(reason)
    return orders.withColumn("reason", reason)


def longest_order_gaps(keyed: DataFrame, window: HistoryWindow) -> DataFrame:
    """The longest run of hours without orders of each branch, the earliest on ties,
    and ``usual_orders``: what the branch has on average at its weekdays and hours.

    Only hours with orders are sorted, at most one row per branch and hour.
    """
    start, end, hour = ntz(window.start_ts), ntz(window.train_end_ts), F.expr("INTERVAL 1 HOUR")
    slot = [F.weekday("hour_ts").alias("weekday"), F.hour("hour_ts").alias("hour")]
    counts = hourly_counts(keyed).groupBy("branch_id", "hour_ts").agg(F.sum("demand").alias("n")).where((F.col("n") > 0) & (F.col("hour_ts") <= end))
    order = Window.partitionBy("branch_id").orderBy("hour_ts")
    before = F.coalesce(F.lag("hour_ts").over(order) + hour, start)
    after = F.lead("hour_ts").over(order)
    # The hours before each hour with orders, and those after the last one.
    gaps = F.array(F.struct(before.alias("a"), (F.col("hour_ts") - hour).alias("b")), F.when(after.isNull(), F.struct((F.col("hour_ts") + hour).alias("a"), end.alias("b"))))
    length = (F.unix_seconds(F.col("gap.b").cast("timestamp")) - F.unix_seconds(F.col("gap.a").cast("timestamp"))) / 3600 + 1
    found = counts.select("branch_id", gaps.alias("gaps")).select("branch_id", F.explode("gaps").alias("gap")).where("gap.a <= gap.b").select("branch_id", "gap", length.cast("long").alias("n_hours"))
    longest = found.groupBy("branch_id").agg(F.max_by("gap", F.struct("n_hours", -F.unix_seconds(F.col("gap.a").cast("timestamp")))).alias("gap"), F.max("n_hours").alias("n_hours"))
    calendar = keyed.sparkSession.range(1).select(F.explode(F.sequence(start, end, hour)).alias("hour_ts")).groupBy(*slot).agg(F.count("*").alias("n_slots"))
    usual = counts.groupBy("branch_id", *slot).agg(F.sum("n").alias("n")).join(F.broadcast(calendar), ["weekday", "hour"]).select("branch_id", "weekday", "hour", (F.col("n") / F.col("n_slots")).alias("mean"))
    hours = longest.select("*", F.explode(F.sequence("gap.a", "gap.b", hour)).alias("hour_ts")).select("branch_id", "gap", "n_hours", *slot)
    return (
        hours.join(usual, ["branch_id", "weekday", "hour"], "left")
        .groupBy("branch_id", F.col("gap.a").alias("gap_start"), F.col("gap.b").alias("gap_end"), "n_hours")
        .agg(F.coalesce(F.sum("mean"), F.lit(0.0)).alias("usual_orders"))
    )
