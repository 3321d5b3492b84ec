"""The training table, stored by day and brought up to date night by night.

A checksum of each day's hourly counts, kept with the stored day, tells which days
differ after changed, late or deleted orders. Only those are built and written
again. A new branch, service type, city or first day changes every day's rows, and
therefore every checksum.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.time import ntz
from hourwise.operators import history as hist
from hourwise.plans.inputs import Inputs
from hourwise.sources.versions import publish, read_parts

HISTORY_SCHEMA = (
    "branch_id INT, service_type_id INT, city STRING, hour_ts TIMESTAMP_NTZ, iso_year INT, "
    "iso_week INT, weekday INT, hour INT, week_index INT, demand BIGINT"
)
#: Most ranges of days in the filter that the order scan gets.
MOST_RANGES = 20


def day_states(inputs: Inputs) -> dict[str, str]:
    """What each day's training rows depend on: one short text for every day from
    the first order to the training cut."""
    window, keyed, cities = inputs.window, inputs.keyed, inputs.cities
    checksum = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")
    series = hist.mapped_branches(hist.series_branches(keyed, cities)).agg(checksum("branch_id", "city")).first()[0]
    demand = hist.hourly_demand(keyed, cities).where("demand != 0")
    per_day = demand.groupBy(F.to_date("hour_ts").alias("day")).agg(checksum(*hist.HOURLY_KEYS, "demand").alias("sum"))
    sums = {r.day: r.sum for r in per_day.collect()}
    first, end = window.start_ts.date(), window.train_end_ts
    days = [first + dt.timedelta(days=n) for n in range((end.date() - first).days + 1)]
    hours = lambda day: end.hour if day == end.date() else 23
    return {str(d): f"{first} {window.service_types} {series} {sums.get(d)} {hours(d)}" for d in days}


def within(days: list[dt.date]) -> Column:
    """Ready times on the given days or, if they lie in too many ranges, between the
    first and the last. Parquet scans skip what lies outside."""
    days, one = sorted(days), dt.timedelta(days=1)
    starts = [d for i, d in enumerate(days) if i == 0 or days[i - 1] + one != d]
    ends = [d for i, d in enumerate(days) if i == len(days) - 1 or days[i + 1] - one != d]
    if len(starts) > MOST_RANGES:
        starts, ends = starts[:1], ends[-1:]
    found = F.lit(False)
    for first, last in zip(starts, ends):
        found = found | ((F.col("ready_ts") >= ntz(first)) & (F.col("ready_ts") < ntz(last + one)))
    return found


def refresh_history(inputs: Inputs, table: str) -> list[dt.date]:
    """Bring the table at ``table`` to the state of the given orders and run date,
    creating it if needed. Returns the days written again.

    A run that stops before its end leaves the earlier table readable.
    """
    spark = inputs.spark
    states = day_states(inputs)
    _, stored = read_parts(spark, table)
    changed = [dt.date.fromisoformat(d) for d, state in states.items() if stored.get(d, {}).get("state") != state]
    if not changed and stored.keys() == states.keys():
        return []
    folder = f"part-{uuid.uuid4().hex}"
    if changed:
        window = inputs.window
        tasks = hist.grid_partitions(spark, 24 * max(1, window.n_branches) * len(window.service_types)) // int(spark.conf.get("spark.sql.shuffle.partitions"))
        pairs = hist.mapped_branches(hist.series_branches(inputs.keyed, inputs.cities))
        parts = hist.series_partitions(window, spark)
        demand = hist.hourly_demand(inputs.keyed.where(within(changed)), inputs.cities, parts)
        daily = hist.training_days(pairs, demand, window, changed)
        # Moved to the task that writes their day before there is a row per hour.
        daily = daily.repartition("day", F.pmod("branch_id", F.lit(max(1, tasks))))
        rows = hist.each_hour(daily).select(*hist.HISTORY_COLUMNS, "day")
        rows.write.partitionBy("day").parquet(os.path.join(table, folder))
    fresh = {str(d): {"state": states[str(d)], "folder": f"{folder}/day={d}"} for d in changed}
    publish(spark, table, lambda _: {d: fresh.get(d) or stored[d] for d in states})
    return changed


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a stored training table."""
    _, parts = read_parts(spark, table)
    folders = [os.path.join(table, p["folder"]) for p in parts.values()]
    reader = spark.read.schema(HISTORY_SCHEMA)
    return reader.parquet(*folders) if folders else spark.createDataFrame([], HISTORY_SCHEMA)
