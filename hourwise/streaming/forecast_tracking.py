"""Orders set beside their hourly forecast while order changes arrive.

After every batch of changes, the hours that the forecast covers are counted again
from the current order table. Nothing is added up over batches: an order that was
moved, cancelled or deleted leaves its old hour, and a batch repeated after a restart
gives the same counts. Each result is published whole, so readers never see half of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourwise.config import ForecastConfig
from hourwise.functions.time import floor_hour, ntz
from hourwise.session import file_system
from hourwise.sources.versions import publish, read_parts
from hourwise.streaming.feed_upsert import IDS_PER_RANGE, read_order_table, start_feed_upsert

KEYS = ["branch_id", "service_type_id", "hour_ts"]
#: Results kept for readers that began before the newest one was published.
KEPT = 3


def hourly_part(published: DataFrame) -> DataFrame:
    """The hourly rows of a published forecast by ``hour_ts``. The hours of a branch
    listed under two cities are published twice and count once."""
    hour_ts = F.col("forecast_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    rows = published.where("detail_level = 'hourly'").withColumn("hour_ts", hour_ts)
    return rows.groupBy(*KEYS).agg(F.max("forecast").alias("forecast"))


def beside_forecast(orders: DataFrame, forecast: DataFrame, config: ForecastConfig) -> DataFrame:
    """Forecast and orders of every hour of the hourly horizon that has either, and
    ``day_ahead``: by how much orders exceed the forecast from midnight to that hour."""
    ready = F.col("ready_ts")
    near = (ready >= ntz(config.as_of)) & (ready < ntz(config.day(config.hourly_days)))
    known = F.col("order_id").isNotNull() & F.col("branch_id").isNotNull() & F.col("service_type_id").isNotNull()
    counts = (
        orders.where(near & known & F.col("cancel_ts").isNull())
        .groupBy("branch_id", "service_type_id", floor_hour(ready).alias("hour_ts"))
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    day = Window.partitionBy("branch_id", "service_type_id", F.to_date("hour_ts")).orderBy("hour_ts")
    sides = forecast.join(counts, KEYS, "full").na.fill(0, ["forecast", "n_orders"])
    return sides.select(*KEYS, "forecast", "n_orders", F.sum(F.col("n_orders") - F.col("forecast")).over(day).alias("day_ahead"))


def read_tracking(spark: SparkSession, target: str) -> DataFrame:
    """The result after the last whole batch."""
    (part,) = read_parts(spark, target)[1]
    return spark.read.parquet(f"{target}/{part}")


def start_tracking(
    spark: SparkSession,
    source_dir: str,
    order_table: str,
    forecast: DataFrame,
    target: str,
    checkpoint: str,
    config: ForecastConfig,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Apply the change feed in ``source_dir`` to ``order_table``, and keep at ``target``
    its orders beside ``forecast``, the rows that were published for ``config.as_of``.

    The first result is there when this returns, before any change has arrived.
    """
    hours, written = hourly_part(forecast), []

    def refresh() -> None:
        part = f"part-{uuid.uuid4().hex}"
        beside_forecast(read_order_table(spark, order_table), hours, config).write.parquet(f"{target}/{part}")
        publish(spark, target, lambda _: {part: {}})
        written.append(part)
        if len(written) > KEPT:
            files, as_path = file_system(spark, target)
            files.delete(as_path(f"{target}/{written.pop(0)}"), True)

    refresh()
    return start_feed_upsert(
        spark, source_dir, order_table, checkpoint, file_glob, max_files_per_trigger, available_now, processing_time, ids_per_range, refresh
    )
