"""Keeping an order table current while its change feed arrives as a stream.

The table is a folder with three parts, each partitioned by ranges of order id:
``base`` holds the orders before any change, ``changes`` the deciding event per
order of each micro-batch, and ``orders`` the current orders, for readers. A batch
rebuilds the ranges it touches in ``orders`` from the other two. The deciding
event is taken over all batches, so late and redelivered events change nothing,
and a batch repeated after a restart writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourwise.operators.feed import latest_changes, merge_feed
from hourwise.sources.tables import FEED_SCHEMA, ORDER_SCHEMA

IDS_PER_RANGE = 1 << 20


def id_range(ids_per_range: int) -> Column:
    """Number of the range that an order id lies in, -1 without an id."""
    return F.coalesce(F.floor(F.col("order_id") / ids_per_range), F.lit(-1)).cast("long").alias("id_range")


def create_order_table(orders: DataFrame, table: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Start a table from an order extract. Orders grow by id, so that changes,
    mostly of recent orders, touch few ranges."""
    ranged = orders.select(*ORDER_SCHEMA.fieldNames(), id_range(ids_per_range))
    ranged.repartition("id_range").write.partitionBy("id_range").parquet(f"{table}/base")
    base = orders.sparkSession.read.parquet(f"{table}/base")
    base.repartition("id_range").write.partitionBy("id_range").parquet(f"{table}/orders")


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    """The current orders."""
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{table}/orders").select(*ORDER_SCHEMA.fieldNames())


def start_feed_upsert(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    ids_per_range: int = IDS_PER_RANGE,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start applying the feed in ``source_dir`` to ``table``, which
    ``create_order_table`` made with the same ``ids_per_range``. ``after_batch`` is
    called when a batch is in the table, and again if the batch is repeated."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, table, ids_per_range)
        if after_batch:
            after_batch()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Log one batch of events and rebuild the ranges of the orders it names."""
    log = f"{table}/changes/batch_id={batch_id}"
    events = latest_changes(batch).select("*", id_range(ids_per_range))
    events.repartition("id_range").write.mode("overwrite").partitionBy("id_range").parquet(log)
    # One number per range, so that the reads below skip all other ranges.
    touched = [r.id_range for r in spark.read.schema(events.schema).parquet(log).select("id_range").distinct().collect()]
    if not touched:
        return
    within = F.col("id_range").isin(touched)
    base = spark.read.parquet(f"{table}/base").where(within)
    changes = spark.read.schema(events.schema).parquet(f"{table}/changes").where(within)
    current = merge_feed(base, latest_changes(changes)).select("*", id_range(ids_per_range)).persist()
    try:
        current.repartition("id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "id_range"
        ).parquet(f"{table}/orders")
        filled = {r.id_range for r in current.select("id_range").distinct().collect()}
        for emptied in set(touched) - filled:  # all of its orders were deleted
            current.drop("id_range").limit(0).write.mode("overwrite").parquet(f"{table}/orders/id_range={emptied}")
    finally:
        current.unpersist()


def compact(spark: SparkSession, table: str, new_table: str) -> None:
    """Copy a table whose stream is stopped, with one logged event per order.

    Its change time stays, deletes included, so that an older event that arrives
    later still changes nothing. The stream goes on with the copy.
    """
    changes = spark.read.parquet(f"{table}/changes")
    folded = latest_changes(changes).join(changes.select("order_id", "id_range").distinct(), "order_id")
    for part, rows in (
        ("base", spark.read.parquet(f"{table}/base")),
        ("changes/batch_id=-1", folded),
        ("orders", spark.read.parquet(f"{table}/orders")),
    ):
        rows.repartition("id_range").write.partitionBy("id_range").parquet(f"{new_table}/{part}")
