"""Hourly order counts kept current while order extract files arrive.

The extract folder is read as a file stream with the declared order schema.
A stateful aggregation keeps the running count of every (branch, service
type, hour); there is no watermark, because a late row must still update its
old hour. Each micro-batch emits the groups it changed (update mode), and
``foreachBatch`` rewrites the days they lie in. The table is partitioned by day
and holds one row per group, so that readers need no further step. Counts are
totals, not increments: a batch replayed after a restart writes the same days
again and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourwise.operators.feed import HOURLY_TABLE_KEYS, counted
from hourwise.functions.time import floor_hour
from hourwise.sources.tables import ORDER_SCHEMA
from hourwise.streaming.partitions import exists, replace_partitions


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    since: dt.date,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the table at ``target``."""
    reader = spark.readStream.schema(ORDER_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = reader.parquet(source_dir)
    counts = (
        counted(orders, since)
        .groupBy("branch_id", "service_type_id", floor_hour(F.col("ready_ts")).alias("hour_ts"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("order_id").alias("demand"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("day", F.to_date("hour_ts")).persist()
        try:
            # The id stays with the checkpoint, so a repeated batch has the same name.
            stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            replace_groups(spark, changed, target, batch_id, stream)
        finally:
            changed.unpersist()

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def replace_groups(spark: SparkSession, changed: DataFrame, target: str, batch_id: int, stream: str = "") -> None:
    """Put the changed groups in place of their old rows. Only their days are read
    and rewritten; counts never fall, so no day is ever left without rows."""

    def rows() -> DataFrame:
        days = [r.day for r in changed.select("day").distinct().collect()]
        stored = spark.read.schema(changed.schema).parquet(target).where(F.col("day").isin(days))
        return changed.unionByName(stored.join(changed, HOURLY_TABLE_KEYS, "left_anti"))

    if changed.isEmpty():
        return
    if exists(spark, target):
        replace_partitions(spark, target, "day", f"{stream}-{batch_id}", rows)
    else:  # nothing to replace; if this run is lost, the batch adds what is missing
        changed.repartition("day").write.partitionBy("day").parquet(target)
