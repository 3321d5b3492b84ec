"""Streams survive restarts and give the batch result whatever the batches."""

import glob
import os
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from hourwise.session import fresh_path
from hourwise.streaming.hourly_counts import replace_groups


def split_into_files(df, n, staging):
    df.repartition(n).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "*.parquet")))


def deliver(files, source):
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(source, f"part-{os.path.basename(f)}-{i}.parquet"))


FEED = "change_id long, order_id long, op string, change_ts string, ready_ts string, branch_id int, service_type_id int, cancel_ts string"


def feed_of(spark, *events):
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("change_ts", "ready_ts", "cancel_ts")}
    return spark.createDataFrame(list(events), FEED).withColumns(times)


def test_a_batch_lost_while_it_replaces_days_can_be_repeated(spark, monkeypatch):
    def counts(*rows):
        df = spark.createDataFrame(list(rows), "branch_id int, service_type_id int, hour_ts string, n_rows long, demand long")
        return df.withColumn("hour_ts", F.col("hour_ts").cast("timestamp_ntz")).withColumn("day", F.to_date("hour_ts"))

    target = fresh_path(spark, "hours")
    old = counts((1, 1, "2026-01-05 10:00:00", 5, 5), (2, 1, "2026-01-05 10:00:00", 3, 3))
    new = counts((1, 1, "2026-01-05 10:00:00", 6, 6))
    replace_groups(spark, old, target, 0)

    class Lost(Exception):
        pass

    def stop(*_):
        raise Lost

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "partitionBy", stop)
        try:
            replace_groups(spark, new, target, 1)
        except Lost:
            shutil.rmtree(os.path.join(target, "day=2026-01-05"))  # as if half way through
    replace_groups(spark, new, target, 1)
    assert {(r.branch_id, r.demand) for r in spark.read.parquet(target).collect()} == {(1, 6), (2, 3)}
