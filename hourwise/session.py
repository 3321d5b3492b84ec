"""Spark session settings the jobs are designed for, and their scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join
    # partitions, and turn a sort-merge join into a broadcast when a side
    # turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let a join on (series, hour) use inputs hash-partitioned by series
    # alone, so the dense hourly grid is joined where it is generated.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Keep streaming aggregation state on local disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All times are zone-less wall-clock values; pin the session zone anyway
    # so that zoned helpers never shift them.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "hourwise", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared scratch folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors share. Only when it is unset (a local session, as in tests) is a
    fresh local folder created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="hourwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system that holds ``path``, and its path class."""
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return as_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), as_path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the scratch folder for one run."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


# Where ``stored`` wrote tables within the innermost ``passing_tables``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``stored`` writes within this block are removed at its end, so that
    many runs in a row take no more space than one."""
    before = _written.set([])
    try:
        yield
    finally:
        for path in _written.get():
            files, as_path = file_system(spark, path)
            files.delete(as_path(path), True)
        _written.reset(before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the scratch folder and read back.

    Like a checkpoint this cuts the lineage, but columns are stored compressed: a
    dense history takes a tenth of the space or less.
    """
    path = fresh_path(df.sparkSession, name)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
