"""Replacing partitions of a stored table so that a lost run can be repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourwise.session import file_system


def exists(spark: SparkSession, path: str) -> bool:
    files, as_path = file_system(spark, path)
    return files.exists(as_path(path))


def replace_partitions(spark: SparkSession, target: str, by: str, batch: str, rows: Callable[[], DataFrame]) -> None:
    """Put ``rows()`` in place of the partitions of ``by`` that they lie in.

    They may be made from the table itself. They are written in full to a folder
    that readers ignore before any partition is touched; if the run is lost
    while it replaces partitions, the same batch starts again from that folder.
    ``batch`` names the batch among those of all streams that ever write the table.
    """
    staged = f"{target}/_staged/{batch}"
    made_here = not exists(spark, f"{staged}/_SUCCESS")
    if made_here:
        rows().repartition(by).write.mode("overwrite").parquet(staged)
    (
        spark.read.parquet(staged)
        .repartition(by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(target)
    )
    if made_here:
        files, as_path = file_system(spark, staged)
        files.delete(as_path(staged), True)
