"""Declared schemas, readers and the forecast sink.

Readers never infer types: the file's own schema is checked against the
declared one first (a footer read, no data), then only the declared columns
are scanned, so Catalyst prunes every other column at the Parquet reader.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.session import file_system
from hourwise.sources.versions import publish, read_parts

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("ready_ts", T.TimestampNTZType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("service_type_id", T.IntegerType()),
        T.StructField("cancel_ts", T.TimestampNTZType()),
    ]
)

# Extra order columns used only by data-quality reports.
ORDER_AUDIT_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields + [T.StructField("created_ts", T.TimestampNTZType())]
)

BRANCH_CITY_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("change_ts", T.TimestampNTZType()),
        T.StructField("ready_ts", T.TimestampNTZType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("service_type_id", T.IntegerType()),
        T.StructField("cancel_ts", T.TimestampNTZType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("service_type_id", T.IntegerType()),
        T.StructField("detail_level", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("forecast", T.LongType()),
        T.StructField("run_date", T.DateType()),
    ]
)


class SchemaMismatch(ValueError):
    """A source lacks a needed column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` with a declared schema after checking the stored one."""
    stored = spark.read.format(fmt).load(path).schema
    check_schema(stored, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


def read_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The order extract: id, ready time, branch, service type, cancellation."""
    return read_declared(spark, path, ORDER_SCHEMA, fmt)


def read_orders_audit(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The order extract with its entry time, for late-row reports."""
    return read_declared(spark, path, ORDER_AUDIT_SCHEMA, fmt)


def read_branch_cities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The branch-to-city mapping, values exactly as stored."""
    return read_declared(spark, path, BRANCH_CITY_SCHEMA, fmt)


def read_order_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The change feed of the order system."""
    return read_declared(spark, path, FEED_SCHEMA, fmt)


def read_orders_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower: str,
    upper: str,
    num_partitions: int,
) -> DataFrame:
    """The order extract from a database, split into ranges of ready time.

    Each of ``num_partitions`` tasks reads one slice of ``ready_ts`` between
    ``lower`` and ``upper``, so the source is scanned in parallel.
    """
    # Without the option Spark reads zone-less times as zoned ones.
    df = spark.read.option("preferTimestampNTZ", "true").jdbc(
        url,
        table,
        column="ready_ts",
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties,
    )
    check_schema(df.schema, ORDER_SCHEMA, table)
    return df.select(*ORDER_SCHEMA.fieldNames())


def read_branch_cities_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The branch-to-city mapping from a database; small, so one task reads it."""
    df = spark.read.jdbc(url, table, properties=properties)
    check_schema(df.schema, BRANCH_CITY_SCHEMA, table)
    return df.select(*BRANCH_CITY_SCHEMA.fieldNames())


def append_forecast_jdbc(forecast: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append a run's rows to a database table, one transaction per partition."""
    check_schema(forecast.schema, FORECAST_SCHEMA, "forecast")
    forecast.select(*FORECAST_SCHEMA.fieldNames()).write.mode("append").jdbc(url, table, properties=properties)


def append_forecast(forecast: DataFrame, target: str) -> None:
    """Append a run's rows to the forecast table, partitioned by ``run_date``.

    The table is created on the first write. Earlier runs, including earlier
    runs of the same date, are kept: a rerun adds a second set of rows. The rows
    are written to a folder that readers ignore until the run is listed, so a run
    stopped midway leaves no rows behind and can simply be rerun.
    """
    check_schema(forecast.schema, FORECAST_SCHEMA, "forecast")
    run = uuid.uuid4().hex
    forecast.select(*FORECAST_SCHEMA.fieldNames()).write.partitionBy("run_date").parquet(f"{target}/_runs/run={run}")
    publish_run(forecast.sparkSession, target, run)


def publish_run(spark: SparkSession, target: str, run: str) -> None:
    """Add a written run to the list that readers go by, after all earlier ones."""
    publish(spark, target, lambda runs: runs | {run: {"arrival": len(runs) + 1}})


def _forecast_runs(spark: SparkSession, target: str) -> DataFrame:
    """All published runs with their ``run``, and without one those that older
    versions of the job moved into ``run_date=`` folders of the table."""
    files, as_path = file_system(spark, target)
    folders = [f"{target}/_runs/run={run}" for run in read_parts(spark, target)[1]]
    schema = T.StructType([*FORECAST_SCHEMA.fields, T.StructField("run", T.StringType())])
    runs = [spark.read.schema(schema).option("basePath", f"{target}/_runs").parquet(*folders)] if folders else []
    if not runs or files.globStatus(as_path(f"{target}/run_date=*")):
        runs.append(spark.read.schema(FORECAST_SCHEMA).parquet(target).withColumn("run", F.lit(None).cast("string")))
    return reduce(DataFrame.unionByName, runs)


def read_forecast(spark: SparkSession, target: str) -> DataFrame:
    """The forecast history table with its declared column order."""
    return _forecast_runs(spark, target).select(*FORECAST_SCHEMA.fieldNames())


def read_current_forecast(spark: SparkSession, target: str) -> DataFrame:
    """The rows now valid: for each branch, service type and day those of the latest
    run date that has any, and of its runs those of the one published last."""
    listed = [(run, about["arrival"]) for run, about in read_parts(spark, target)[1].items()]
    arrivals = F.broadcast(spark.createDataFrame(listed, "run STRING, arrival LONG"))  # one row per run
    rows = _forecast_runs(spark, target).join(arrivals, "run", "left")
    run_order = F.struct("run_date", F.coalesce("arrival", F.lit(0)))
    slot = Window.partitionBy("branch_id", "service_type_id", "forecast_date")
    return rows.withColumn("_valid", run_order == F.max(run_order).over(slot)).where("_valid").select(*FORECAST_SCHEMA.fieldNames())
