"""The source tables of a run, read once with declared schemas."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourwise.config import ForecastConfig
from hourwise.operators.history import (
    HistoryWindow,
    active_orders,
    collect_window,
    keyed_orders,
)
from hourwise.session import file_system
from hourwise.sources.tables import (
    read_branch_cities,
    read_order_feed,
    read_orders,
    read_orders_audit,
)

# Run settings of the published order snapshot: history from Monday
# 2025-01-06, snapshot and run date Monday 2026-06-15.
SNAPSHOT = ForecastConfig(since=dt.date(2025, 1, 6), as_of=dt.date(2026, 6, 15))

ORDERS_TABLE = "delivery_orders"
CITIES_TABLE = "branch_cities"
FEED_TABLE = "order_feed"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern from which a stream reads all files of a table, which
    is either one file or a folder of part files."""
    path = table_path(tables_dir, name)
    files, as_path = file_system(spark, path)
    return (path, "*.parquet") if files.getFileStatus(as_path(path)).isDirectory() else (tables_dir, f"{name}.parquet")


@dataclass
class Inputs:
    """Orders and branch cities of one run, with derived frames built lazily."""

    spark: SparkSession
    orders: DataFrame
    cities: DataFrame
    config: ForecastConfig

    @cached_property
    def active(self) -> DataFrame:
        return active_orders(self.orders, self.config.since)

    @cached_property
    def keyed(self) -> DataFrame:
        return keyed_orders(self.active)

    @cached_property
    def window(self) -> HistoryWindow:
        return collect_window(self.keyed, self.config.as_of)


def load_inputs(
    spark: SparkSession, tables_dir: str, config: ForecastConfig = SNAPSHOT
) -> Inputs:
    """Read the order extract and branch cities stored under ``tables_dir``."""
    return Inputs(
        spark,
        read_orders(spark, table_path(tables_dir, ORDERS_TABLE)),
        read_branch_cities(spark, table_path(tables_dir, CITIES_TABLE)),
        config,
    )


def load_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_feed(spark, table_path(tables_dir, FEED_TABLE))


def load_orders_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_orders_audit(spark, table_path(tables_dir, ORDERS_TABLE))
