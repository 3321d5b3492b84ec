"""What jobs move and store grows no faster than it must."""

import os
import re
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from hourwise.config import ForestParams
from hourwise.operators import forest
from hourwise.operators import history as hist
from hourwise.operators import model, reports
from hourwise.plans import queries
from hourwise.plans.forecast import forecast_stages
from hourwise.plans.inputs import SNAPSHOT, load_inputs
from hourwise.session import work_dir
from hourwise.sources.tables import read_forecast
from tests.test_model_laws import planted


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_training_table_shuffles_no_row_per_hour(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    plan = plan_of(hist.training_history(inputs.keyed, inputs.cities, inputs.window))
    assert "Join" not in plan[: plan.index("posexplode")]
    assert "Exchange" not in plan[: plan.index("posexplode")]


def test_a_run_stores_its_large_tables_in_columns(spark, sf0001):
    stages = forecast_stages(load_inputs(spark, sf0001), "slot_mean", materialize=True)
    for table in (stages.training, stages.base):
        files = table.inputFiles()
        assert files and all(f.endswith(".parquet") for f in files)


def test_repeated_orders_are_sought_in_more_tasks_when_there_are_more(spark, monkeypatch):
    rows = [(n % 900, None, None) for n in range(1000)]
    orders = spark.createDataFrame(rows, "order_id LONG, ready_ts TIMESTAMP_NTZ, cancel_ts TIMESTAMP_NTZ")
    monkeypatch.setattr(reports, "IDS_PER_TASK", 20, raising=False)
    found = reports.duplicate_order_ids(orders, SNAPSHOT.since)
    assert found.count() == 100
    assert re.search(r"hashpartitioning\(order_id#\d+L, 50\)", plan_of(found))


def test_a_run_stores_a_row_per_day_not_per_hour(spark, sf0001):
    stages = forecast_stages(load_inputs(spark, sf0001), "slot_mean", materialize=True)
    files = stages.training.inputFiles()
    assert spark.read.parquet(*files).count() * 24 == stages.training.count()


def test_a_forest_is_fitted_in_one_task_per_core(spark, sf0001):
    """Each task sends statistics of all nodes, however few rows it has."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "100")
        training = queries.forest_history(queries.forest_inputs(spark, sf0001))
        assert training.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quantiles_sort_a_row_per_demand_not_per_hour(spark):
    """Made-up series of 100 hours with demands 0, 3 and 7, and one without any known."""
    rows = [(1, 1, "x", 0)] * 50 + [(1, 1, "x", 3)] * 44 + [(1, 1, "x", 7)] * 6 + [(2, 1, "x", None)]
    history = spark.createDataFrame(rows, "branch_id int, service_type_id int, city string, demand long")
    found = reports.hourly_demand_quantiles(history)
    assert {tuple(r) for r in found.collect()} == {(1, 1, "x", 100, 7, 0, 7), (2, 1, "x", 1, None, None, None)}
    assert "percentile" not in plan_of(found)


def test_the_last_day_of_a_history_may_be_incomplete(spark):
    """Made-up orders until 05:00 on the second day, which has six hours then."""
    orders = spark.createDataFrame([(1, 1, 1, "2026-01-05 03:10:00"), (2, 1, 1, "2026-01-06 05:20:00")], "order_id long, branch_id int, service_type_id int, ready_ts string")
    orders = orders.withColumn("ready_ts", F.col("ready_ts").cast("timestamp_ntz"))
    cities = spark.createDataFrame([(1, "x")], "branch_id int, city string")
    window = hist.collect_window(orders, SNAPSHOT.as_of)
    dense = hist.dense_hourly_demand(orders, cities, window)
    assert (dense.count(), dense.agg(F.sum("demand")).first()[0]) == (30, 2)
    days = hist.training_days(cities, hist.hourly_demand(orders, cities), window)
    assert {r.weekday: r.n for r in model.slot_mean_profile(days).groupBy("weekday").agg(F.sum("n_hours").alias("n")).collect()} == {1: 24, 2: 6}


def test_each_task_sends_one_row_per_node_of_a_forest(spark):
    """Whatever the number of weeks, hours and branches that a node may be split at."""
    series, frame = forest.series_cells(planted(spark))
    params = ForestParams(num_trees=2)
    low, high = np.full((2, 5), -np.inf), np.full((2, 5), np.inf)
    count = partial(forest.count_nodes, frame=frame, tree=np.arange(2), low=low, high=high, params=params)
    counts = series.coalesce(1).mapInArrow(count, forest.COUNTS).collect()
    assert sorted(r.node for r in counts) == [0, 1]
    assert all(len(r.branches) == 2 and sum(r.branch_n) == sum(r.n[:7]) for r in counts)


def test_orders_are_shuffled_once_for_a_history(spark, sf0001):
    """Dealt out by series, then counted and filled up where they lie."""
    inputs = load_inputs(spark, sf0001)
    plan = plan_of(hist.daily_history(inputs.keyed, inputs.cities, inputs.window))
    to_orders = plan[: plan.index("FileScan")]
    assert to_orders.count("Exchange hashpartitioning") == 1
    assert to_orders.index("Exchange") > to_orders.rindex("HashAggregate")
