"""Edge cases of the forecast stages on small literal inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourwise.config import ForecastConfig
from hourwise.functions.time import date_from_iso, floor_hour, round_half_even, week_index
from hourwise.operators import history as hist
from hourwise.operators import output as out
from hourwise.operators import trend
from hourwise.plans.inputs import Inputs
from hourwise.session import fresh_path
from hourwise.sources import tables
from hourwise.sources.tables import (
    BRANCH_CITY_SCHEMA,
    ORDER_SCHEMA,
    SchemaMismatch,
    append_forecast,
    read_forecast,
    read_orders,
)

T = dt.datetime
SINCE = dt.date(2020, 9, 21)

# Small made-up order rows, each exercising one rule.
ORDERS = [
    (1, T(2020, 9, 21, 10, 15), 1, 1, None),  # ordinary order
    (2, T(2020, 9, 21, 10, 59, 59), 1, 1, None),  # floors to 10:00
    (2, T(2020, 9, 21, 10, 30), 1, 1, None),  # a repeated id counts again
    (None, T(2020, 9, 21, 12, 0), 1, 1, None),  # a null id does not count
    (3, T(2020, 9, 21, 11, 0), 1, 1, T(2020, 9, 21, 9, 0)),  # cancelled
    (4, T(2020, 9, 20, 23, 59), 1, 1, None),  # before the history start
    (5, T(2020, 9, 22, 5, 0), 2, 2, None),  # last order, end of the grid
    (6, T(2020, 9, 22, 1, 0), 9, 1, None),  # branch without a city
]
CITIES = [(1, "A"), (2, "A"), (3, "B")]


def make_inputs(spark, as_of, orders=ORDERS, cities=CITIES):
    config = ForecastConfig(since=SINCE, as_of=as_of)
    return Inputs(
        spark,
        spark.createDataFrame(orders, ORDER_SCHEMA),
        spark.createDataFrame(cities, BRANCH_CITY_SCHEMA),
        config,
    )


def test_counting_and_gaps(spark):
    inputs = make_inputs(spark, dt.date(2020, 9, 22))
    assert inputs.active.count() == 6
    grid = hist.history_grid(inputs.keyed, inputs.cities, inputs.window)
    assert grid.count() == 180
    assert grid.where(F.col("branch_id") == 3).count() == 0
    dense = hist.dense_hourly_demand(inputs.keyed, inputs.cities, inputs.window)
    assert dense.count() == 120
    nonzero = {
        (r["branch_id"], r["service_type_id"], r["hour_ts"]): r["demand"]
        for r in dense.where("demand > 0").collect()
    }
    assert nonzero == {(1, 1, T(2020, 9, 21, 10)): 3, (2, 2, T(2020, 9, 22, 5)): 1}
    training = hist.training_history(inputs.keyed, inputs.cities, inputs.window)
    assert training.count() == 96
    assert training.agg(F.sum("demand")).first()[0] == 3
    by_branch = {r[0]: r[1] for r in training.groupBy("branch_id").agg(F.sum("demand")).collect()}
    assert by_branch[2] == 0


def test_stale_input_is_not_extended(spark):
    inputs = make_inputs(spark, dt.date(2020, 9, 30))
    training = hist.training_history(inputs.keyed, inputs.cities, inputs.window)
    assert training.count() == 120
    assert training.agg(F.max("hour_ts")).first()[0] == T(2020, 9, 22, 5)


def test_repeated_mapping_row_multiplies(spark):
    inputs = make_inputs(spark, dt.date(2020, 9, 22), cities=CITIES + [(1, "A")])
    demand = hist.hourly_demand(inputs.keyed, inputs.cities)
    row = demand.where((F.col("branch_id") == 1) & (F.col("hour_ts") == T(2020, 9, 21, 10))).first()
    assert row["demand"] == 6


def test_no_active_orders_fails_clearly(spark):
    inputs = make_inputs(spark, dt.date(2020, 9, 22), orders=[ORDERS[4], ORDERS[5]])
    with pytest.raises(hist.NoActiveOrders):
        inputs.window


def test_iso_calendar(spark):
    dates = [
        (dt.date(2020, 9, 21), 2020, 39, 1, 1),
        (dt.date(2020, 9, 27), 2020, 39, 7, 1),
        (dt.date(2021, 1, 3), 2020, 53, 7, 15),
        (dt.date(2021, 1, 4), 2021, 1, 1, 16),
        (dt.date(2024, 12, 30), 2025, 1, 1, 224),
    ]
    df = spark.createDataFrame([(d,) for d, *_ in dates], "d DATE")
    start = F.lit(dt.date(2020, 9, 21))
    got = df.select(
        "d",
        F.extract(F.lit("YEAROFWEEK"), "d"),
        F.weekofyear("d"),
        F.weekday("d") + 1,
        week_index(F.col("d"), start),
    ).collect()
    assert [tuple(r) for r in got] == dates
    rebuilt = df.select(
        date_from_iso(F.extract(F.lit("YEAROFWEEK"), "d"), F.weekofyear("d"), F.weekday("d") + 1)
    ).collect()
    assert [r[0] for r in rebuilt] == [d for d, *_ in dates]


def test_floor_hour_ignores_session_zone(spark):
    # 02:30 does not exist in New York on this day; wall-clock hours still do.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:45' AS ts")
        assert df.select(floor_hour(F.col("ts"))).first()[0] == T(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "levels, expected",
    [
        ([10, 12, 14, 16], [0, 1.2, 1.4, 1.6]),
        ([0, 0, 0], [0, 0, 0]),
        ([4, 2, 0, -2, -4], [0, 0.5, 0, 0, 0]),
        ([3, 1, -1, -3], [0, 1 / 3, -1 / 3, -1]),
        ([0, 2, 4], [0, 0, 0]),
    ],
)
def test_growth(spark, levels, expected):
    slope = float(levels[1] - levels[0])
    intercept = float(levels[0]) - slope * 5
    lines = spark.createDataFrame(
        [("C", 1, slope, intercept, 3)],
        "city STRING, service_type_id INT, slope DOUBLE, intercept DOUBLE, n_weeks BIGINT",
    )
    rows = trend.trend_growth(lines, 5, 5 + len(levels) - 1).orderBy("week_index").collect()
    assert [r["level"] for r in rows] == [float(x) for x in levels]
    assert [r["growth"] for r in rows] == pytest.approx(expected)
    ratios = trend.weekly_trend_ratio(lines, 5, 5 + len(levels) - 1).orderBy("week_index").collect()
    assert ratios[0]["ratio"] is None
    for prev, row in zip(levels, ratios[1:]):
        assert row["ratio"] is None if prev == 0 else row["ratio"] == pytest.approx(row["level"] / prev)


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.5,)], "x DOUBLE")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [0, 2, 2, -2]


def test_daily_sum_rounds_once(spark):
    config = ForecastConfig(since=SINCE, as_of=dt.date(2020, 10, 1))
    day = dt.date(2020, 10, 13)
    hours = [T(2020, 10, 13, h) for h in range(24)]
    adjusted = spark.createDataFrame(
        [(1, 1, "A", h, 3, 1, 1.1, 1.1) for h in hours],
        "branch_id INT, service_type_id INT, city STRING, hour_ts TIMESTAMP_NTZ, "
        "week_index INT, demand BIGINT, growth DOUBLE, adjusted DOUBLE",
    )
    row = out.daily_forecast(adjusted, config).first()
    assert row["forecast_date"] == day and row["forecast"] == 26


def test_short_history_trend(spark):
    weekly = spark.createDataFrame(
        [("A", 1, 3, 70, 7), ("A", 1, 4, 99, 6), ("B", 1, 3, 5, 6)],
        "city STRING, service_type_id INT, week_index INT, demand BIGINT, n_days BIGINT",
    )
    lines = trend.fit_city_trends(weekly).collect()
    assert [(r["city"], r["slope"], r["intercept"], r["n_weeks"]) for r in lines] == [
        ("A", 0.0, 70.0, 1)
    ]


def test_append_twice_keeps_both(spark):
    rows = spark.createDataFrame(
        [(1, 1, "daily", dt.date(2020, 10, 13), None, 5, dt.date(2020, 10, 1))],
        "branch_id INT, service_type_id INT, detail_level STRING, forecast_date DATE, "
        "hour INT, forecast BIGINT, run_date DATE",
    )
    target = fresh_path(spark, "append-test")
    append_forecast(rows, target)
    append_forecast(rows, target)
    assert read_forecast(spark, target).count() == 2


def test_a_run_stopped_before_publishing_leaves_no_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 1, "daily", dt.date(2020, 10, 13), None, 5, dt.date(2020, 10, 1))], tables.FORECAST_SCHEMA)
    target = fresh_path(spark, "append-test")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "publish_run", stop)
        with pytest.raises(KeyboardInterrupt):
            append_forecast(rows, target)
    assert read_forecast(spark, target).count() == 0
    append_forecast(rows, target)
    assert read_forecast(spark, target).collect() == rows.collect()


def test_declared_schema_is_enforced(spark):
    path = fresh_path(spark, "bad-orders")
    spark.createDataFrame(
        [(1, "2020-09-21", 1, 1, None)],
        "order_id BIGINT, ready_ts STRING, branch_id INT, service_type_id INT, cancel_ts TIMESTAMP_NTZ",
    ).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="ready_ts"):
        read_orders(spark, path)
    missing = fresh_path(spark, "short-orders")
    spark.createDataFrame([(1,)], "order_id BIGINT").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column branch_id"):
        read_orders(spark, missing)


def test_lines_that_meet_zero_exactly_stop_growing(spark):
    """Weekly demand made up so that each line has level 0 in week 8, ``n`` weeks long
    and with every slope from -40 to -1. Floating point misses that for some."""
    weekly = spark.range(1, 41).selectExpr("CAST(id AS STRING) AS city", "id AS fall").crossJoin(spark.range(2, 8).withColumnRenamed("id", "n"))
    weekly = weekly.selectExpr("city", "CAST(n AS INT) AS service_type_id", "fall", "explode(sequence(8 - n, 7)) AS week")
    weekly = weekly.selectExpr("city", "service_type_id", "CAST(week AS INT) AS week_index", "fall * (8 - week) AS demand", "7L AS n_days")
    growth = trend.trend_growth(trend.fit_city_trends(weekly), 8, 12)
    assert growth.count() == 40 * 6 * 5
    assert growth.where("growth != 0 OR (week_index = 8 AND level != 0)").count() == 0


@pytest.mark.parametrize("over, under, expected", [(7, 10, 4), (5, 10, 2), (15, 10, 8), (-7, 10, -4), (7, -10, -4), (-5, -10, 2), (3, 10, 2), (7001, 10000, 4), (6999, 10000, 3), (0, 1, 0)])
def test_daily_totals_round_ties_to_even_in_any_order(spark, over, under, expected):
    """Demands of 3 and 2 at a growth of 7/10 make exactly 3.5."""
    config = ForecastConfig(since=SINCE, as_of=dt.date(2020, 10, 1))
    hours = [(1, 1, "A", T(2020, 10, 13, h), 3, d) for h, d in ((1, 3), (2, 2), (3, 0))]
    growth = spark.createDataFrame([("A", 1, 3, over / under, over, under)], "city STRING, service_type_id INT, week_index INT, growth DOUBLE, growth_over LONG, growth_under LONG")
    for rows in (hours, hours[::-1]):
        forecast = spark.createDataFrame(rows, "branch_id INT, service_type_id INT, city STRING, hour_ts TIMESTAMP_NTZ, week_index INT, demand LONG")
        assert out.daily_forecast(out.adjusted_forecast(forecast, growth, config), config).first()["forecast"] == expected
