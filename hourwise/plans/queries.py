"""Named jobs over the order snapshot tables stored in one folder.

Every function takes ``(spark, tables_dir)``, reads ``delivery_orders``,
``branch_cities`` and ``order_feed`` from that folder with declared schemas,
runs with the snapshot's run settings (``SNAPSHOT``) and returns a lazy
DataFrame. Where a result can be stated exactly, a DuckDB SQL text over the
same tables (``*_SQL``) states it independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
from dataclasses import replace

from hourwise.operators import calendar as cal
from hourwise.operators import forest_batches
from hourwise.operators import history as hist
from hourwise.operators import model
from hourwise.operators import reports
from hourwise.operators import trend
from hourwise.config import ForestParams
from hourwise.functions.time import ntz
from hourwise.plans import stored_history
from hourwise.plans.forecast import forecast_stages, run_forecast
from hourwise.plans.inputs import (
    CITIES_TABLE,
    ORDERS_TABLE,
    SNAPSHOT,
    Inputs,
    load_feed,
    load_inputs,
    load_orders_audit,
    stream_source,
    table_path,
)
from hourwise.session import fresh_path, stored
from hourwise.sources.tables import append_forecast as append_rows
from hourwise.sources.tables import read_current_forecast, read_forecast, read_orders

# Shared DuckDB building blocks: the snapshot's history start 2025-01-06 and
# run date 2026-06-15 (so the training cut is at most 2026-06-14 23:00).
BASE_SQL = """
WITH active AS (
  SELECT order_id, ready_ts, branch_id, service_type_id
  FROM delivery_orders
  WHERE ready_ts >= TIMESTAMP '2025-01-06 00:00:00' AND cancel_ts IS NULL
),
keyed AS (
  SELECT * FROM active WHERE branch_id IS NOT NULL AND service_type_id IS NOT NULL
),
bounds AS (
  SELECT CAST(CAST(min(ready_ts) AS DATE) AS TIMESTAMP) AS start_ts,
         date_trunc('hour', max(ready_ts)) AS end_ts,
         CAST(least(CAST(max(ready_ts) AS DATE), DATE '2026-06-14') AS TIMESTAMP)
           + INTERVAL 23 HOUR AS cut_ts
  FROM keyed
),
pairs AS (
  SELECT DISTINCT k.branch_id, c.city
  FROM (SELECT DISTINCT branch_id FROM keyed) k
  LEFT JOIN branch_cities c ON k.branch_id = c.branch_id
),
types AS (SELECT DISTINCT service_type_id FROM keyed),
hours AS (
  SELECT unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS hour_ts FROM bounds
),
hd AS (
  SELECT k.branch_id, k.service_type_id, c.city,
         date_trunc('hour', k.ready_ts) AS hour_ts, count(k.order_id) AS demand
  FROM keyed k JOIN branch_cities c ON k.branch_id = c.branch_id
  WHERE c.city IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
dense AS (
  SELECT p.branch_id, t.service_type_id, p.city, h.hour_ts,
         coalesce(hd.demand, 0) AS demand
  FROM pairs p CROSS JOIN types t CROSS JOIN hours h
  LEFT JOIN hd ON hd.branch_id = p.branch_id AND hd.service_type_id = t.service_type_id
              AND hd.city = p.city AND hd.hour_ts = h.hour_ts
  WHERE p.city IS NOT NULL
),
training AS (
  SELECT d.branch_id, d.service_type_id, d.city, d.hour_ts,
         CAST(isoyear(d.hour_ts) AS INTEGER) AS iso_year,
         CAST(week(d.hour_ts) AS INTEGER) AS iso_week,
         CAST(isodow(d.hour_ts) AS INTEGER) AS weekday,
         CAST(hour(d.hour_ts) AS INTEGER) AS hour,
         CAST(date_diff('day', date_trunc('week', b.start_ts), date_trunc('week', d.hour_ts)) // 7
              + 1 AS INTEGER) AS week_index,
         CAST(d.demand AS BIGINT) AS demand
  FROM dense d CROSS JOIN bounds b
  WHERE d.hour_ts <= b.cut_ts
)
"""


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order extract as every later stage reads it (five declared columns)."""
    return load_inputs(spark, tables_dir).orders


LOAD_ORDERS_SQL = """
SELECT order_id, ready_ts, branch_id, service_type_id, cancel_ts FROM delivery_orders
"""


def load_branch_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch-to-city mapping, values exactly as stored."""
    return load_inputs(spark, tables_dir).cities


LOAD_BRANCH_CITIES_SQL = "SELECT branch_id, city FROM branch_cities"


def active_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that count as demand: ready since the history start, not cancelled."""
    return load_inputs(spark, tables_dir).active


ACTIVE_ORDERS_SQL = BASE_SQL + "SELECT * FROM active"


def orders_with_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active orders with their branch city (every mapping row) and ready hour."""
    inputs = load_inputs(spark, tables_dir)
    return hist.orders_with_city(inputs.active, inputs.cities)


ORDERS_WITH_CITY_SQL = (
    BASE_SQL
    + """
SELECT a.order_id, date_trunc('hour', a.ready_ts) AS hour_ts, a.branch_id,
       a.service_type_id, c.city
FROM active a LEFT JOIN branch_cities c ON a.branch_id = c.branch_id
"""
)


def history_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hour, last hour and training cut of the history."""
    inputs = load_inputs(spark, tables_dir)
    return hist.history_bounds(inputs.keyed, inputs.config.as_of)


HISTORY_BOUNDS_SQL = BASE_SQL + "SELECT start_ts, end_ts, cut_ts FROM bounds"


def series_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (branch, city) pairs the forecast builds series for."""
    inputs = load_inputs(spark, tables_dir)
    return hist.series_branches(inputs.keyed, inputs.cities)


SERIES_BRANCHES_SQL = BASE_SQL + "SELECT branch_id, city FROM pairs"


def series_service_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service types every forecast branch is crossed with."""
    return hist.series_service_types(load_inputs(spark, tables_dir).keyed)


SERIES_SERVICE_TYPES_SQL = BASE_SQL + "SELECT service_type_id FROM types"


def history_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of the history, the time axis of the dense series."""
    inputs = load_inputs(spark, tables_dir)
    return cal.history_hours(hist.history_bounds(inputs.keyed, inputs.config.as_of))


HISTORY_HOURS_SQL = BASE_SQL + "SELECT hour_ts FROM hours"


def history_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series, unmapped branches included, × every history hour."""
    inputs = load_inputs(spark, tables_dir)
    return hist.history_grid(inputs.keyed, inputs.cities, inputs.window)


HISTORY_GRID_SQL = (
    BASE_SQL
    + """
SELECT p.branch_id, p.city, t.service_type_id, h.hour_ts
FROM pairs p CROSS JOIN types t CROSS JOIN hours h
"""
)


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active orders per branch, city, service type and hour that has orders."""
    inputs = load_inputs(spark, tables_dir)
    return hist.hourly_demand(inputs.keyed, inputs.cities)


HOURLY_DEMAND_SQL = BASE_SQL + "SELECT branch_id, service_type_id, city, hour_ts, demand FROM hd"


def dense_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand of every mapped series over the whole history, zeros included."""
    inputs = load_inputs(spark, tables_dir)
    return hist.dense_hourly_demand(inputs.keyed, inputs.cities, inputs.window)


DENSE_HOURLY_DEMAND_SQL = (
    BASE_SQL + "SELECT branch_id, service_type_id, city, hour_ts, demand FROM dense"
)


def hour_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO year, week, weekday, hour and running week of every history hour."""
    inputs = load_inputs(spark, tables_dir)
    return cal.hour_calendar(hist.history_bounds(inputs.keyed, inputs.config.as_of))


HOUR_CALENDAR_SQL = (
    BASE_SQL
    + """
SELECT h.hour_ts,
       CAST(isoyear(h.hour_ts) AS INTEGER) AS iso_year,
       CAST(week(h.hour_ts) AS INTEGER) AS iso_week,
       CAST(isodow(h.hour_ts) AS INTEGER) AS weekday,
       CAST(hour(h.hour_ts) AS INTEGER) AS hour,
       CAST(date_diff('day', date_trunc('week', b.start_ts), date_trunc('week', h.hour_ts)) // 7
            + 1 AS INTEGER) AS week_index
FROM hours h CROSS JOIN bounds b
"""
)


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast's training table: dense mapped demand up to the cut."""
    inputs = load_inputs(spark, tables_dir)
    return hist.training_history(inputs.keyed, inputs.cities, inputs.window)


TRAINING_HISTORY_SQL = BASE_SQL + "SELECT * FROM training"


def week_index_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO weeks numbered from the history start to 40 days after the run date."""
    inputs = load_inputs(spark, tables_dir)
    return cal.week_index_calendar(
        hist.history_bounds(inputs.keyed, inputs.config.as_of), inputs.config
    )


WEEK_INDEX_CALENDAR_SQL = (
    BASE_SQL
    + """
, sundays AS (
  SELECT CAST(unnest(generate_series(
           CAST(b.start_ts AS DATE) + CAST((7 - isodow(b.start_ts)) % 7 AS INTEGER),
           DATE '2026-07-25', INTERVAL 7 DAY)) AS DATE) AS sunday,
         b.start_ts
  FROM bounds b
)
SELECT CAST(isoyear(sunday) AS INTEGER) AS iso_year,
       CAST(week(sunday) AS INTEGER) AS iso_week,
       CAST(date_diff('day', date_trunc('week', start_ts), date_trunc('week', sunday)) // 7
            + 1 AS INTEGER) AS week_index,
       CAST(sunday - INTERVAL 6 DAY AS DATE) AS week_start
FROM sundays
"""
)


def horizon_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running week numbers of the weeks the 32-day horizon touches."""
    inputs = load_inputs(spark, tables_dir)
    return cal.horizon_weeks(hist.history_bounds(inputs.keyed, inputs.config.as_of), inputs.config)


HORIZON_WEEKS_SQL = (
    BASE_SQL
    + """
, days AS (
  SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS week_start
  FROM (SELECT unnest(generate_series(DATE '2026-06-15', DATE '2026-07-16', INTERVAL 1 DAY)) AS d)
)
SELECT CAST(date_diff('day', date_trunc('week', b.start_ts), days.week_start) // 7
            + 1 AS INTEGER) AS week_index,
       days.week_start
FROM days CROSS JOIN bounds b
"""
)


def future_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series × every hour of days 0-31, with the model's features."""
    inputs = load_inputs(spark, tables_dir)
    return cal.future_grid(inputs.keyed, inputs.cities, inputs.window, inputs.config)


FUTURE_SQL = """
, future_hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-06-15 00:00:00', TIMESTAMP '2026-07-16 23:00:00',
                                INTERVAL 1 HOUR)) AS hour_ts
),
future AS (
  SELECT p.branch_id, t.service_type_id, p.city, h.hour_ts,
         CAST(isoyear(h.hour_ts) AS INTEGER) AS iso_year,
         CAST(week(h.hour_ts) AS INTEGER) AS iso_week,
         CAST(isodow(h.hour_ts) AS INTEGER) AS weekday,
         CAST(hour(h.hour_ts) AS INTEGER) AS hour,
         CAST(date_diff('day', date_trunc('week', b.start_ts), date_trunc('week', h.hour_ts)) // 7
              + 1 AS INTEGER) AS week_index
  FROM pairs p CROSS JOIN types t CROSS JOIN future_hours h CROSS JOIN bounds b
)
"""

FUTURE_GRID_SQL = BASE_SQL + FUTURE_SQL + "SELECT * FROM future"



# The slot-mean forecast chain in DuckDB: profile, horizon, trends, growth,
# adjustment and the published rows. Horizon days 2026-06-15 .. 2026-07-16;
# days 0-6 end before 2026-06-22, days 0-10 before 2026-06-26.
CHAIN_SQL = """
, profile AS (
  SELECT branch_id, service_type_id, weekday, hour,
         avg(demand) AS mean_demand, count(*) AS n_hours
  FROM training GROUP BY 1, 2, 3, 4
),
slot AS (
  SELECT f.*, coalesce(CAST(round_even(p.mean_demand, 0) AS BIGINT), 0) AS demand
  FROM future f LEFT JOIN profile p
    ON p.branch_id = f.branch_id AND p.service_type_id = f.service_type_id
   AND p.weekday = f.weekday AND p.hour = f.hour
),
extended AS (
  SELECT * FROM training
  UNION ALL
  SELECT * FROM slot WHERE hour_ts < TIMESTAMP '2026-06-22 00:00:00'
),
weekly AS (
  SELECT city, service_type_id, week_index, CAST(sum(demand) AS BIGINT) AS demand,
         count(DISTINCT weekday) AS n_days
  FROM training WHERE city IS NOT NULL GROUP BY 1, 2, 3
),
weekly_ext AS (
  SELECT city, service_type_id, week_index, CAST(sum(demand) AS BIGINT) AS demand,
         count(DISTINCT weekday) AS n_days
  FROM extended WHERE city IS NOT NULL GROUP BY 1, 2, 3
),
city_trends_whole AS (
  SELECT city, service_type_id, count(*) AS n_weeks,
         CASE WHEN count(*) > 1 THEN count(*) * sum(x * y) - sum(x) * sum(y) ELSE 0 END AS rise,
         CASE WHEN count(*) > 1 THEN sum(y) * sum(x * x) - sum(x) * sum(x * y) ELSE sum(y) END AS start,
         CASE WHEN count(*) > 1 THEN count(*) * sum(x * x) - sum(x) * sum(x) ELSE 1 END AS scale
  FROM (SELECT *, CAST(week_index AS HUGEINT) AS x, CAST(demand AS HUGEINT) AS y FROM weekly WHERE n_days = 7)
  GROUP BY 1, 2
),
city_trends AS (
  SELECT city, service_type_id, CAST(rise AS DOUBLE) / scale AS slope,
         CAST(start AS DOUBLE) / scale AS intercept, n_weeks
  FROM city_trends_whole
),
forecast_trends_whole AS (
  SELECT city, service_type_id, count(*) AS n_weeks,
         CASE WHEN count(*) > 1 THEN count(*) * sum(x * y) - sum(x) * sum(y) ELSE 0 END AS rise,
         CASE WHEN count(*) > 1 THEN sum(y) * sum(x * x) - sum(x) * sum(x * y) ELSE sum(y) END AS start,
         CASE WHEN count(*) > 1 THEN count(*) * sum(x * x) - sum(x) * sum(x) ELSE 1 END AS scale
  FROM (SELECT *, CAST(week_index AS HUGEINT) AS x, CAST(demand AS HUGEINT) AS y FROM weekly_ext WHERE n_days = 7)
  GROUP BY 1, 2
),
forecast_trends AS (
  SELECT city, service_type_id, CAST(rise AS DOUBLE) / scale AS slope,
         CAST(start AS DOUBLE) / scale AS intercept, n_weeks
  FROM forecast_trends_whole
),
hweeks AS (
  SELECT CAST(unnest(generate_series(
           date_diff('day', date_trunc('week', start_ts), DATE '2026-06-15') // 7 + 1,
           date_diff('day', date_trunc('week', start_ts), DATE '2026-07-16') // 7 + 1)) AS INTEGER)
           AS week_index
  FROM bounds
),
levels AS (
  SELECT t.city, t.service_type_id, h.week_index,
         t.rise * h.week_index + t.start AS whole_level, CAST(whole_level AS DOUBLE) / t.scale AS level
  FROM city_trends_whole t CROSS JOIN hweeks h
),
fc_levels AS (
  SELECT t.city, t.service_type_id, h.week_index,
         t.rise * h.week_index + t.start AS whole_level, CAST(whole_level AS DOUBLE) / t.scale AS level
  FROM forecast_trends_whole t CROSS JOIN hweeks h
),
growth AS (
  SELECT city, service_type_id, week_index, level,
         CASE WHEN row_number() OVER w = 1 THEN 0.0
              WHEN bool_or(whole_level = 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 0.0
              ELSE CAST(whole_level AS DOUBLE) / first_value(whole_level) OVER w END AS growth
  FROM levels WINDOW w AS (PARTITION BY city, service_type_id ORDER BY week_index)
),
fc_growth AS (
  SELECT city, service_type_id, week_index, level,
         CASE WHEN row_number() OVER w = 1 THEN 0.0
              WHEN bool_or(whole_level = 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 0.0
              ELSE CAST(whole_level AS DOUBLE) / first_value(whole_level) OVER w END AS growth
  FROM fc_levels WINDOW w AS (PARTITION BY city, service_type_id ORDER BY week_index)
),
ratios AS (
  SELECT city, service_type_id, week_index, level,
         CASE WHEN lag(level) OVER w IS NULL OR lag(whole_level) OVER w = 0 THEN NULL
              ELSE CAST(whole_level AS DOUBLE) / lag(whole_level) OVER w END AS ratio
  FROM levels WINDOW w AS (PARTITION BY city, service_type_id ORDER BY week_index)
),
adjusted AS (
  SELECT s.branch_id, s.service_type_id, s.city, s.hour_ts, s.week_index, s.demand,
         CASE WHEN s.hour_ts < TIMESTAMP '2026-06-26 00:00:00' THEN 1.0
              ELSE coalesce(g.growth, 0.0) END AS growth
  FROM slot s LEFT JOIN fc_growth g
    ON g.city = s.city AND g.service_type_id = s.service_type_id AND g.week_index = s.week_index
),
adjusted2 AS (
  SELECT *, demand * growth AS adjusted FROM adjusted
),
hourly_rows AS (
  SELECT branch_id, service_type_id, city, 'hourly' AS detail_level,
         CAST(hour_ts AS DATE) AS forecast_date, CAST(hour(hour_ts) AS INTEGER) AS hour,
         demand AS forecast
  FROM slot WHERE hour_ts < TIMESTAMP '2026-06-26 00:00:00'
),
daily_rows AS (
  SELECT branch_id, service_type_id, city, CAST(hour_ts AS DATE) AS forecast_date,
         CAST(round_even(sum(demand) * max(growth), 0) AS BIGINT) AS forecast
  FROM adjusted2
  WHERE city IS NOT NULL AND hour_ts >= TIMESTAMP '2026-06-26 00:00:00'
  GROUP BY 1, 2, 3, 4
),
published AS (
  SELECT branch_id, service_type_id, detail_level, forecast_date, hour, forecast,
         DATE '2026-06-15' AS run_date
  FROM hourly_rows
  UNION ALL
  SELECT branch_id, service_type_id, 'daily', forecast_date, CAST(NULL AS INTEGER), forecast,
         DATE '2026-06-15'
  FROM daily_rows
)
"""

FULL_SQL = BASE_SQL + FUTURE_SQL + CHAIN_SQL


def slot_mean_stages(inputs: Inputs, materialize: bool = False):
    return forecast_stages(inputs, "slot_mean", materialize=materialize)


def trend_stages(inputs: Inputs):
    """The stages of a slot-mean run. The forecast and the trends both read the history,
    so it is built once and stored by day."""
    days = stored(hist.daily_history(inputs.keyed, inputs.cities, inputs.window), "training")
    return forecast_stages(inputs, "slot_mean", days=days)


def slot_mean_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean demand per branch, service type, weekday and hour of the history."""
    inputs = load_inputs(spark, tables_dir)
    return model.slot_mean_profile(hist.daily_history(inputs.keyed, inputs.cities, inputs.window))


SLOT_MEAN_PROFILE_SQL = FULL_SQL + "SELECT * FROM profile"


def slot_mean_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base forecast with the forest replaced by the rounded slot mean."""
    return slot_mean_stages(load_inputs(spark, tables_dir)).base


SLOT_MEAN_FORECAST_SQL = FULL_SQL + "SELECT * FROM slot"


def extended_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training history plus the predicted days 0-6, as the trend fit reads it."""
    return trend_stages(load_inputs(spark, tables_dir)).extended


EXTENDED_HISTORY_SQL = FULL_SQL + "SELECT * FROM extended"


def weekly_city_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly demand per city and service type of the actual history."""
    inputs = load_inputs(spark, tables_dir)
    training = hist.training_history(inputs.keyed, inputs.cities, inputs.window)
    return trend.weekly_city_demand(training)


WEEKLY_CITY_DEMAND_SQL = FULL_SQL + "SELECT * FROM weekly"


def _history_lines(inputs: Inputs) -> DataFrame:
    training = hist.training_history(inputs.keyed, inputs.cities, inputs.window)
    return trend.fit_city_trends(trend.weekly_city_demand(training))


def city_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares line per city and service type over complete weeks."""
    return _history_lines(load_inputs(spark, tables_dir)).drop(*trend.LINE_COLUMNS)


CITY_TRENDS_SQL = FULL_SQL + "SELECT * FROM city_trends"


def forecast_city_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines as the job fits them: history plus the predicted first week."""
    return trend_stages(load_inputs(spark, tables_dir)).lines.drop(*trend.LINE_COLUMNS)


FORECAST_CITY_TRENDS_SQL = FULL_SQL + "SELECT * FROM forecast_trends"


def trend_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly growth of each history trend line over the horizon weeks."""
    inputs = load_inputs(spark, tables_dir)
    first, last = cal.horizon_week_range(inputs.window, inputs.config)
    return trend.trend_growth(_history_lines(inputs), first, last).drop(*trend.GROWTH_PARTS)


TREND_GROWTH_SQL = FULL_SQL + "SELECT * FROM growth"


def weekly_trend_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-on-week ratio of each history trend line over the horizon weeks."""
    inputs = load_inputs(spark, tables_dir)
    first, last = cal.horizon_week_range(inputs.window, inputs.config)
    return trend.weekly_trend_ratio(_history_lines(inputs), first, last)


WEEKLY_TREND_RATIO_SQL = FULL_SQL + "SELECT * FROM ratios"


def adjusted_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot-mean hours with the weekly city growth applied from day 11."""
    return trend_stages(load_inputs(spark, tables_dir)).adjusted.drop(*trend.GROWTH_PARTS)


ADJUSTED_FORECAST_SQL = (
    FULL_SQL
    + """
SELECT branch_id, service_type_id, city, hour_ts, week_index, demand, growth, adjusted
FROM adjusted2
"""
)


def daily_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth-adjusted daily totals for days 11-31 of mapped series."""
    return trend_stages(load_inputs(spark, tables_dir)).daily


DAILY_FORECAST_SQL = FULL_SQL + "SELECT * FROM daily_rows"


def hourly_forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows for days 0-10 in the published shape, city kept."""
    return slot_mean_stages(load_inputs(spark, tables_dir)).hourly


HOURLY_FORECAST_ROWS_SQL = FULL_SQL + "SELECT * FROM hourly_rows"


def demand_forecast_slot_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with the slot mean as predictor, appended to a new table.

    Returns the rows of the run date as stored in that table.
    """
    stages = slot_mean_stages(load_inputs(spark, tables_dir), materialize=True)
    target = fresh_path(spark, "forecast")
    append_rows(stages.published, target)
    return read_forecast(spark, target)


DEMAND_FORECAST_SLOT_MEAN_SQL = FULL_SQL + "SELECT * FROM published"


def append_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one run to an empty table, then again as a rerun would.

    The table ends up holding every row twice: appends never overwrite.
    """
    stages = slot_mean_stages(load_inputs(spark, tables_dir), materialize=True)
    target = fresh_path(spark, "forecast")
    rows = stages.published.checkpoint(eager=True)
    append_rows(rows, target)
    append_rows(rows, target)
    return read_forecast(spark, target)


APPEND_FORECAST_SQL = (
    FULL_SQL + "SELECT * FROM published UNION ALL SELECT * FROM published"
)


# The size of the forest that the jobs below grow. Sampling, features and seed are
# those of the production model, which ``run_forecast`` takes by default.
JOB_FOREST = ForestParams(num_trees=20, max_depth=12)


def forest_inputs(spark: SparkSession, tables_dir: str, forest: ForestParams = JOB_FOREST):
    inputs = load_inputs(spark, tables_dir)
    inputs.config = inputs.config.with_forest(
        num_trees=forest.num_trees, max_depth=forest.max_depth
    )
    return inputs


def forest_history(inputs: Inputs) -> DataFrame:
    """The training table for a forest, read from where it is stored by day."""
    days = stored(hist.daily_history(inputs.keyed, inputs.cities, inputs.window), "training")
    return hist.forest_rows(days, inputs.window)


def sized_forest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a forest of ``JOB_FOREST`` size for every series and hour of days 0-31, rounded."""
    return forecast_stages(forest_inputs(spark, tables_dir), "forest", materialize=True).base


def demand_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the forest on the training history; one row describing the model."""
    inputs = forest_inputs(spark, tables_dir)
    training = forest_history(inputs)
    fitted = model.fit_demand_model(training, inputs.window, inputs.config.forest)
    return model.describe_model(fitted, training)


def sized_forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² of a forest fitted without the last week of history, on that week."""
    inputs = forest_inputs(spark, tables_dir)
    training = forest_history(inputs)
    return model.holdout_score(training, inputs.window, inputs.config.forest)


def sized_forest_out_of_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² of a forest of ``JOB_FOREST`` size on the rows its trees never saw. It grows
    in five batches, each of which leaves out a fifth of the rows."""
    inputs = forest_inputs(spark, tables_dir)
    training = forest_history(inputs)
    forest = replace(inputs.config.forest, batch_trees=JOB_FOREST.num_trees // 5)
    return forest_batches.stored_forest(training, inputs.window, forest).out_of_bag_score(training)


def sized_forest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with the forest, appended to a new forecast table."""
    config = SNAPSHOT.with_forest(max_depth=JOB_FOREST.max_depth)
    return run_forecast(
        spark,
        table_path(tables_dir, ORDERS_TABLE),
        table_path(tables_dir, CITIES_TABLE),
        fresh_path(spark, "forecast"),
        config.since,
        config.as_of,
        num_trees=JOB_FOREST.num_trees,
        config=config,
    )


# Reports on orders and series.


def unmapped_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches with active orders but no city: forecast hourly only."""
    inputs = load_inputs(spark, tables_dir)
    return reports.unmapped_branches(inputs.keyed, inputs.cities)


UNMAPPED_BRANCHES_SQL = (
    BASE_SQL
    + """
SELECT branch_id, count(order_id) AS n_orders, min(ready_ts) AS first_ready_ts,
       max(ready_ts) AS last_ready_ts
FROM keyed
WHERE branch_id NOT IN (SELECT branch_id FROM branch_cities WHERE city IS NOT NULL)
GROUP BY 1
"""
)


def conflicting_branch_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches listed more than once in the city mapping."""
    return reports.conflicting_branch_cities(load_inputs(spark, tables_dir).cities)


CONFLICTING_BRANCH_CITIES_SQL = r"""
SELECT branch_id, count(*) AS n_rows, count(DISTINCT city) AS n_cities,
       count(DISTINCT lower(regexp_replace(city, '^\s+|\s+$', '', 'g'))) AS n_cities_folded,
       coalesce(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), [])
         AS cities
FROM branch_cities GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that occur more than once, each occurrence counted as an order."""
    inputs = load_inputs(spark, tables_dir)
    return reports.duplicate_order_ids(inputs.orders, inputs.config.since)


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS n_rows, count(DISTINCT ready_ts) AS n_ready_ts,
       count(*) FILTER (WHERE ready_ts >= TIMESTAMP '2025-01-06 00:00:00' AND cancel_ts IS NULL)
         AS n_active
FROM delivery_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def series_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last ready hour, orders and busy hours per branch and type."""
    return reports.series_activity(load_inputs(spark, tables_dir).keyed)


SERIES_ACTIVITY_SQL = (
    BASE_SQL
    + """
SELECT branch_id, service_type_id, min(date_trunc('hour', ready_ts)) AS first_hour,
       max(date_trunc('hour', ready_ts)) AS last_hour, count(order_id) AS n_orders,
       count(DISTINCT date_trunc('hour', ready_ts)) AS n_hours
FROM keyed GROUP BY 1, 2
"""
)


def prebooked_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders ready after the training cut, per ready day and service type."""
    inputs = load_inputs(spark, tables_dir)
    return reports.prebooked_orders(inputs.keyed, inputs.window.cut_ts)


PREBOOKED_ORDERS_SQL = (
    BASE_SQL
    + """
SELECT CAST(k.ready_ts AS DATE) AS ready_date, k.service_type_id, count(*) AS n_rows,
       count(k.order_id) AS n_orders
FROM keyed k CROSS JOIN bounds b
WHERE date_trunc('hour', k.ready_ts) > b.cut_ts GROUP BY 1, 2
"""
)


def daily_city_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active orders per city, service type and ready day."""
    inputs = load_inputs(spark, tables_dir)
    return reports.daily_city_demand(inputs.keyed, inputs.cities)


DAILY_CITY_DEMAND_SQL = (
    BASE_SQL
    + """
SELECT c.city, k.service_type_id, CAST(k.ready_ts AS DATE) AS ready_date,
       count(k.order_id) AS n_orders
FROM keyed k JOIN branch_cities c ON k.branch_id = c.branch_id
WHERE c.city IS NOT NULL GROUP BY 1, 2, 3
"""
)


def cancellation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of cancelled orders per branch and service type."""
    inputs = load_inputs(spark, tables_dir)
    return reports.cancellation_share(inputs.orders, inputs.config.since)


CANCELLATION_SHARE_SQL = """
SELECT branch_id, service_type_id, CAST(date_trunc('week', ready_ts) AS DATE) AS week_start,
       count(*) AS n_orders, count(cancel_ts) AS n_cancelled,
       count(cancel_ts) / count(*) AS cancel_share
FROM delivery_orders
WHERE ready_ts >= TIMESTAMP '2025-01-06 00:00:00' AND order_id IS NOT NULL
  AND branch_id IS NOT NULL AND service_type_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def _training(inputs: Inputs) -> DataFrame:
    return hist.training_history(inputs.keyed, inputs.cities, inputs.window)


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour of the day of each training series."""
    return reports.peak_hours(_training(load_inputs(spark, tables_dir)))


PEAK_HOURS_SQL = (
    BASE_SQL
    + """
, by_hour AS (
  SELECT branch_id, service_type_id, city, hour, avg(demand) AS mean_demand
  FROM training GROUP BY 1, 2, 3, 4
)
SELECT branch_id, service_type_id, city, hour AS peak_hour, mean_demand
FROM (SELECT *, row_number() OVER (PARTITION BY branch_id, service_type_id, city
                                   ORDER BY mean_demand DESC, hour) AS rn FROM by_hour)
WHERE rn = 1
"""
)


def top_branches_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest branches of each city in the four weeks before the run."""
    inputs = load_inputs(spark, tables_dir)
    as_of = inputs.config.as_of
    return reports.top_branches_by_city(
        inputs.orders, inputs.cities, as_of - dt.timedelta(days=28), as_of
    )


TOP_BRANCHES_BY_CITY_SQL = """
WITH counts AS (
  SELECT branch_id, count(*) AS n_orders FROM delivery_orders
  WHERE ready_ts >= TIMESTAMP '2026-05-18 00:00:00' AND ready_ts < TIMESTAMP '2026-06-15 00:00:00'
    AND cancel_ts IS NULL AND order_id IS NOT NULL AND branch_id IS NOT NULL
    AND service_type_id IS NOT NULL
  GROUP BY 1
),
pairs AS (SELECT DISTINCT branch_id, city FROM branch_cities WHERE city IS NOT NULL),
ranked AS (
  SELECT p.city, CAST(row_number() OVER (PARTITION BY p.city ORDER BY c.n_orders DESC,
                                         c.branch_id) AS INTEGER) AS rank,
         c.branch_id, c.n_orders
  FROM counts c JOIN pairs p ON p.branch_id = c.branch_id WHERE c.n_orders > 0
)
SELECT * FROM ranked WHERE rank <= 3
"""


def series_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, zero hours and total demand of each training series."""
    return reports.series_sparsity(_training(load_inputs(spark, tables_dir)))


SERIES_SPARSITY_SQL = (
    BASE_SQL
    + """
SELECT branch_id, service_type_id, city, count(*) AS n_hours,
       count(*) FILTER (WHERE demand = 0) AS zero_hours,
       count(*) FILTER (WHERE demand = 0) / count(*) AS zero_share,
       CAST(sum(demand) AS BIGINT) AS total_demand
FROM training GROUP BY 1, 2, 3
"""
)


def approx_hourly_demand_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly demand per series."""
    return reports.hourly_demand_quantiles(_training(load_inputs(spark, tables_dir)))


def approx_distinct_orders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per city and day, exact pair count beside it."""
    inputs = load_inputs(spark, tables_dir)
    return reports.approx_distinct_orders_daily(inputs.keyed, inputs.cities)


def late_entered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active orders entered after their ready hour had passed, per day."""
    audit = load_orders_audit(spark, tables_dir)
    since = SNAPSHOT.since
    keyed = hist.keyed_orders(
        audit.where((F.col("ready_ts") >= F.lit(since).cast("timestamp_ntz")) & F.col("cancel_ts").isNull())
    )
    return reports.late_entered_orders(keyed)


LATE_ENTERED_ORDERS_SQL = """
WITH k AS (
  SELECT * FROM delivery_orders
  WHERE ready_ts >= TIMESTAMP '2025-01-06 00:00:00' AND cancel_ts IS NULL
    AND branch_id IS NOT NULL AND service_type_id IS NOT NULL
)
SELECT CAST(ready_ts AS DATE) AS ready_date, count(*) AS n_active,
       count(*) FILTER (WHERE created_ts >= date_trunc('hour', ready_ts) + INTERVAL 1 HOUR)
         AS n_late,
       max(CAST(floor(epoch_us(created_ts - ready_ts) / 1000000.0) AS BIGINT))
         FILTER (WHERE created_ts >= date_trunc('hour', ready_ts) + INTERVAL 1 HOUR)
         AS max_delay_s
FROM k GROUP BY 1
"""


QUARANTINE_ORDERS_SQL = """
SELECT order_id, ready_ts, branch_id, service_type_id, cancel_ts,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN ready_ts IS NULL THEN 'null_ready_ts'
            WHEN branch_id IS NULL THEN 'null_branch_id'
            ELSE 'null_service_type_id' END AS reason
FROM delivery_orders
WHERE order_id IS NULL OR ready_ts IS NULL OR branch_id IS NULL OR service_type_id IS NULL
"""

# The change feed.

FEED_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_ts DESC, change_id DESC)
      AS rn
    FROM (SELECT DISTINCT * FROM order_feed WHERE change_ts <= {instant})
  ) WHERE rn = 1
),
merged AS (
  SELECT order_id, ready_ts, branch_id, service_type_id, cancel_ts FROM delivery_orders
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM latest)
  UNION ALL
  SELECT order_id, ready_ts, branch_id, service_type_id, cancel_ts FROM latest
  WHERE op <> 'delete'
)
"""

MERGED_SQL = FEED_SQL.format(instant="TIMESTAMP '9999-12-31 00:00:00'")


LATEST_ORDER_CHANGES_SQL = (
    MERGED_SQL
    + """
SELECT order_id, change_id, op, change_ts, ready_ts, branch_id, service_type_id, cancel_ts
FROM latest
"""
)


MERGE_ORDER_FEED_SQL = MERGED_SQL + "SELECT * FROM merged"


# The snapshot instant of the as-of query: midnight before the run date's eve.
SNAPSHOT_INSTANT = dt.datetime(2026, 6, 14)


ORDER_SNAPSHOT_AS_OF_SQL = (
    FEED_SQL.format(instant="TIMESTAMP '2026-06-14 00:00:00'") + "SELECT * FROM merged"
)


REFRESHED_HOURLY_DEMAND_SQL = (
    MERGED_SQL
    + """
SELECT branch_id, service_type_id, date_trunc('hour', ready_ts) AS hour_ts,
       count(order_id) AS demand
FROM merged
WHERE ready_ts >= TIMESTAMP '2025-01-06 00:00:00' AND cancel_ts IS NULL
  AND branch_id IS NOT NULL AND service_type_id IS NOT NULL
GROUP BY 1, 2, 3
"""
)


# Streams over a stored table: its files are read as a file stream until nothing is
# left.


HOURLY_DEMAND_STREAM_SQL = """
SELECT branch_id, service_type_id, date_trunc('hour', ready_ts) AS hour_ts,
       count(order_id) AS demand
FROM delivery_orders
WHERE ready_ts >= TIMESTAMP '2025-01-06 00:00:00' AND cancel_ts IS NULL
  AND branch_id IS NOT NULL AND service_type_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def feed_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table after a stream has applied the change feed files."""
    from hourwise.plans.inputs import FEED_TABLE
    from hourwise.streaming.feed_upsert import create_order_table, read_order_table, start_feed_upsert

    table, checkpoint = fresh_path(spark, "order-table"), fresh_path(spark, "checkpoint")
    create_order_table(load_inputs(spark, tables_dir).orders, table)
    source, files = stream_source(spark, tables_dir, FEED_TABLE)
    query = start_feed_upsert(spark, source, table, checkpoint, file_glob=files)
    query.awaitTermination()
    return read_order_table(spark, table)


HOURLY_DEMAND_STREAM_COMPACTED_SQL = (
    f"SELECT CAST(hour_ts AS DATE) AS day, * FROM ({HOURLY_DEMAND_STREAM_SQL})"
)


FEED_UPSERT_STREAM_SQL = MERGED_SQL + "SELECT * FROM merged"


CLEAN_BRANCH_CITIES_SQL = r"""
WITH trimmed AS (
  SELECT branch_id, nullif(regexp_replace(city, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '') AS spelling
  FROM branch_cities
),
spellings AS (
  SELECT lower(spelling) AS name, spelling, count(DISTINCT branch_id) AS n
  FROM trimmed WHERE spelling IS NOT NULL GROUP BY ALL
),
common AS (
  SELECT name, spelling FROM spellings
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, spelling) = 1
),
branches AS (
  SELECT branch_id, count(DISTINCT lower(spelling)) AS n_cities, min(lower(spelling)) AS name
  FROM trimmed GROUP BY 1
)
SELECT branch_id, CASE WHEN n_cities = 1 THEN spelling END AS city, n_cities,
       CASE n_cities WHEN 1 THEN 'ok' WHEN 0 THEN 'no_city' ELSE 'conflict' END AS status
FROM branches LEFT JOIN common USING (name)
"""


MIDWEEK = dt.date(2026, 6, 18)


REFRESHED_TRAINING_HISTORY_SQL = (
    FEED_SQL.format(instant="TIMESTAMP '2026-06-17 23:59:59.999999'")
    + BASE_SQL.replace("WITH active", ", active", 1).replace("FROM delivery_orders", "FROM merged").replace("DATE '2026-06-14'", "DATE '2026-06-17'")
    + "SELECT * FROM training"
)


ORDER_VERSIONS_SQL = """
WITH events AS (
  SELECT *, lead(change_ts) OVER (PARTITION BY order_id ORDER BY change_ts, change_id) AS valid_to
  FROM (SELECT DISTINCT * FROM order_feed)
)
SELECT order_id, ready_ts, branch_id, service_type_id, cancel_ts, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(change_ts) FROM order_feed f WHERE f.order_id = o.order_id) AS valid_to
FROM delivery_orders o
UNION ALL
SELECT order_id, ready_ts, branch_id, service_type_id, cancel_ts, change_ts, valid_to
FROM events WHERE op <> 'delete' AND valid_to IS DISTINCT FROM change_ts
"""


def longest_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's longest stretch without orders: closures, late openings and
    failed extracts, all of which the forecast learns as zero demand."""
    inputs = load_inputs(spark, tables_dir)
    return reports.longest_order_gaps(inputs.keyed, inputs.window)


LONGEST_ORDER_GAPS_SQL = (
    BASE_SQL
    + """
, counted AS (SELECT branch_id, date_trunc('hour', ready_ts) AS hour_ts FROM keyed WHERE order_id IS NOT NULL),
every AS (
  SELECT b.branch_id, h.hour_ts, count(c.hour_ts) AS n
  FROM (SELECT DISTINCT branch_id FROM counted, bounds WHERE hour_ts <= cut_ts) b
  CROSS JOIN (SELECT hour_ts FROM hours, bounds WHERE hour_ts <= cut_ts) h
  LEFT JOIN counted c ON c.branch_id = b.branch_id AND c.hour_ts = h.hour_ts
  GROUP BY 1, 2
),
usual AS (
  SELECT *, avg(n) OVER (PARTITION BY branch_id, isodow(hour_ts), hour(hour_ts)) AS mean,
         sum(CAST(n > 0 AS INTEGER)) OVER (PARTITION BY branch_id ORDER BY hour_ts) AS stretch
  FROM every
),
gaps AS (
  SELECT branch_id, min(hour_ts) AS gap_start, max(hour_ts) AS gap_end, count(*) AS n_hours, sum(mean) AS usual_orders
  FROM usual WHERE n = 0 GROUP BY branch_id, stretch
)
SELECT * FROM gaps
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY n_hours DESC, gap_start) = 1
"""
)


FORECAST_TRACKING_STREAM_SQL = (
    MERGED_SQL
    + ", clear AS (SELECT branch_id, city FROM ("
    + CLEAN_BRANCH_CITIES_SQL
    + ") WHERE status = 'ok')"
    + FULL_SQL.replace("WITH active", ", active", 1).replace("branch_cities", "clear")
    + """
, arrived AS (
  SELECT branch_id, service_type_id, date_trunc('hour', ready_ts) AS hour_ts, count(*) AS n_orders
  FROM merged
  WHERE cancel_ts IS NULL AND order_id IS NOT NULL AND branch_id IS NOT NULL AND service_type_id IS NOT NULL
    AND ready_ts >= TIMESTAMP '2026-06-15 00:00:00' AND ready_ts < TIMESTAMP '2026-06-26 00:00:00'
  GROUP BY ALL
),
expected AS (
  SELECT branch_id, service_type_id, forecast_date + to_hours(hour) AS hour_ts, forecast
  FROM published WHERE detail_level = 'hourly'
)
SELECT branch_id, service_type_id, hour_ts, coalesce(forecast, 0) AS forecast, coalesce(n_orders, 0) AS n_orders,
       sum(coalesce(n_orders, 0) - coalesce(forecast, 0))
         OVER (PARTITION BY branch_id, service_type_id, CAST(hour_ts AS DATE) ORDER BY hour_ts) AS day_ahead
FROM expected FULL JOIN arrived USING (branch_id, service_type_id, hour_ts)
"""
)
