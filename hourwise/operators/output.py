"""Shaping the published forecast: hourly near term, daily beyond it.

Days ``0 .. hourly_days-1`` are published hour by hour as predicted. Later
days are corrected by the city growth factor and summed per day, rounded once
after summing. Branches without a city are published hourly only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.config import ForecastConfig
from hourwise.functions.time import round_half_even
from hourwise.operators.trend import GROWTH_PARTS, TREND_KEYS, WHOLE

ADJUSTED_COLUMNS = [
    "branch_id",
    "service_type_id",
    "city",
    "hour_ts",
    "week_index",
    "demand",
    "growth",
    "adjusted",
]
PUBLISHED_COLUMNS = [
    "branch_id",
    "service_type_id",
    "detail_level",
    "forecast_date",
    "hour",
    "forecast",
    "run_date",
]


# Largest growth table broadcast to the forecast rows; a row is about 60 bytes.
GROWTH_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows.

    Otherwise it is left to Spark's own join selection. The frame is checkpointed
    first, so counting it does not compute it twice.
    """
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df


def day_offset(ts: Column, config: ForecastConfig) -> Column:
    """Days from the run date (day 0) to the day of ``ts``."""
    return F.datediff(F.to_date(ts), F.lit(config.as_of))


def adjusted_forecast(
    forecast: DataFrame, growth: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Attach growth to each forecast hour and multiply, without rounding.

    Days before ``hourly_days`` keep growth 1, even without a trend; later
    days take their week's growth, or 0 where the city has none.
    """
    g = growth.select(*TREND_KEYS, "week_index", F.col("growth").alias("line_growth"), *GROWTH_PARTS)
    joined = forecast.join(g, [*TREND_KEYS, "week_index"], "left")
    near = day_offset(F.col("hour_ts"), config) < F.lit(config.hourly_days)
    factor = F.when(near, F.lit(1.0)).otherwise(F.coalesce(F.col("line_growth"), F.lit(0.0)))
    over = F.when(near, F.lit(1)).otherwise(F.coalesce("growth_over", F.lit(0)))
    under = F.when(near, F.lit(1)).otherwise(F.coalesce("growth_under", F.lit(1)))
    return joined.select(
        "branch_id",
        "service_type_id",
        "city",
        "hour_ts",
        "week_index",
        "demand",
        factor.alias("growth"),
        (F.col("demand") * factor).alias("adjusted"),
        over.alias("growth_over"),
        under.alias("growth_under"),
    )


def daily_total(adjusted: DataFrame) -> Column:
    """Aggregate of a day's hours: their adjusted demand, rounded half to even once.

    Growth is the same all day, so the day's demand is multiplied once, as a fraction
    of whole numbers; a total of exactly 3.5 is 4 in any order of the hours. Without
    the parts of growth, the rounded products are summed.
    """
    if not set(GROWTH_PARTS) <= set(adjusted.columns):
        return round_half_even(F.coalesce(F.sum("adjusted"), F.lit(0.0)))
    over, under = (F.max(c).cast(WHOLE) for c in GROWTH_PARTS)
    return round_fraction(F.coalesce(F.sum("demand"), F.lit(0)).cast("decimal(18,0)") * over, under)


def round_fraction(over: Column, under: Column) -> Column:
    """over / under of whole numbers, rounded half to even without floating point."""
    left = F.abs(over) % F.abs(under)
    whole = ((F.abs(over) - left) / F.abs(under)).cast("long")
    up = (2 * left > F.abs(under)) | ((2 * left == F.abs(under)) & (whole % 2 == 1))
    size = whole + up.cast("long")
    return F.when((over < 0) == (under < 0), size).otherwise(-size)


def hourly_forecast_rows(forecast: DataFrame, config: ForecastConfig) -> DataFrame:
    """Hourly rows for days ``0 .. hourly_days-1``, every series included."""
    offset = day_offset(F.col("hour_ts"), config)
    return forecast.where((offset >= 0) & (offset < config.hourly_days)).select(
        "branch_id",
        "service_type_id",
        "city",
        F.lit("hourly").alias("detail_level"),
        F.to_date("hour_ts").alias("forecast_date"),
        F.hour("hour_ts").cast("int").alias("hour"),
        F.col("demand").cast("long").alias("forecast"),
    )


def daily_forecast(adjusted: DataFrame, config: ForecastConfig) -> DataFrame:
    """Daily sums of adjusted demand for the later days, rounded after summing.

    Branches without a city have no daily rows.
    """
    offset = day_offset(F.col("hour_ts"), config)
    later = (offset >= config.hourly_days) & (offset < config.horizon_days)
    return (
        adjusted.where(F.col("city").isNotNull() & later)
        .groupBy("branch_id", "service_type_id", "city", F.to_date("hour_ts").alias("forecast_date"))
        .agg(daily_total(adjusted).alias("forecast"))
    )


def publish(hourly: DataFrame, daily: DataFrame, config: ForecastConfig) -> DataFrame:
    """Stack both detail levels, stamp the run date and fix the column order.

    City is not published, so a branch listed under two cities repeats rows.
    """
    run_date = F.lit(config.as_of).alias("run_date")
    h = hourly.select(
        "branch_id", "service_type_id", "detail_level", "forecast_date", "hour", "forecast", run_date
    )
    d = daily.select(
        "branch_id",
        "service_type_id",
        F.lit("daily").alias("detail_level"),
        "forecast_date",
        F.lit(None).cast("int").alias("hour"),
        "forecast",
        run_date,
    )
    return h.unionByName(d)
