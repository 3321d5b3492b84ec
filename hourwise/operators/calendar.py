"""Calendars: the hourly time axis, week numbering and the forecast horizon.

Calendars are generated from the one-row history bounds with ``sequence`` and
``explode``; their size depends on the time span only, never on data volume.
Week numbers come from a per-row formula (Mondays since the first week), so no
calendar needs to be joined back onto the big tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.config import ForecastConfig
from hourwise.functions.time import (
    calendar_features,
    hour_sequence,
    iso_week,
    iso_year,
    ntz,
    week_index,
    week_monday,
)
from hourwise.operators.history import (
    CALENDAR_COLUMNS,
    HistoryWindow,
    expand_series,
    series_branches,
)


def history_hours(bounds: DataFrame) -> DataFrame:
    """Every hour from ``start_ts`` to ``end_ts`` of the bounds row, inclusive."""
    return bounds.select(
        F.explode(hour_sequence(F.col("start_ts"), F.col("end_ts"))).alias("hour_ts")
    )


def hour_calendar(bounds: DataFrame) -> DataFrame:
    """Calendar features of every history hour; week 1 is the first hour's week."""
    hours = bounds.select(
        F.explode(hour_sequence(F.col("start_ts"), F.col("end_ts"))).alias("hour_ts"), "start_ts"
    )
    return hours.select("hour_ts", *calendar_features(F.col("hour_ts"), F.col("start_ts")))


def week_index_calendar(bounds: DataFrame, config: ForecastConfig) -> DataFrame:
    """Every ISO week with a Sunday from the history start to day ``calendar_days``.

    Columns: ISO year and week, running ``week_index`` and the week's Monday.
    """
    last = F.lit(config.day(config.calendar_days))
    first_sunday = F.next_day(F.date_sub(F.to_date(F.col("start_ts")), 1), "Sun")
    sundays = bounds.select(
        F.explode(
            F.when(
                last >= first_sunday, F.sequence(first_sunday, last, F.expr("INTERVAL 7 DAYS"))
            ).otherwise(F.array().cast("array<date>"))
        ).alias("sunday"),
        "start_ts",
    )
    return sundays.select(
        iso_year(F.col("sunday")).alias("iso_year"),
        iso_week(F.col("sunday")).alias("iso_week"),
        week_index(F.col("sunday"), F.col("start_ts")).alias("week_index"),
        F.date_sub(F.col("sunday"), 6).alias("week_start"),
    )


def horizon_weeks(bounds: DataFrame, config: ForecastConfig) -> DataFrame:
    """Running week numbers and Mondays of the weeks the horizon touches."""
    first = week_monday(F.lit(config.as_of))
    last = week_monday(F.lit(config.horizon_end))
    mondays = bounds.select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
        "start_ts",
    )
    return mondays.select(
        week_index(F.col("week_start"), F.col("start_ts")).alias("week_index"), "week_start"
    )


def horizon_week_range(window: HistoryWindow, config: ForecastConfig) -> tuple[int, int]:
    """First and last running week number of the horizon, on the driver."""

    def index(day: dt.date) -> int:
        monday = day - dt.timedelta(days=day.weekday())
        start = window.start_ts.date()
        first_monday = start - dt.timedelta(days=start.weekday())
        return (monday - first_monday).days // 7 + 1

    return index(config.as_of), index(config.horizon_end)


def horizon_hours(config: ForecastConfig) -> tuple[dt.datetime, dt.datetime]:
    """First and last hour of the horizon: day 0 00:00 to the last day 23:00."""
    first = dt.datetime.combine(config.as_of, dt.time())
    last = dt.datetime.combine(config.horizon_end, dt.time(23))
    return first, last


def future_grid(
    keyed: DataFrame, cities: DataFrame, window: HistoryWindow, config: ForecastConfig
) -> DataFrame:
    """Every series, unmapped branches included, × every horizon hour, with the
    model's calendar features; week numbers continue those of the history."""
    first, last = horizon_hours(config)
    pairs = series_branches(keyed, cities)
    grid = expand_series(pairs, window, first, last)
    return grid.select(
        "branch_id",
        "service_type_id",
        "city",
        "hour_ts",
        *calendar_features(F.col("hour_ts"), ntz(window.start_ts)),
    )


FUTURE_COLUMNS = ["branch_id", "service_type_id", "city", "hour_ts", *CALENDAR_COLUMNS]
