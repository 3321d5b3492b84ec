"""Calendar column functions on zone-less (``TIMESTAMP_NTZ``) times.

Every function here works on wall-clock values and never consults the session
time zone, so an hour that does not exist in some zone (a daylight-saving gap)
is still its own bucket. All of them are built-in Catalyst expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal for a date (midnight) or a naive datetime."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def floor_hour(ts: Column) -> Column:
    """Truncate to the hour, keeping the zone-less type."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_start(ts: Column) -> Column:
    """Midnight of the day of ``ts``."""
    return F.to_date(ts).cast("timestamp_ntz")


def at_hour(day: Column, hour: int) -> Column:
    """The given hour of a date, as a zone-less timestamp."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year (2021-01-03 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d).cast("int")


def iso_weekday(d: Column) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def week_monday(d: Column) -> Column:
    """Monday of the ISO week of ``d``."""
    return F.trunc(F.to_date(d), "week")


def week_index(d: Column, start: Column) -> Column:
    """Running ISO week number: 1 in the week of ``start``, one more per week.

    Counts Mondays, so it continues across year boundaries and week 53.
    """
    return (F.datediff(week_monday(d), week_monday(start)) / 7).cast("int") + 1


def round_half_even(x: Column) -> Column:
    """Round half to even and make it a whole number (0.5 -> 0, 1.5 -> 2)."""
    return F.bround(x, 0).cast("long")


def date_from_iso(year: Column, week: Column, weekday: Column) -> Column:
    """Rebuild a date from its ISO year, week and weekday (Monday 1).

    January 4th is always in ISO week 1, so its Monday anchors the count.
    """
    week1 = F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")
    return F.date_add(week1, ((week - 1) * 7 + weekday - 1).cast("int"))


def hour_sequence(start: Column, end: Column) -> Column:
    """Array of every hour from ``start`` to ``end``, both included.

    Empty when ``end`` precedes ``start`` instead of failing.
    """
    return F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array().cast("array<timestamp_ntz>")
    )


def day_features(day: Column, start: Column) -> list[Column]:
    """Calendar columns that all hours of a day share: ISO year, week, weekday, week_index."""
    return [
        iso_year(day).alias("iso_year"),
        iso_week(day).alias("iso_week"),
        iso_weekday(day).alias("weekday"),
        week_index(day, start).alias("week_index"),
    ]


def calendar_features(hour_ts: Column, start: Column) -> list[Column]:
    """Model calendar columns of an hour: ISO year, week, weekday, hour, week_index."""
    *of_day, index = day_features(hour_ts, start)
    return [*of_day, F.hour(hour_ts).cast("int").alias("hour"), index]
