"""Weekly city trends and the growth factors they imply for the horizon.

Weekly totals per city and service type are fitted with one least-squares
line each, in a single aggregate of five sums. A line
is turned into weekly growth relative to the run date's week. Because every
quantity is a function of the line and the week number, growth and ratios are
computed row by row, with no window and no shuffle.

A line keeps whole numbers beside its slope and intercept: its level in week w is
(rise * w + start) / scale. So a level of exactly 0 is told from a rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.config import ForecastConfig
from hourwise.functions.time import ntz
from hourwise.operators.history import HISTORY_COLUMNS

TREND_KEYS = ["city", "service_type_id"]
LINE_COLUMNS = ["rise", "start", "scale"]
GROWTH_PARTS = ["growth_over", "growth_under"]
WHOLE = "decimal(38,0)"


def extend_history(history: DataFrame, forecast: DataFrame, config: ForecastConfig) -> DataFrame:
    """History plus the predicted first ``trend_days`` days of the horizon.

    Completes the run date's week so that it counts as a full trend point.
    """
    return history.select(*HISTORY_COLUMNS).unionByName(first_days(forecast, config).select(*HISTORY_COLUMNS))


def first_days(forecast: DataFrame, config: ForecastConfig) -> DataFrame:
    """The predicted hours of the first ``trend_days`` days of the horizon."""
    return forecast.where((F.col("hour_ts") >= ntz(config.as_of)) & (F.col("hour_ts") < ntz(config.day(config.trend_days))))


def extend_days(daily: DataFrame, forecast: DataFrame, config: ForecastConfig) -> DataFrame:
    """What weekly demand is summed from: the rows of ``extend_history``, but those of
    the history one per series and day."""
    columns = [*TREND_KEYS, "week_index", "weekday"]
    days = daily.select(*columns, F.col("day_demand").alias("demand"))
    return days.unionByName(first_days(forecast, config).select(*columns, "demand"))


def weekly_city_demand(df: DataFrame) -> DataFrame:
    """Demand per city, service type and week, with the weekdays it covers.

    Null cities are left out. Map-side partial aggregation keeps a hot city
    from concentrating rows before the shuffle.
    """
    return (
        df.where(F.col("city").isNotNull())
        .groupBy("city", "service_type_id", "week_index")
        .agg(
            F.sum("demand").cast("long").alias("demand"),
            F.countDistinct("weekday").alias("n_days"),
        )
    )


def complete_weeks(weekly: DataFrame) -> DataFrame:
    """Weeks in which all seven weekdays appear."""
    return weekly.where(F.col("n_days") == 7)


def fit_city_trends(weekly: DataFrame) -> DataFrame:
    """Least-squares line of weekly demand on week number per city and type.

    One complete week gives slope 0 and that week's demand as intercept;
    groups without a complete week get no line.
    """
    x, y = (F.col(c).cast("decimal(18,0)") for c in ("week_index", "demand"))
    sums = {"_x": x, "_y": y, "_xy": x * y, "_xx": x * x}
    fitted = (
        complete_weeks(weekly)
        .groupBy(*TREND_KEYS)
        .agg(F.count(F.lit(1)).alias("n_weeks"), *(F.sum(c).cast(WHOLE).alias(name) for name, c in sums.items()))
    )
    several = F.col("n_weeks") > 1
    line = {
        "rise": F.when(several, F.expr("n_weeks * _xy - _x * _y")).otherwise(F.lit(0)),
        "start": F.when(several, F.expr("_y * _xx - _x * _xy")).otherwise(F.col("_y")),
        "scale": F.when(several, F.expr("n_weeks * _xx - _x * _x")).otherwise(F.lit(1)),
    }
    lines = fitted.select(*TREND_KEYS, "n_weeks", *(c.cast(WHOLE).alias(name) for name, c in line.items()))
    return lines.select(
        *TREND_KEYS,
        quotient(F.col("rise"), F.col("scale")).alias("slope"),
        quotient(F.col("start"), F.col("scale")).alias("intercept"),
        "n_weeks",
        *LINE_COLUMNS,
    )


def quotient(a: Column, b: Column) -> Column:
    return a.cast("double") / b.cast("double")


def with_horizon_weeks(lines: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Each line once per horizon week (a short, fixed list of numbers), with its
    ``level`` there. Lines given only by slope and intercept are taken as they are."""
    if "rise" not in lines.columns:
        lines = lines.withColumns({"rise": F.col("slope"), "start": F.col("intercept"), "scale": F.lit(1)})
    return lines.withColumn(
        "week_index", F.explode(F.sequence(F.lit(first_week), F.lit(last_week)))
    ).withColumn("level", quotient(scaled_level(F.col("week_index")), F.col("scale")))


def scaled_level(week: Column) -> Column:
    """Trend level of the row's line at a week number, times the line's scale."""
    return F.col("rise") * week + F.col("start")


def trend_growth(lines: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Growth of each line's level relative to the run date's week ``first_week``.

    growth is 0 in the first week and after any week whose level is exactly 0,
    otherwise level(w) / level(first week); negative and large values are
    kept. This equals the running product of the week-on-week ratios with
    undefined ratios skipped. ``growth_over`` / ``growth_under`` is the same exactly.
    """
    w = F.col("week_index")
    earlier_zero = F.exists(F.sequence(F.lit(first_week), w - 1), lambda k: scaled_level(k) == 0)
    none = (w == first_week) | earlier_zero
    over = F.when(none, F.lit(0)).otherwise(scaled_level(w))
    under = F.when(none, F.lit(1)).otherwise(scaled_level(F.lit(first_week)))
    return (
        with_horizon_weeks(lines, first_week, last_week)
        .select(*TREND_KEYS, "week_index", "level", over.alias("growth_over"), under.alias("growth_under"))
        .select(*TREND_KEYS, "week_index", "level", quotient(F.col("growth_over"), F.col("growth_under")).alias("growth"), *GROWTH_PARTS)
    )


def weekly_trend_ratio(lines: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Week-on-week ratio of each line's level; null in the first week and
    after a level of exactly 0, never infinite."""
    w = F.col("week_index")
    previous = scaled_level(w - 1)
    ratio = F.when((w != F.lit(first_week)) & (previous != 0), quotient(scaled_level(w), previous))
    return with_horizon_weeks(lines, first_week, last_week).select(*TREND_KEYS, "week_index", "level", ratio.alias("ratio"))
