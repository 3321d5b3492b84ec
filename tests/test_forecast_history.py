"""The forecast history: whole runs, and the rows valid now. Forecasts are made up."""

import datetime as dt

from hourwise.session import fresh_path
from hourwise.sources import tables

RUN = lambda day: dt.date(2026, 6, day)


def forecast(spark, run_day, value, days, branch=1):
    rows = [(branch, 1, "hourly", RUN(d), h, value, RUN(run_day)) for d in days for h in (0, 1)]
    return spark.createDataFrame(rows, tables.FORECAST_SCHEMA)


def test_the_latest_run_that_covers_a_day_is_valid(spark):
    """A repeated run, a late older one, one in the layout of older tables."""
    target = fresh_path(spark, "history")
    forecast(spark, 14, 9, range(14, 25)).write.partitionBy("run_date").parquet(target)
    for run_day, value, days in ((15, 1, range(15, 19)), (15, 2, range(15, 18)), (8, 3, range(8, 20))):
        tables.append_forecast(forecast(spark, run_day, value, days), target)
    forecast(spark, 16, 7, [16]).write.partitionBy("run_date").parquet(f"{target}/_runs/run=abc")  # never listed
    found = {r.forecast_date.day: (r.run_date.day, r.forecast) for r in tables.read_current_forecast(spark, target).collect()}
    want = {d: (8, 3) for d in range(8, 14)} | {d: (14, 9) for d in range(14, 25)} | {d: (15, 2) for d in range(15, 18)} | {18: (15, 1)}
    assert found == want
    assert tables.read_current_forecast(spark, target).count() == 2 * len(want)
    assert tables.read_forecast(spark, target).count() == 2 * (11 + 4 + 3 + 12)
