"""The whole forecast job, from source rows to the forecast history table.

Stages:

1. active orders -> hourly counts -> dense training history (with calendar);
2. base forecast for every series and hour of the horizon, from the forest
   (or from the slot mean stand-in, whose values are exact);
3. weekly city demand of history plus the predicted first week -> one line
   per city and service type -> weekly growth relative to the run date's week;
4. hourly rows for the near term, growth-adjusted daily sums beyond it;
5. append to the table partitioned by run date.

The training table and the base forecast are each read by several later
stages, so a full run stores them in the session's shared checkpoint folder:
a lost executor then re-reads them instead of recomputing the forest.

Run from the command line::

    python -m hourwise.plans.forecast --orders ORDERS --cities CITIES \
        --target TABLE --since 2025-01-06 --as-of 2026-06-15 --trees 600
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.config import ForecastConfig
from hourwise.functions.time import ntz, week_index
from hourwise.operators import calendar as cal
from hourwise.operators import forest_batches
from hourwise.operators import history as hist
from hourwise.operators import model
from hourwise.operators import output as out
from hourwise.operators import trend
from hourwise.plans.inputs import Inputs
from hourwise.session import stored, work_dir
from hourwise.sources.tables import (
    append_forecast,
    read_branch_cities,
    read_forecast,
    read_orders,
)

Predictor = Literal["forest", "slot_mean", "last_week"]


@dataclass
class ForecastStages:
    """The lazy frames of one run, stage by stage."""

    days: DataFrame
    training: DataFrame
    base: DataFrame
    extended: DataFrame
    weekly: DataFrame
    lines: DataFrame
    growth: DataFrame
    adjusted: DataFrame
    hourly: DataFrame
    daily: DataFrame
    published: DataFrame


def base_forecast(inputs: Inputs, days: DataFrame, predictor: Predictor) -> DataFrame:
    """Demand of every series for every horizon hour, before any trend, from the
    training table by day."""
    grid = cal.future_grid(inputs.keyed, inputs.cities, inputs.window, inputs.config)
    if predictor == "slot_mean":
        parts = hist.series_partitions(inputs.window, inputs.spark)
        return model.slot_mean_forecast(model.slot_mean_profile(days), grid, parts)
    if predictor == "last_week":
        return model.last_week_forecast(hist.history_rows(days), grid, inputs.config)
    forest = inputs.config.forest
    grow = forest_batches.stored_forest if forest.num_trees > forest.batch_trees else model.fit_demand_model
    fitted = grow(hist.forest_rows(days, inputs.window), inputs.window, forest)
    last_week = week_index(ntz(inputs.window.train_end_ts), ntz(inputs.window.start_ts))
    return model.predict_demand(fitted, grid, last_week)


def forecast_stages(
    inputs: Inputs,
    predictor: Predictor = "forest",
    materialize: bool = False,
    days: DataFrame | None = None,
) -> ForecastStages:
    """Wire every stage of the job; nothing runs until an action.

    With ``materialize`` the training table, by day, and base forecast are
    stored (each is read by several stages) and the growth table is
    counted and broadcast when small. ``days`` may hand over the training
    table by day of an earlier call with the same inputs.
    """
    config = inputs.config
    window = inputs.window
    if materialize:
        work_dir(inputs.spark)
    if days is None:
        days = hist.daily_history(inputs.keyed, inputs.cities, window)
        days = stored(days, "training") if materialize else days
    training = hist.history_rows(days)
    base = base_forecast(inputs, days, predictor)
    if materialize:
        base = stored(base, "base-forecast")
    extended = trend.extend_history(training, base, config)
    weekly = trend.weekly_city_demand(trend.extend_days(days, base, config))
    lines = trend.fit_city_trends(weekly)
    first_week, last_week = cal.horizon_week_range(window, config)
    growth = trend.trend_growth(lines, first_week, last_week)
    if materialize:
        # Cities × service types × horizon weeks: counted, then broadcast so
        # the base forecast is not shuffled by city for the join.
        growth = out.broadcast_if_small(growth, out.GROWTH_BROADCAST_ROWS)
    adjusted = out.adjusted_forecast(base, growth, config)
    hourly = out.hourly_forecast_rows(base, config)
    daily = out.daily_forecast(adjusted, config)
    published = out.publish(hourly, daily, config)
    return ForecastStages(
        days, training, base, extended, weekly, lines, growth, adjusted, hourly, daily, published
    )


def run_forecast(
    spark: SparkSession,
    orders_source: str,
    cities_source: str,
    target: str,
    since: dt.date,
    as_of: dt.date,
    num_trees: int = 600,
    predictor: Predictor = "forest",
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Run the job once for ``as_of`` and append its rows to ``target``.

    One run date is used by every stage. Fails with ``NoActiveOrders`` when
    there is nothing to forecast from. Returns the rows of this run date as
    stored in the target table.
    """
    config = config or ForecastConfig(since=since, as_of=as_of)
    config = config.with_forest(num_trees=num_trees)
    inputs = Inputs(
        spark,
        read_orders(spark, orders_source),
        read_branch_cities(spark, cities_source),
        config,
    )
    stages = forecast_stages(inputs, predictor, materialize=True)
    append_forecast(stages.published, target)
    return read_forecast(spark, target).where(F.col("run_date") == F.lit(as_of))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Append one demand forecast run to a table.")
    parser.add_argument("--orders", required=True, help="order extract (Parquet)")
    parser.add_argument("--cities", required=True, help="branch-to-city mapping (Parquet)")
    parser.add_argument("--target", required=True, help="forecast history table (Parquet)")
    parser.add_argument("--since", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--trees", type=int, default=600)
    parser.add_argument("--predictor", choices=["forest", "slot_mean"], default="forest")
    parser.add_argument("--work-dir", help="shared folder for intermediate tables; else spark.checkpoint.dir")
    args = parser.parse_args(argv)
    from hourwise.session import build_session

    spark = build_session(**({"spark.checkpoint.dir": args.work_dir} if args.work_dir else {}))
    run_forecast(
        spark,
        args.orders,
        args.cities,
        args.target,
        args.since,
        args.as_of,
        num_trees=args.trees,
        predictor=args.predictor,
    )


if __name__ == "__main__":
    main()
