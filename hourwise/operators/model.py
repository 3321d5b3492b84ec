"""The demand model: one regression forest over all series, and its stand-in.

Features are branch, service type, weekday, hour and running week number as
plain numbers (ids are not one-hot encoded); the label is the hourly demand.
All trees grow together, one level per pass over the stored series (see
``hourwise.operators.forest``), so the work is spread over the executors while
only the splits reach the driver.

The slot mean (average demand per branch, service type, weekday and hour) is
an exact, checkable stand-in for the forest with the same weekly shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.config import ForecastConfig, ForestParams
from hourwise.functions.time import ntz, round_half_even
from hourwise.operators.calendar import FUTURE_COLUMNS
from hourwise.operators.forest import FEATURES, Forest, grow_forest
from hourwise.operators.history import HistoryWindow, by_series

LABEL = "demand"
HOLDOUT_SCHEMA = "n_train BIGINT, n_test BIGINT, r2 DOUBLE"


def model_features(df: DataFrame) -> DataFrame:
    """The five features as doubles plus the label, ready for a forest."""
    cols = [F.col(c).cast("double").alias(f"f_{c}") for c in FEATURES]
    label = [F.col(LABEL).cast("double").alias("label")] if LABEL in df.columns else []
    return df.select("*", *cols, *label)


def bins_for(window: HistoryWindow, params: ForestParams) -> int:
    """Enough bins for an exact threshold between any two feature values, up to
    ``most_bins``.

    Branch ids and week numbers have the most distinct values; the default of
    32 bins would lump neighbouring branches and weeks together.
    """
    if params.max_bins is not None:
        return params.max_bins
    n_weeks = window.n_hours() // 168 + 2
    # The number of branches is an estimate.
    return min(params.most_bins, max(32, n_weeks + 1, int(window.n_branches * 1.1) + 2))


def fit_demand_model(history: DataFrame, window: HistoryWindow, params: ForestParams) -> Forest:
    """Train one forest over every series of the training history."""
    return grow_forest(history, params, bins_for(window, params))


def predict_demand(model: Forest, grid: DataFrame, last_week: Column) -> DataFrame:
    """Score the grid; demand is the prediction rounded half to even.

    No tree tells weeks after ``last_week``, the last one trained on, from it. So
    each branch, service type, weekday and hour is scored once for all of them,
    whatever the city, and joined to the grid.
    """
    slot = ["branch_id", "service_type_id", "weekday", "hour", "known_week"]
    grid = grid.withColumn("known_week", F.least("week_index", last_week))
    slots = grid.select(*slot).distinct().withColumn("week_index", F.col("known_week"))
    scored = model.transform(model_features(slots)).select(*slot, round_half_even(F.col("prediction")).alias("demand"))
    return grid.join(scored, slot).select(*FUTURE_COLUMNS, "demand")


def last_week_forecast(history: DataFrame, grid: DataFrame, config: ForecastConfig) -> DataFrame:
    """The grid with the demand of the seven days before the run date repeated;
    0 where there was no such hour, as for branches without a city."""
    keys = ["branch_id", "service_type_id", "city", "weekday", "hour"]
    recent = history.where(F.col("hour_ts") >= ntz(config.day(-7))).select(*keys, "demand")
    return grid.join(recent, keys, "left").select(*FUTURE_COLUMNS, F.coalesce("demand", F.lit(0).cast("long")).alias("demand"))


def describe_model(fitted: Forest, history: DataFrame) -> DataFrame:
    """One row: training rows, trees, nodes, depth and feature importances."""
    row = (history.count(), fitted.num_trees, len(fitted.nodes), fitted.depth, *fitted.importances())
    schema = "n_train BIGINT, num_trees INT, total_nodes BIGINT, max_depth INT, " + ", ".join(
        f"importance_{c} DOUBLE" for c in FEATURES
    )
    return history.sparkSession.createDataFrame([row], schema)


def holdout_score(history: DataFrame, window: HistoryWindow, params: ForestParams) -> DataFrame:
    """Fit without the last 168 hours of history, score R² on them.

    One row: training and test row counts and R² of the unrounded predictions.
    """
    spark = history.sparkSession
    last = history.agg(F.max("hour_ts").alias("last")).first()["last"]
    if last is None:
        return spark.createDataFrame([(0, 0, None)], HOLDOUT_SCHEMA)
    cut = ntz(last - dt.timedelta(days=7))
    train = history.where(F.col("hour_ts") <= cut)
    test = history.where(F.col("hour_ts") > cut)
    model = fit_demand_model(train, window, params)
    scored = model.transform(model_features(test))
    r2 = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2")
    n_train, n_test = train.count(), test.count()
    value = r2.evaluate(scored) if n_test else None
    return spark.createDataFrame([(n_train, n_test, value)], HOLDOUT_SCHEMA)


def slot_mean_profile(daily: DataFrame) -> DataFrame:
    """Mean demand per branch, service type, weekday and hour, zeros included, from
    the history by day.

    A branch listed under two cities has both cities' rows pooled.
    """
    keys = ["branch_id", "service_type_id", "weekday"]
    of_hour = [F.get("by_hour", F.lit(h)) for h in range(24)]
    slots = [F.struct(F.avg(n).alias("mean_demand"), F.count(n).alias("n_hours")) for n in of_hour]
    slots = daily.groupBy(*keys).agg(F.array(*slots).alias("slots")).select(*keys, F.posexplode("slots").alias("hour", "slot"))
    return slots.select(*keys, "hour", "slot.*").where("n_hours > 0")


def slot_mean_forecast(
    profile: DataFrame, grid: DataFrame, parts: int | None = None
) -> DataFrame:
    """The future grid with demand = rounded slot mean, 0 where there is none.

    With ``parts`` the profile is partitioned like the grid (by branch and
    service type), so the grid is joined in place.
    """
    keys = ["branch_id", "service_type_id", "weekday", "hour"]
    profile = profile.select(*keys, "mean_demand")
    if parts is not None:
        profile = by_series(profile, parts)
    return grid.join(profile, keys, "left").select(
        *FUTURE_COLUMNS,
        F.coalesce(round_half_even(F.col("mean_demand")), F.lit(0).cast("long")).alias("demand"),
    )
