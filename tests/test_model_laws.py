"""Laws of the forest-based jobs, which have no exact expected values."""

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourwise.config import ForestParams
from hourwise.operators import model
from hourwise.plans import queries

SMALL = ForestParams(num_trees=5, max_depth=12, max_bins=64)


def planted(spark, weeks=6):
    """Made-up history: branch 1 has 9 orders every day at noon and branch 2 has 4
    on each Monday hour; all other hours have none."""
    hours = spark.range(weeks * 168).select(
        (F.lit("2026-01-05").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_ts"),
        ((F.col("id") / 24).cast("int") % 7 + 1).alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
        (F.col("id") / 168).cast("int").alias("week_index"),
    )
    rows = hours.crossJoin(spark.createDataFrame([(1,), (2,)], "branch_id int"))
    demand = F.when((F.col("branch_id") == 1) & (F.col("hour") == 12), 9).when((F.col("branch_id") == 2) & (F.col("weekday") == 1), 4).otherwise(0)
    return rows.select("*", F.lit(1).alias("service_type_id"), F.lit("x").alias("city"), demand.alias("demand"))


def test_forest_recovers_a_planted_pattern(spark):
    history = planted(spark)
    fitted = model.fit_demand_model(history, None, SMALL)
    scored = fitted.transform(model.model_features(history))
    worst = scored.agg(F.max(F.abs(F.col("prediction") - F.col("demand")))).first()[0]
    assert worst < 0.5
    row = model.describe_model(fitted, history).first()
    assert row.n_train == 6 * 168 * 2 and row.num_trees == 5 and row.total_nodes > 5
    assert row.importance_hour > 0.3 > row.importance_week_index


def test_a_forest_does_not_depend_on_how_rows_are_dealt_out(spark):
    history = planted(spark)
    first, second = (model.fit_demand_model(history.repartition(n, "branch_id", "hour"), None, SMALL) for n in (2, 5))
    assert first.nodes.equals(second.nodes)


def test_scoring_each_slot_once_gives_every_hour_its_prediction(spark):
    history = planted(spark)
    fitted = model.fit_demand_model(history, None, SMALL)
    grid = planted(spark, weeks=9).withColumns({"iso_year": F.lit(2026), "iso_week": F.col("week_index")}).drop("demand")
    keys = ["branch_id", "hour_ts"]
    each = fitted.transform(model.model_features(grid)).select(*keys, F.bround("prediction").cast("long").alias("expected"))
    scored = model.predict_demand(fitted, grid, F.lit(5))
    assert scored.count() == grid.count()
    assert scored.join(each, keys).where("demand != expected").count() == 0


def test_last_week_is_held_out_whatever_the_host_zone(spark):
    """The session is in UTC; the host is not."""
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        row = model.holdout_score(planted(spark), None, SMALL).first()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert (row.n_train, row.n_test) == (5 * 168 * 2, 168 * 2)
    assert row.r2 == pytest.approx(1, abs=0.05)


def test_base_forecast_laws(spark, sf001):
    base = queries.sized_forest_forecast(spark, sf001)
    training = queries.training_history(spark, sf001)
    lo, hi = training.agg(F.min("demand"), F.max("demand")).first()
    stats = base.agg(F.min("demand"), F.max("demand")).first()
    assert lo <= stats[0] and stats[1] <= hi

    series = ["branch_id", "service_type_id", "city"]
    per_series = base.groupBy(*series).count()
    assert per_series.where(F.col("count") != 768).count() == 0
    # Same number of series as the future grid, null cities included.
    assert per_series.count() == queries.future_grid(spark, sf001).select(*series).distinct().count()

    w = Window.partitionBy(*series).orderBy("hour_ts")
    week_ago = base.withColumn("prev", F.lag("demand", 168).over(w))
    assert week_ago.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("demand"))).count() == 0


def test_forecast_run_shape(spark, sf0001):
    published = queries.sized_forest_run(spark, sf0001)
    grid = queries.future_grid(spark, sf0001)
    pairs = grid.select("branch_id", "service_type_id", "city").distinct()
    n_series = pairs.count()
    n_mapped = pairs.where(F.col("city").isNotNull()).count()
    counts = {r["detail_level"]: r["count"] for r in published.groupBy("detail_level").count().collect()}
    assert counts["hourly"] == 264 * n_series
    assert counts["daily"] == 21 * n_mapped
    assert published.where(F.col("run_date") != F.lit("2026-06-15").cast("date")).count() == 0
    daily = published.where(F.col("detail_level") == "daily")
    assert daily.where(F.col("hour").isNotNull()).count() == 0


def test_holdout_shape(spark, sf0001):
    row = queries.sized_forest_holdout(spark, sf0001).first()
    training = queries.training_history(spark, sf0001)
    assert row["n_train"] + row["n_test"] == training.count()
    hours = training.select("hour_ts").distinct().count()
    series = training.select("branch_id", "service_type_id", "city").distinct().count()
    assert row["n_test"] == 168 * series and hours > 168
