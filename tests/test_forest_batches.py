"""Forests grown in batches, on made-up histories with a known pattern."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hourwise.config import ForestParams
from hourwise.operators import forest_batches as fb
from hourwise.operators import model
from hourwise.operators.history import HistoryWindow
from tests.test_model_laws import planted

PARAMS = ForestParams(num_trees=7, max_depth=12, max_bins=64, batch_trees=2)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "forest")


def test_a_stopped_run_goes_on_with_the_missing_batches(spark, folder, monkeypatch):
    history = planted(spark).cache()
    fits = []

    def stopping(rows, window, params):
        if len(fits) == 2:
            raise RuntimeError("stopped")
        fits.append(params.num_trees)
        return model.fit_demand_model(rows, window, params)

    monkeypatch.setattr(fb, "fit_demand_model", stopping)
    forest = fb.StoredForest(spark, folder, PARAMS)
    with pytest.raises(RuntimeError):
        forest.grow(history, None)
    kept = forest.stored()
    assert sorted(kept) == [0, 1] and forest.sizes == [2, 2, 2, 1]
    monkeypatch.setattr(fb, "fit_demand_model", lambda *args: fits.append(args[2].num_trees) or model.fit_demand_model(*args))
    assert {b: path for b, path in forest.grow(history, None).stored().items() if b < 2} == kept
    assert fits == [2, 2, 2, 1]
    assert forest.grow(history, None) and len(fits) == 4

    # Its predictions are the mean over all trees, in whatever batch.
    rows = model.model_features(history)
    keys = ["branch_id", "hour_ts"]
    means = None
    for _, trees, fitted in forest.models():
        part = fitted.transform(rows).select(*keys, (F.col("prediction") * trees / 7).alias("p"))
        means = part if means is None else means.union(part)
    expected = means.groupBy(*keys).agg(F.sum("p").alias("expected"))
    both = forest.transform(rows).join(expected, keys)
    assert both.count() == history.count()
    assert both.where(F.abs(F.col("prediction") - F.col("expected")) > 1e-9).count() == 0
    assert both.agg(F.avg(F.abs(F.col("prediction") - F.col("demand")))).first()[0] < 0.05


def test_out_of_bag_score_of_a_pattern_and_of_noise(spark, folder):
    """Demand that repeats every week is foreseen; demand without a pattern is not."""
    weekly = planted(spark, weeks=20)
    noise = weekly.withColumn("demand", F.pmod(F.xxhash64("branch_id", "hour_ts"), F.lit(10)).cast("int"))
    for name, history, low, high in (("weekly", weekly, 0.9, 1), ("noise", noise, -1, 0.05)):
        row = fb.StoredForest(spark, f"{folder}-{name}", PARAMS).grow(history, None).out_of_bag_score(history).first()
        assert row.n_rows == 20 * 168 * 2 and 0.5 * row.n_rows < row.n_scored < 0.7 * row.n_rows
        assert low < row.oob_r2 <= high
    same = fb.StoredForest(spark, f"{folder}-weekly", PARAMS).out_of_bag_score(weekly.withColumn("demand", F.lit(3)))
    assert same.first().oob_r2 is None


def test_forests_of_other_histories_or_settings_are_not_taken_over(spark):
    history, small = planted(spark).cache(), replace(PARAMS, num_trees=2, batch_trees=1, max_depth=2)
    first = fb.stored_forest(history, None, small)
    assert fb.stored_forest(history, None, small).stored() == first.stored()
    assert fb.stored_forest(history, None, replace(small, seed=6)).folder != first.folder
    assert fb.stored_forest(history.where("hour < 23"), None, small).folder != first.folder


def test_more_branches_than_bins_are_still_told_apart(spark):
    """200 branches with demands of their own, and 32 bins."""
    hours = planted(spark, weeks=1).where("branch_id = 1").drop("branch_id")
    history = hours.crossJoin(spark.range(200).selectExpr("CAST(id * 3 + 7 AS INT) AS branch_id")).withColumn("demand", F.pmod(F.xxhash64("branch_id"), F.lit(50)))
    start, end = history.agg(F.min("hour_ts"), F.max("hour_ts")).first()
    window = HistoryWindow(start, end, end, (1,), 200)
    params = ForestParams(num_trees=2, most_bins=32)
    assert model.bins_for(window, params) == 32 and model.bins_for(window, ForestParams()) == 222
    fitted = model.fit_demand_model(history, window, params)
    worst = fitted.transform(model.model_features(history)).agg(F.max(F.abs(F.col("prediction") - F.col("demand")))).first()[0]
    assert worst < 1e-9
    assert model.describe_model(fitted, history).first().importance_branch_id == pytest.approx(1)
