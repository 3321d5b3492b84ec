"""Forests too large for one fit: grown, stored and applied in batches of trees.

The trees of an unlimited forest outgrow the driver long before the history does.
So only one batch is ever in memory. Each is stored in the shared work folder when
it is done, and a run that was stopped goes on with the first one missing.

Every batch draws its rows by a hash of their keys, and each of its trees a
bootstrap sample of those. The rows a batch never saw are therefore known, and its
trees can be scored on them.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.config import ForestParams
from hourwise.operators.forest import Forest
from hourwise.operators.history import HOURLY_KEYS, HistoryWindow
from hourwise.operators.model import fit_demand_model, model_features
from hourwise.session import file_system, fresh_path, work_dir

SCORE_SCHEMA = "n_rows BIGINT, n_scored BIGINT, oob_r2 DOUBLE"


def drawn(batch: int, params: ForestParams) -> Column:
    """Whether a batch may train on a row: true for a share of ``subsampling_rate``."""
    place = F.pmod(F.xxhash64(F.lit(params.seed), F.lit(batch), *HOURLY_KEYS), F.lit(1_000_000))
    return place < int(params.subsampling_rate * 1_000_000)


@dataclass(frozen=True)
class StoredForest:
    """A forest whose batches lie in ``folder``. It predicts like a fitted model."""

    spark: SparkSession
    folder: str
    params: ForestParams

    @property
    def sizes(self) -> list[int]:
        """Trees in each batch."""
        whole, rest = divmod(self.params.num_trees, self.params.batch_trees)
        return [self.params.batch_trees] * whole + [rest] * (rest > 0)

    def stored(self) -> dict[int, str]:
        """Where each finished batch lies. A batch counts once its mark is written."""
        fs, as_path = file_system(self.spark, self.folder)
        marks = sorted(m.getPath().getName() for m in fs.globStatus(as_path(f"{self.folder}/grown-*")) or [])
        return {int(mark.split("-")[1]): os.path.join(self.folder, mark.replace("grown", "batch")) for mark in reversed(marks)}

    def grow(self, history: DataFrame, window: HistoryWindow) -> "StoredForest":
        """Fit and store the batches that are missing."""
        done = self.stored()
        for batch, trees in enumerate(self.sizes):
            if batch in done:
                continue
            # A bootstrap sample as large as the batch's share of the rows makes up
            # the wanted share of the whole history.
            own = replace(self.params, num_trees=trees, subsampling_rate=1.0, seed=self.params.seed + batch)
            fitted = fit_demand_model(history.where(drawn(batch, self.params)), window, own)
            name = f"{batch:05d}-{uuid.uuid4().hex}"
            fitted.save(self.spark, os.path.join(self.folder, f"batch-{name}"))
            fs, as_path = file_system(self.spark, self.folder)
            fs.create(as_path(os.path.join(self.folder, f"grown-{name}"))).close()
        return self

    def models(self) -> Iterator[tuple[int, int, Forest]]:
        """Each batch's number, trees and model, one at a time."""
        stored = self.stored()
        for batch, trees in enumerate(self.sizes):
            yield batch, trees, Forest.load(self.spark, stored[batch])

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the mean ``prediction`` of all trees. Rows with equal
        features are scored once."""
        features = [c for c in rows.columns if c.startswith("f_")]
        path = fresh_path(self.spark, "features")
        rows.select(*features).distinct().write.parquet(path)
        distinct = self.spark.read.parquet(path)
        parts = []
        for _, trees, model in self.models():
            parts.append(fresh_path(self.spark, "predictions"))
            model.transform(distinct).select(*features, (F.col("prediction") * trees).alias("sum")).write.parquet(parts[-1])
        mean = F.sum("sum") / self.params.num_trees
        return rows.join(self.spark.read.parquet(*parts).groupBy(*features).agg(mean.alias("prediction")), features)

    def out_of_bag_score(self, history: DataFrame) -> DataFrame:
        """One row: rows of the history, how many of them at least one batch never
        saw, and R² of the mean prediction of those batches' trees; null if the
        demand of those rows never varies."""
        parts = []
        for batch, trees, model in self.models():
            unseen = model_features(history.where(~drawn(batch, self.params)))
            parts.append(fresh_path(self.spark, "out-of-bag"))
            weighted = (F.col("prediction") * trees).alias("sum")
            model.transform(unseen).select(*HOURLY_KEYS, "label", weighted, F.lit(trees).alias("trees")).write.parquet(parts[-1])
        scored = self.spark.read.parquet(*parts).groupBy(*HOURLY_KEYS, "label").agg((F.sum("sum") / F.sum("trees")).alias("prediction"))
        error, spread = F.sum(F.pow(F.col("label") - F.col("prediction"), 2)), F.var_pop("label") * F.count("*")
        score = scored.agg(F.count("*").alias("n_scored"), F.when(spread > 0, 1 - error / spread).alias("oob_r2"))
        return history.agg(F.count("*").alias("n_rows")).join(score)


def stored_forest(history: DataFrame, window: HistoryWindow, params: ForestParams) -> StoredForest:
    """The forest for this history, with what an earlier run already grew of it.

    The folder's name depends on the settings and on every training row, so that no
    batch of another forest is ever taken over.
    """
    spark = history.sparkSession
    rows = history.agg(F.count("*"), F.sum(F.xxhash64(*history.columns).cast("decimal(38,0)"))).first()
    name = hashlib.sha256(repr((params, tuple(rows))).encode()).hexdigest()[:32]
    return StoredForest(spark, os.path.join(work_dir(spark), f"forest-{name}"), params).grow(history, window)
