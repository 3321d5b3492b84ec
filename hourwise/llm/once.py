"""Keeps costly columns from being computed again by later steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keys: list[str], values: list[Column]) -> DataFrame:
    """``df.select(*keys, *values)``, behind a generator of one row.

    Spark moves a filter below a projection by repeating the projected
    expressions in it. Those of a chain of array functions multiply on the way,
    so that a filter on the result would never end. None moves past a generator.
    """
    return df.select(*keys, F.explode(F.array(F.struct(*values))).alias("_values")).select(*keys, "_values.*")
