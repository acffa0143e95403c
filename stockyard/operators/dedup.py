"""One row per key, the survivor chosen by an explicit order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    Written as ``row_number() = 1`` so the optimizer inserts a partial
    window group limit before the shuffle: each map task keeps only its own
    best row per key, and the exchange carries at most one row per key and
    task.  A NULL key forms one group, like any other value.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
