"""Keep one record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (e.g. latest date first).

    ``row_number() == 1`` over a key window is planned by Catalyst as a
    WindowGroupLimit: each map task keeps only its top row per key before the
    shuffle, so a key that holds a large share of the rows is reduced
    map-side instead of being shipped to one task whole.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
              .where(F.col("_rank") == 1)
              .drop("_rank"))
