"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``keys``, the first row under ``order`` (give it descending for "newest").

    ``row_number() == 1`` lets Spark plan a ``WindowGroupLimit`` on each side of
    the shuffle: every map task keeps only its best row per key before the
    exchange, so a hot key (a placeholder code shared by a tenth of all rows)
    reaches its reducer as one row per map task rather than as all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
