"""Top-k and percent-of-total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as ``TakeOrderedAndProject``.

    Each task keeps its own best ``k`` rows, so only ``k`` rows per task move.
    """
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    return df.orderBy(*order).limit(k)


def percent_of_total(df: DataFrame, count_col: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 100 * ``count_col`` / the sum of ``count_col`` (within ``by``).

    ``df`` holds grouped counts, one row per label, so that the windowed total
    moves few rows even without ``by``, and the rows below the grouping are read once.
    """
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return df.withColumn(name, F.lit(100.0) * F.col(count_col) / total.cast("double"))


def ordered_by_key(order: Sequence[Column], key: Sequence[str]) -> list[Column]:
    """``order`` followed by ascending ``key`` columns, which makes it total."""
    return list(order) + [F.col(k).asc() for k in key]
