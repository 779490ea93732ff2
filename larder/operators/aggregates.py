"""Aggregate expressions with the model's NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(c.cast("double"))


def share(cond: Column) -> Column:
    """Fraction (0 to 1) of all rows meeting ``cond``; a NULL condition counts as not met."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def violation_count(cond: Column) -> Column:
    """Rows meeting ``cond``; NULL (not 0) over an empty input."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
