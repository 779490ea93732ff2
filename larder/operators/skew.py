"""Joins that split hot keys over several tasks.

A many-to-one join shuffles both sides by the join key, so a key holding a
third of the big side's rows would land in one task.  The hot keys are found
first: those holding more than ``share`` of all rows, of which there are at
most ``1 / share``, so the set is small enough to broadcast with a proven
bound.  Rows of hot keys on the big side are spread over ``splits`` salt
values; the matching rows of the small side are copied once per salt value.
Other keys keep a single salt and are not copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.001) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``df`` (at most ``1 / share`` keys)."""
    total = df.count()
    limit = max(1, int(total * share))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select(*keys)


def split_hot_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "left",
    splits: int = 32,
    share: float = 0.001,
) -> DataFrame:
    """Join ``big`` to ``small`` (at most one row per key) on ``keys``, splitting hot keys.

    ``spread`` is a column of ``big`` whose values scatter a hot key's rows
    over the ``splits`` salt values (a line number, an id).
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(big, keys, share).withColumn("_hot", F.lit(True)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(spread)), F.lit(splits))).otherwise(F.lit(0))
    big_salted = big.join(hot, keys, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return big_salted.join(small_salted, keys + ["_salt"], how).drop("_salt")
