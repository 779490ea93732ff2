"""The sketch bound keeps pairs that are exactly as alike as asked."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.llm import near_duplicates


@pytest.mark.parametrize("size", [243, 540, 1080, 2700])
def test_no_pair_at_the_threshold_is_lost(spark, size):
    made, rows = np.random.default_rng(size), []
    for _ in range(2_000):
        # Two sets of nine parts each, eight of them shared: 80 % alike.
        part = size // 9
        values = made.integers(0, 1 << 63, 10 * part, dtype=np.uint64) * np.uint64(2)
        sets = [np.sort(values[: 9 * part]), np.sort(values[part:])]
        rows.append([(9 * part, near_duplicates.sketch(s, near_duplicates.signature(s)).tolist()) for s in sets])
    side = "struct<n_shingles: bigint, sketch: array<bigint>>"
    pairs = spark.createDataFrame(rows, f"x {side}, y {side}")
    assert pairs.where(~near_duplicates._may_match("x", "y")).count() == 0
    apart = pairs.select("x", F.lead("y").over(Window.orderBy(F.col("x.sketch")[0])).alias("y")).where("y IS NOT NULL")
    assert apart.where(near_duplicates._may_match("x", "y")).count() == 0
