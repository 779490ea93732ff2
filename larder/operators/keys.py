"""Gap-free surrogate keys assigned in sort order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_dense_id(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: ids 1..n without gaps, following ``order`` (which must be total).

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned by a distributed sort and numbered inside their
    partition; a table of per-partition counts (one row per partition, so its
    size is bounded by the partition count, not the data) turns into offsets
    that are broadcast back.  The numbered rows are checkpointed to the shared
    folder first, so that both uses see the same partitioning even if a task
    is retried.
    """
    spark = df.sparkSession
    shared_dir(spark)
    numbered = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_row"), _ROW_BITS)
    pos = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + pos + F.lit(1)).cast("bigint"))
        .drop("_part", "_offset", "_row")
    )
