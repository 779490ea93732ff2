"""Parquet record tables, one file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<folder>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown at the scan, so later
    projections read only the columns they use.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it yields fewer tasks than cores.

    A large table arrives in many splits and is returned unchanged; a small
    one stored as a single row group (one split, one task) is repartitioned
    round-robin so the row-wise cleaning that follows uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
