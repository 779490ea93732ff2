"""Continuous staging: typed rows and quarantined rejects, exactly once.

Streaming queries over the same chunk stream, each writing through
Spark's file sink, whose commit log makes every micro-batch land exactly once
even when a query is stopped and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import blank_to_null, first_non_blank
from larder.plans import staging
from larder.schema import PARTITION_COLUMN, STAGING_COLUMNS
from larder.streaming.sources import spread_chunk, state_partitions

#: Partitions of the count state, which holds one row per source file.
COUNT_PARTITIONS = 2
#: Tasks that share the rows of one month.
MONTH_PARTS = 4


def staged_rows(records: DataFrame) -> DataFrame:
    return staging.stage_with_lineage(staging.records_as_raw(spread_chunk(records))).select(*STAGING_COLUMNS)


def run_staging(records: DataFrame, staged_path: str, rejects_path: str, checkpoint: str, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the staging and quarantine queries.

    Any chunk has rows of very many months.  Its staged rows first land in one piece under
    ``checkpoint``; a third query then sorts all that has landed since its last micro-batch into the
    months of ``staged_path``, so that these get a few large files and not one for every chunk.
    """
    spark = records.sparkSession
    landed_path = f"{checkpoint}/landed"
    staged = staged_rows(records)

    def start(rows: DataFrame, path: str, name: str, *partition_by: str):
        query = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        query = query.partitionBy(*partition_by) if partition_by else query
        return (query.trigger(availableNow=True) if available_now else query).start()

    started = [start(staged, landed_path, "staged"), start(staging.staging_rejects(records), rejects_path, "rejects")]
    if available_now:
        for query in started:
            query.awaitTermination()
    landed = spark.readStream.schema(staged.schema).parquet(landed_path)
    # The month of undated rows holds a large share of all; its rows go to several tasks.
    part = F.pmod(F.xxhash64("product_code", "product_name"), F.lit(MONTH_PARTS))
    by_month = landed.repartition(spark.sparkContext.defaultParallelism, PARTITION_COLUMN, part)
    started.append(start(by_month, staged_path, "months", PARTITION_COLUMN))
    if available_now:
        started[-1].awaitTermination()
    return started


def record_counts(records: DataFrame) -> DataFrame:
    """Received, staged and rejected rows per source file, as a streaming aggregation."""
    code = blank_to_null("code")
    name = first_non_blank("product_name", "abbreviated_product_name", "generic_name")
    kept = code.isNotNull() & name.isNotNull()
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(kept).alias("staged"),
        F.count_if(~kept).alias("rejected"),
    )


def run_record_counts(records: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Maintain per-file counts; the aggregation state lives in the checkpoint.

    Each micro-batch writes the complete, updated count table (overwrite), so
    a replayed batch leaves the same table, and restored state never counts a
    row twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_path)

    query = (
        record_counts(records)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        query = query.trigger(availableNow=True)
    with state_partitions(records.sparkSession, COUNT_PARTITIONS):
        started = query.start()
    if available_now:
        started.awaitTermination()
    return started
