"""The raw table: an external all-text CSV table over the raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schema import RAW_COLUMNS, SOURCE_LINE


def register_raw_table(
    spark: SparkSession, location: str, table: str = "raw_ext.food_catalog_products", numbered: bool = False
) -> DataFrame:
    """Register an external CSV table over ``location`` and return its rows with ``source_path``.

    Columns bind by position to the 36 raw names, all text; each file's header
    line is skipped; quoted fields may span lines.  Empty fields read as NULL.
    The table is external, so dropping it keeps the files.  ``numbered`` files end
    with the record's number in its dump, which becomes ``source_line``.
    """
    database = table.split(".")[0] if "." in table else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = ", ".join([*(f"{name} STRING" for name in RAW_COLUMNS), *([f"{SOURCE_LINE} BIGINT"] if numbered else [])])
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING csv "
        "OPTIONS (header 'true', sep ',', quote '\"', escape '\"', multiLine 'true', encoding 'UTF-8') "
        f"LOCATION '{location}'"
    )
    return spark.table(table).select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("source_path"))
