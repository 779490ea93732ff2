"""Staging: clean, type and date every raw product version.

Staging is a pure projection and filter over the raw rows: no shuffle, one
pass, all expressions built-in (whole-stage codegen, no Python).  Repeated rows,
repeated codes and out-of-range values are all kept; range rules apply only to
the current fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import (
    blank_to_null,
    day_bucket,
    first_list_item,
    first_non_blank,
    month_bucket,
    normalize_grade,
    parse_double,
    parse_flag,
    parse_integer,
    parse_timestamp,
)
from larder.functions.text import UNKNOWN_LABEL
from larder.plans import _sql
from larder.schema import (
    DOUBLE_COLUMNS,
    INTEGER_COLUMNS,
    SOURCE_LINE,
    SOURCE_TO_RAW,
    STAGING_COLUMNS,
)

#: Names of the record-table lineage columns.
RECORD_FILE = "source_file"
RECORD_LINE = "line_no"


def records_as_raw(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """View a record table (dump column names) as raw rows.

    Renames the dump columns to raw names, and carries the chunk file as
    ``source_path`` and the line as ``source_line``; ``keep`` columns pass through.
    """
    cols = [F.col(src).alias(raw) for src, raw in SOURCE_TO_RAW]
    return records.select(
        *cols, F.col(RECORD_FILE).alias("source_path"), F.col(RECORD_LINE).alias(SOURCE_LINE), *keep
    )


def cleaned_fields() -> list[Column]:
    """Staging's cleaned text fields, as expressions over raw columns."""
    return [
        blank_to_null("product_code").alias("product_code"),
        first_non_blank("product_name", "abbreviated_product_name", "generic_name").alias("product_name"),
        first_non_blank("brands_en", "brands", default=UNKNOWN_LABEL).alias("brand_name"),
        first_non_blank("main_category_en", default=UNKNOWN_LABEL).alias("main_category_en"),
        first_list_item("countries_en").alias("primary_country_en"),
        normalize_grade("nutriscore_grade").alias("nutriscore_grade"),
        normalize_grade("environmental_score_grade").alias("environmental_score_grade"),
        blank_to_null("ingredients_text").alias("ingredients_text"),
    ]


def typed_expressions() -> dict[str, Column]:
    """Typed numeric and flag fields by name, as expressions over raw columns."""
    exprs = {name: parse_integer(name, dtype) for name, dtype in INTEGER_COLUMNS}
    exprs.update({name: parse_double(name) for name in DOUBLE_COLUMNS})
    exprs["no_nutrition_data"] = parse_flag("no_nutrition_data")
    return exprs


def typed_fields() -> list[Column]:
    """Staging's typed numeric and flag fields, as expressions over raw columns."""
    return [expr.alias(name) for name, expr in typed_expressions().items()]


def time_fields() -> list[Column]:
    """Modification timestamp with its day and month buckets."""
    ts = parse_timestamp("last_modified_datetime")
    return [
        ts.alias("last_modified_ts"),
        day_bucket(ts).alias("last_modified_date"),
        month_bucket(ts).alias("last_modified_month"),
    ]


def stage_with_lineage(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows plus ``source_line``, the record's line in its file.

    Input: raw rows with ``source_path`` and, optionally, ``source_line``;
    ``keep`` columns pass through after ``source_line``.
    """
    line = F.col(SOURCE_LINE) if SOURCE_LINE in raw.columns else F.lit(None).cast("bigint")
    typed = raw.select(
        *cleaned_fields(), *typed_fields(), *time_fields(), F.col("source_path"), line.alias(SOURCE_LINE), *keep
    )
    return typed.where(F.col("product_code").isNotNull() & F.col("product_name").isNotNull()).select(
        *STAGING_COLUMNS, SOURCE_LINE, *keep
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """products_stg: every usable raw product version, cleaned and typed (29 columns)."""
    return stage_with_lineage(raw).select(*STAGING_COLUMNS)


def clean_product_fields(records: DataFrame) -> DataFrame:
    """Cleaned text fields of every record, keyed by its file and line."""
    return records_as_raw(records).select(
        F.col("source_path").alias(RECORD_FILE), F.col(SOURCE_LINE).alias(RECORD_LINE), *cleaned_fields()
    )


def cast_product_numbers(records: DataFrame) -> DataFrame:
    """Typed numbers and flag of every record; unparsable text is NULL, no range check."""
    return records_as_raw(records).select(
        F.col("source_path").alias(RECORD_FILE), F.col(SOURCE_LINE).alias(RECORD_LINE), *typed_fields()
    )


def parse_last_modified(records: DataFrame) -> DataFrame:
    """Parsed modification time, day and month of every record."""
    return records.select(RECORD_FILE, RECORD_LINE, "last_modified_datetime", *time_fields())


def staging_rejects(records: DataFrame) -> DataFrame:
    """Records that staging drops, with the reason and their untouched code and name."""
    code = blank_to_null("code")
    name = first_non_blank("product_name", "abbreviated_product_name", "generic_name")
    reason = (
        F.when(code.isNull() & name.isNull(), F.lit("missing_code_and_name"))
        .when(code.isNull(), F.lit("missing_code"))
        .when(name.isNull(), F.lit("missing_name"))
    )
    return (
        records.select(
            RECORD_FILE,
            RECORD_LINE,
            F.col("code").alias("raw_code"),
            F.col("product_name").alias("raw_product_name"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB) over the record table ``food_records``.

_CLEANED_SQL = f"""
  {_sql.blank_to_null('code')} AS product_code,
  coalesce({_sql.blank_to_null('product_name')}, {_sql.blank_to_null('abbreviated_product_name')},
           {_sql.blank_to_null('generic_name')}) AS product_name,
  coalesce({_sql.blank_to_null('brands_en')}, {_sql.blank_to_null('brands')}, 'Unknown') AS brand_name,
  coalesce({_sql.blank_to_null('main_category_en')}, 'Unknown') AS main_category_en,
  coalesce({_sql.blank_to_null("split_part(" + _sql.trim('countries_en') + ", ',', 1)")}, 'Unknown')
    AS primary_country_en,
  coalesce(upper({_sql.blank_to_null('nutriscore_grade')}), 'UNKNOWN') AS nutriscore_grade,
  coalesce(upper({_sql.blank_to_null('environmental_score_grade')}), 'UNKNOWN') AS environmental_score_grade,
  {_sql.blank_to_null('ingredients_text')} AS ingredients_text"""

_TYPED_SQL = ",\n".join(
    [f"  {_sql.parse_int(name, 'BIGINT' if dtype == 'bigint' else 'INTEGER')} AS {name}" for name, dtype in INTEGER_COLUMNS]
    + [f"  {_sql.parse_double(name)} AS {name}" for name in DOUBLE_COLUMNS]
    + [f"  {_sql.parse_flag('no_nutrition_data')} AS no_nutrition_data"]
)

#: Cleaned text fields per record.
CLEAN_PRODUCT_FIELDS_SQL = f"SELECT source_file, line_no, {_CLEANED_SQL}\nFROM food_records"

#: Typed numeric and flag fields per record.
CAST_PRODUCT_NUMBERS_SQL = f"SELECT source_file, line_no,\n{_TYPED_SQL}\nFROM food_records"

#: Parsed modification times per record.
PARSE_LAST_MODIFIED_SQL = f"""
SELECT source_file, line_no, last_modified_datetime, ts AS last_modified_ts,
       {_sql.day_bucket('ts')} AS last_modified_date, {_sql.month_bucket('ts')} AS last_modified_month
FROM (SELECT *, {_sql.parse_timestamp('last_modified_datetime')} AS ts FROM food_records)"""

#: Staged rows with their line number (``source_line``), before the key filter.
_TYPED_RECORDS_SQL = f"""
SELECT {_CLEANED_SQL},
{_TYPED_SQL},
  {_sql.parse_timestamp('last_modified_datetime')} AS last_modified_ts,
  source_file AS source_path, line_no AS source_line
FROM food_records"""

#: products_stg with ``source_line`` appended.
STAGED_WITH_LINEAGE_SQL = f"""
SELECT {', '.join(STAGING_COLUMNS[:-3])},
       {_sql.day_bucket('last_modified_ts')} AS last_modified_date,
       {_sql.month_bucket('last_modified_ts')} AS last_modified_month,
       source_path, source_line
FROM ({_TYPED_RECORDS_SQL}) typed
WHERE product_code IS NOT NULL AND product_name IS NOT NULL"""

#: products_stg.
STAGE_PRODUCTS_SQL = f"SELECT {', '.join(STAGING_COLUMNS)} FROM ({STAGED_WITH_LINEAGE_SQL}) s"

#: Records dropped by staging, with the reason.
STAGING_REJECTS_SQL = f"""
SELECT source_file, line_no, raw_code, raw_product_name,
       CASE WHEN c IS NULL AND n IS NULL THEN 'missing_code_and_name'
            WHEN c IS NULL THEN 'missing_code' ELSE 'missing_name' END AS reason
FROM (SELECT source_file, line_no, code AS raw_code, product_name AS raw_product_name,
             {_sql.blank_to_null('code')} AS c,
             coalesce({_sql.blank_to_null('product_name')}, {_sql.blank_to_null('abbreviated_product_name')},
                      {_sql.blank_to_null('generic_name')}) AS n
      FROM food_records)
WHERE c IS NULL OR n IS NULL"""
