"""Data-quality checks over the built tables.

Every check is a global aggregate (partial per task, one final row), and the
named rows are put together with ``unionByName``.  Violation counts are NULL,
not 0, over an empty table, so an empty table is told apart from a clean one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import is_blank
from larder.operators import violation_count
from larder.plans import _sql as _ref
from larder.plans.marts import MART_BRAND_QUALITY_SQL, MART_CATEGORY_QUALITY_SQL, MART_COUNTRY_PROFILE_SQL
from larder.plans.model import (
    CURRENT_VERSIONS_SQL,
    DIM_MAIN_CATEGORY_SQL,
    FACT_PRODUCTS_CURRENT_SQL,
    within_ranges,
)
from larder.plans.staging import STAGE_PRODUCTS_SQL
from larder.schema import STAGING_COLUMNS

log = logging.getLogger(__name__)


@dataclass
class ModelTables:
    """The tables the checks read: raw rows, staging, current choice, fact and marts."""

    raw: DataFrame
    staged: DataFrame
    current: DataFrame
    dim_main_category: DataFrame
    fact: DataFrame
    category_mart: DataFrame
    brand_mart: DataFrame
    country_mart: DataFrame

    @classmethod
    def from_catalog(cls, catalog) -> "ModelTables":
        return cls(
            catalog.raw, catalog.staged, catalog.current, catalog.dim_main_category, catalog.fact,
            catalog.category_mart, catalog.brand_mart, catalog.country_mart,
        )

    @classmethod
    def from_warehouse(cls, warehouse) -> "ModelTables":
        from larder.plans import model

        staged = warehouse.read("products_stg")
        return cls(
            warehouse.read("raw"), staged.select(*STAGING_COLUMNS),
            model.current_versions(staged).select(*STAGING_COLUMNS), warehouse.read("dim_main_category"),
            warehouse.read("fact_products_current"), warehouse.read("mart_category_quality"),
            warehouse.read("mart_brand_quality"), warehouse.read("mart_country_profile"),
        )


    @classmethod
    def as_stored(cls, warehouse) -> "ModelTables":
        """The stored tables; those of a missing namespace read as empty."""
        none = warehouse.spark.createDataFrame([], (
            "product_code string, product_name string, last_modified_date date, last_modified_month date, "
            "products_cnt bigint, avg_sugars_100g double"
        ))

        def stored(table: str) -> DataFrame:
            return warehouse.read(table) if warehouse.has_layer(warehouse.spec(table).database) else none

        return cls(
            stored("raw"), stored("products_stg"), none, none, stored("fact_products_current"),
            stored("mart_category_quality"), stored("mart_brand_quality"), stored("mart_country_profile"),
        )


def _named(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(value.alias("value")).select(F.lit(name).alias("check_name"), F.col("value").cast("bigint"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _count() -> Column:
    return F.count(F.lit(1))


def check_layers_exist(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Five existence checks: both catalogs and the raw, staging and marts namespaces.

    The raw and warehouse layers both live in the session catalog.
    """
    catalogs = {c.name for c in spark.catalog.listCatalogs()}
    current = spark.catalog.currentCatalog()
    raw_db, stg_db, marts_db = databases
    rows = [
        ("catalog_raw_exists", current in catalogs),
        ("catalog_warehouse_exists", current in catalogs),
        ("schema_raw_ext_exists", spark.catalog.databaseExists(raw_db)),
        ("schema_stg_exists", spark.catalog.databaseExists(stg_db)),
        ("schema_marts_exists", spark.catalog.databaseExists(marts_db)),
    ]
    return spark.createDataFrame(rows, "check_name string, passed boolean")


def check_row_counts(t: ModelTables) -> DataFrame:
    """Row counts of the raw, staging, fact and mart tables."""
    return _union([
        _named(t.raw, "raw_products_count", _count()),
        _named(t.staged, "stg_products_count", _count()),
        _named(t.fact, "fact_products_count", _count()),
        _named(t.category_mart, "mart_category_quality_count", _count()),
        _named(t.brand_mart, "mart_brand_quality_count", _count()),
        _named(t.country_mart, "mart_country_profile_count", _count()),
    ])


def check_null_keys(t: ModelTables) -> DataFrame:
    """Missing-key violation counts in raw, staging and fact."""
    return _union([
        _named(t.raw, "raw_key_nulls", violation_count(is_blank("product_code") | is_blank("product_name"))),
        _named(t.staged, "stg_last_modified_date_nulls", violation_count(F.col("last_modified_date").isNull())),
        _named(t.staged, "stg_last_modified_month_nulls", violation_count(F.col("last_modified_month").isNull())),
        _named(t.fact, "fact_product_code_nulls", violation_count(is_blank("product_code"))),
    ])


def check_date_range(t: ModelTables) -> DataFrame:
    """Earliest and latest modification day of the fact."""
    return t.fact.agg(
        F.lit("fact_date_range").alias("check_name"),
        F.min("last_modified_date").alias("min_last_modified_date"),
        F.max("last_modified_date").alias("max_last_modified_date"),
    )


def check_mart_invariants(t: ModelTables) -> DataFrame:
    """Mart rows with non-positive counts or negative mean sugar."""
    return _union([
        _named(t.category_mart, "mart_category_non_positive_products_rows", violation_count(F.col("products_cnt") <= 0)),
        _named(t.brand_mart, "mart_brand_negative_sugar_rows", violation_count(F.col("avg_sugars_100g") < 0)),
        _named(t.country_mart, "mart_country_negative_products_rows", violation_count(F.col("products_cnt") <= 0)),
    ])


def acceptance_checks(spark: SparkSession, databases: list[str], t: ModelTables, fail: bool = True) -> DataFrame:
    """All 19 acceptance checks in one result; raises after reporting if a layer is missing.

    Checks of a missing layer's tables have no value.
    """
    layers = check_layers_exist(spark, databases)
    schema_cols = ["check_name", "passed", "value", "min_last_modified_date", "max_last_modified_date"]

    def widen(df: DataFrame) -> DataFrame:
        return df.select(
            "check_name",
            (F.col("passed") if "passed" in df.columns else F.lit(None)).cast("boolean").alias("passed"),
            (F.col("value") if "value" in df.columns else F.lit(None)).cast("bigint").alias("value"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast("date").alias(c) for c in schema_cols[3:]],
        )

    result = _union([widen(layers), widen(check_row_counts(t)), widen(check_null_keys(t)),
                     widen(check_date_range(t)), widen(check_mart_invariants(t))])
    for prefixes, database in zip((["raw_"], ["stg_"], ["fact_", "mart_"]), databases):
        if not spark.catalog.databaseExists(database):
            lost = reduce(Column.__or__, [F.startswith("check_name", F.lit(p)) for p in prefixes])
            result = result.withColumn("value", F.when(~lost, F.col("value")))
    failed = [r.check_name for r in layers.where(~F.col("passed")).collect()]
    if failed and fail:
        for row in result.collect():
            log.error("acceptance check %s", row.asDict())
        raise RuntimeError(f"existence checks failed: {', '.join(failed)}")
    return result


def check_data_contract(t: ModelTables) -> DataFrame:
    """The data contract as pass/fail rows: keys, uniqueness, newest version, ranges, marts."""
    compared = [c for c in STAGING_COLUMNS if c != "source_path"]
    cur = t.current.select(*[F.col(c).alias(f"_c_{c}") for c in compared])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in compared])
    joined = t.fact.join(cur, F.col("product_code") == F.col("_c_product_code"), "left")
    missing_key = F.col("product_code").isNull() | F.col("product_name").isNull()
    zero_is_pass = _union([
        t.fact.agg(F.lit("fact_missing_keys").alias("check_name"), F.count_if(missing_key).alias("value")),
        t.fact.agg(F.lit("fact_duplicate_codes").alias("check_name"),
                   (F.count(F.lit(1)) - F.count_distinct("product_code")).alias("value")),
        joined.agg(F.lit("fact_not_latest").alias("check_name"), F.count_if(~same).alias("value")),
        t.fact.agg(F.lit("fact_range_violations").alias("check_name"), F.count_if(~within_ranges()).alias("value")),
        t.staged.agg(F.lit("stg_missing_keys").alias("check_name"), F.count_if(missing_key).alias("value")),
    ]).select("check_name", F.col("value").cast("bigint"), (F.col("value") == 0).alias("passed"))
    mart_rows = (
        _named(t.category_mart, "c", _count())
        .unionByName(_named(t.brand_mart, "b", _count()))
        .unionByName(_named(t.country_mart, "k", _count()))
        .agg(F.min("value").alias("value"))
        .select(F.lit("marts_min_rows").alias("check_name"), F.col("value").cast("bigint"),
                (F.col("value") > 0).alias("passed"))
    )
    return zero_is_pass.unionByName(mart_rows)


def mart_reconciliation(t: ModelTables) -> DataFrame:
    """Totals of mart and dimension counts against the fact and staging row counts.

    Each side is a scalar subquery (one small aggregate job), so no join of
    the two sides is needed.
    """
    spark = t.fact.sparkSession
    fact_rows = t.fact.agg(_count())

    def pair(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        return spark.range(1).select(
            F.lit(name).alias("check_name"),
            expected.scalar().cast("bigint").alias("expected"),
            actual.scalar().cast("bigint").alias("actual"),
        )

    rows = [
        pair("category_mart_total", fact_rows, t.category_mart.agg(F.sum("products_cnt"))),
        pair("brand_mart_total", fact_rows, t.brand_mart.agg(F.sum("products_cnt"))),
        pair("country_mart_total", fact_rows, t.country_mart.agg(F.sum("products_cnt"))),
        pair("dimension_source_rows", t.staged.agg(_count()), t.dim_main_category.agg(F.sum("source_rows"))),
        pair("fact_category_ids", fact_rows, t.fact.agg(F.count("category_id"))),
    ]
    return _union(rows).withColumn("passed", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))


# Reference SQL (DuckDB) over ``food_records``.


def _violations(cond: str) -> str:
    return f"CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"


_COUNTS = [
    ("raw_products_count", "food_records"),
    ("stg_products_count", f"({STAGE_PRODUCTS_SQL})"),
    ("fact_products_count", f"({FACT_PRODUCTS_CURRENT_SQL})"),
    ("mart_category_quality_count", f"({MART_CATEGORY_QUALITY_SQL})"),
    ("mart_brand_quality_count", f"({MART_BRAND_QUALITY_SQL})"),
    ("mart_country_profile_count", f"({MART_COUNTRY_PROFILE_SQL})"),
]

#: check_row_counts.
CHECK_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS value FROM {source} t" for name, source in _COUNTS
)

_BLANK_CODE = f"{_ref.blank_to_null('product_code')} IS NULL"

#: check_null_keys.
CHECK_NULL_KEYS_SQL = f"""
SELECT 'raw_key_nulls' AS check_name,
       {_violations(f"{_ref.blank_to_null('code')} IS NULL OR {_ref.blank_to_null('product_name')} IS NULL")} AS value
FROM food_records
UNION ALL SELECT 'stg_last_modified_date_nulls', {_violations('last_modified_date IS NULL')} FROM ({STAGE_PRODUCTS_SQL}) s
UNION ALL SELECT 'stg_last_modified_month_nulls', {_violations('last_modified_month IS NULL')} FROM ({STAGE_PRODUCTS_SQL}) s
UNION ALL SELECT 'fact_product_code_nulls', {_violations(_BLANK_CODE)} FROM ({FACT_PRODUCTS_CURRENT_SQL}) f"""

#: check_date_range.
CHECK_DATE_RANGE_SQL = f"""
SELECT 'fact_date_range' AS check_name, min(last_modified_date) AS min_last_modified_date,
       max(last_modified_date) AS max_last_modified_date
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f"""

#: check_mart_invariants.
CHECK_MART_INVARIANTS_SQL = f"""
SELECT 'mart_category_non_positive_products_rows' AS check_name, {_violations('products_cnt <= 0')} AS value
FROM ({MART_CATEGORY_QUALITY_SQL}) m
UNION ALL SELECT 'mart_brand_negative_sugar_rows', {_violations('avg_sugars_100g < 0')} FROM ({MART_BRAND_QUALITY_SQL}) m
UNION ALL SELECT 'mart_country_negative_products_rows', {_violations('products_cnt <= 0')}
FROM ({MART_COUNTRY_PROFILE_SQL}) m"""

_RANGES = " AND ".join(
    f"({n} IS NULL OR (NOT isnan(CAST({n} AS DOUBLE)) AND {n} BETWEEN {lo} AND {hi}))"
    for n, lo, hi in [("energy_kcal_100g", 0, 9000), ("sugars_100g", 0, 100), ("salt_100g", 0, 100), ("nova_group", 1, 4)]
)
_COMPARED = [c for c in (
    "product_code product_name brand_name main_category_en primary_country_en nutriscore_grade nutriscore_score "
    "nova_group energy_kcal_100g fat_100g saturated_fat_100g carbohydrates_100g sugars_100g fiber_100g "
    "proteins_100g salt_100g sodium_100g additives_n ingredients_text serving_quantity completeness unique_scans_n "
    "environmental_score_grade environmental_score_score no_nutrition_data last_modified_ts last_modified_date "
    "last_modified_month"
).split()]

#: check_data_contract.
CHECK_DATA_CONTRACT_SQL = f"""
WITH fact AS ({FACT_PRODUCTS_CURRENT_SQL}), cur AS ({CURRENT_VERSIONS_SQL}), stg AS ({STAGE_PRODUCTS_SQL}),
checks AS (
  SELECT 'fact_missing_keys' AS check_name,
         CAST(count(*) FILTER (WHERE product_code IS NULL OR product_name IS NULL) AS BIGINT) AS value FROM fact
  UNION ALL SELECT 'fact_duplicate_codes', CAST(count(*) - count(DISTINCT product_code) AS BIGINT) FROM fact
  UNION ALL SELECT 'fact_not_latest', CAST(count(*) AS BIGINT) FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE {' AND '.join(f'f.{c} IS NOT DISTINCT FROM c.{c}' for c in _COMPARED)})
  UNION ALL SELECT 'fact_range_violations', CAST(count(*) FILTER (WHERE NOT ({_RANGES})) AS BIGINT) FROM fact
  UNION ALL SELECT 'stg_missing_keys',
         CAST(count(*) FILTER (WHERE product_code IS NULL OR product_name IS NULL) AS BIGINT) FROM stg)
SELECT check_name, value, value = 0 AS passed FROM checks
UNION ALL
SELECT 'marts_min_rows', m, m > 0 FROM (
  SELECT CAST(least((SELECT count(*) FROM ({MART_CATEGORY_QUALITY_SQL}) a), (SELECT count(*) FROM ({MART_BRAND_QUALITY_SQL}) b),
                    (SELECT count(*) FROM ({MART_COUNTRY_PROFILE_SQL}) c)) AS BIGINT) AS m)"""

#: mart_reconciliation.
MART_RECONCILIATION_SQL = f"""
WITH fact AS ({FACT_PRODUCTS_CURRENT_SQL}),
pairs AS (
  SELECT 'category_mart_total' AS check_name, (SELECT count(*) FROM fact) AS expected,
         (SELECT sum(products_cnt) FROM ({MART_CATEGORY_QUALITY_SQL}) m) AS actual
  UNION ALL SELECT 'brand_mart_total', (SELECT count(*) FROM fact), (SELECT sum(products_cnt) FROM ({MART_BRAND_QUALITY_SQL}) m)
  UNION ALL SELECT 'country_mart_total', (SELECT count(*) FROM fact),
         (SELECT sum(products_cnt) FROM ({MART_COUNTRY_PROFILE_SQL}) m)
  UNION ALL SELECT 'dimension_source_rows', (SELECT count(*) FROM ({STAGE_PRODUCTS_SQL}) s),
         (SELECT sum(source_rows) FROM ({DIM_MAIN_CATEGORY_SQL}) d)
  UNION ALL SELECT 'fact_category_ids', (SELECT count(*) FROM fact), (SELECT count(category_id) FROM fact))
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       coalesce(expected = actual, false) AS passed FROM pairs"""

_LAYERS = ["catalog_raw_exists", "catalog_warehouse_exists", "schema_raw_ext_exists", "schema_stg_exists",
           "schema_marts_exists"]

#: acceptance_checks (after a refresh, the five layers exist).
ACCEPTANCE_CHECKS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS check_name, true AS passed, CAST(NULL AS BIGINT) AS value, "
     f"CAST(NULL AS DATE) AS min_last_modified_date, CAST(NULL AS DATE) AS max_last_modified_date" for n in _LAYERS]
    + [f"SELECT check_name, NULL, value, NULL, NULL FROM ({sql}) x"
       for sql in (CHECK_ROW_COUNTS_SQL, CHECK_NULL_KEYS_SQL)]
    + [f"SELECT check_name, NULL, NULL, min_last_modified_date, max_last_modified_date FROM ({CHECK_DATE_RANGE_SQL}) x"]
    + [f"SELECT check_name, NULL, value, NULL, NULL FROM ({CHECK_MART_INVARIANTS_SQL}) x"]
)
