"""Dimensions, current versions and the current product fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import latest_per_key, with_dense_id
from larder.plans.staging import STAGED_WITH_LINEAGE_SQL
from larder.schema import FACT_COLUMNS, RANGE_RULES, SOURCE_LINE, STAGING_COLUMNS

#: Nutri-Score grade dimension: grade, label and severity rank (99 for unknown).
NUTRISCORE_GRADES = [
    ("A", "Best nutritional quality", 1),
    ("B", "Good nutritional quality", 2),
    ("C", "Average nutritional quality", 3),
    ("D", "Low nutritional quality", 4),
    ("E", "Worst nutritional quality", 5),
    ("UNKNOWN", "Grade unavailable in source", 99),
]


def dim_nutriscore(spark: SparkSession) -> DataFrame:
    """The six-row grade dimension."""
    return spark.createDataFrame(
        NUTRISCORE_GRADES, "nutriscore_grade string, nutriscore_label string, severity_rank int"
    )


def dim_main_category(staged: DataFrame) -> DataFrame:
    """One id per main category seen in staging, with its staged row count.

    Counted before choosing versions and before range rules.  Ids follow the
    binary order of the category text, 1..n without gaps.
    """
    counts = staged.groupBy("main_category_en").agg(F.count(F.lit(1)).alias("source_rows"))
    return with_dense_id(counts, [F.col("main_category_en").asc()], "category_id").select(
        "category_id", "main_category_en", "source_rows"
    )


def newest_first() -> list[Column]:
    """Version order: newest time first (no time ranks last), then file, then line."""
    return [
        F.col("last_modified_ts").desc_nulls_last(),
        F.col("source_path").desc_nulls_last(),
        F.col(SOURCE_LINE).desc_nulls_last(),
    ]


def current_versions(staged_with_lineage: DataFrame) -> DataFrame:
    """Each product's newest staged version, before any range rule, with ``source_line``."""
    return latest_per_key(staged_with_lineage, ["product_code"], newest_first())


def within_ranges() -> Column:
    """True when every range-checked value is NULL or inside its inclusive range (NaN fails)."""
    cond = F.lit(True)
    for name, low, high in RANGE_RULES:
        cond = cond & (F.col(name).isNull() | F.col(name).between(low, high))
    return cond


def failed_rules() -> Column:
    """Names of the range rules a row breaks, in rule order."""
    flags = [
        F.when(F.col(name).isNotNull() & ~F.col(name).between(low, high), F.lit(name))
        for name, low, high in RANGE_RULES
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


#: Largest dimension (in rows) broadcast to the fact join; about 100 bytes per row.
DIM_BROADCAST_MAX_ROWS = 500_000


def fact_products_current(current: DataFrame, dim: DataFrame, broadcast_max_rows: int = DIM_BROADCAST_MAX_ROWS) -> DataFrame:
    """Newest version per product, dropped if out of range, with its category id.

    The range rules apply after the version choice: a product whose newest
    version fails is absent even when an older version would pass.  The
    dimension join is many-to-one on the category text.  The dimension holds
    one row per category, so it is counted (it is already materialized) and
    broadcast when it has at most ``broadcast_max_rows`` rows; the fact side,
    where 'Unknown' is a hot key, is then never shuffled for the lookup.
    """
    kept = current.where(within_ranges())
    lookup = dim.select("main_category_en", "category_id")
    if lookup.count() <= broadcast_max_rows:
        lookup = F.broadcast(lookup)
    return kept.join(lookup, "main_category_en", "left").select(*FACT_COLUMNS)


def range_rule_rejects(current: DataFrame) -> DataFrame:
    """Products whose newest version breaks at least one range rule, with the rules."""
    return (
        current.select("product_code", failed_rules().alias("failed_rules"), "last_modified_ts")
        .where(F.size("failed_rules") > 0)
    )


# Reference SQL (DuckDB) over ``food_records``.

#: Newest staged version per product, with ``source_line``.
CURRENT_VERSIONS_WITH_LINEAGE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code
    ORDER BY last_modified_ts DESC NULLS LAST, source_path DESC, source_line DESC) AS rn
  FROM ({STAGED_WITH_LINEAGE_SQL}) s)
WHERE rn = 1"""

#: current_versions.
CURRENT_VERSIONS_SQL = f"SELECT {', '.join(STAGING_COLUMNS)} FROM ({CURRENT_VERSIONS_WITH_LINEAGE_SQL}) c"

#: dim_main_category.
DIM_MAIN_CATEGORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY main_category_en) AS BIGINT) AS category_id,
       main_category_en, source_rows
FROM (SELECT main_category_en, count(*) AS source_rows FROM ({STAGED_WITH_LINEAGE_SQL}) s
      GROUP BY main_category_en)"""

_RANGES_SQL = " AND ".join(
    f"({name} IS NULL OR (NOT isnan(CAST({name} AS DOUBLE)) AND {name} BETWEEN {low} AND {high}))"
    for name, low, high in RANGE_RULES
)

#: fact_products_current.
FACT_PRODUCTS_CURRENT_SQL = f"""
SELECT {', '.join('c.' + c if c == 'main_category_en' else c for c in FACT_COLUMNS)}
FROM ({CURRENT_VERSIONS_SQL}) c
LEFT JOIN ({DIM_MAIN_CATEGORY_SQL}) d ON c.main_category_en = d.main_category_en
WHERE {_RANGES_SQL}"""

#: range_rule_rejects.
RANGE_RULE_REJECTS_SQL = f"""
SELECT product_code, failed_rules, last_modified_ts FROM (
  SELECT product_code, last_modified_ts,
         list_filter([{', '.join(
             f"CASE WHEN {name} IS NOT NULL AND (isnan(CAST({name} AS DOUBLE)) OR {name} NOT BETWEEN {low} AND {high}) THEN '{name}' END"
             for name, low, high in RANGE_RULES)}], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({CURRENT_VERSIONS_SQL}) c)
WHERE len(failed_rules) > 0"""
