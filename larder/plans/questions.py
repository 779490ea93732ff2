"""Business questions over the marts and the current fact.

Rankings are ``ORDER BY ... LIMIT k`` (``TakeOrderedAndProject``: each task
keeps its best k rows), always finished by the group key so the answer is
fixed.  Distributions are one partially aggregated group-by each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators import mean, percent_of_total, share, top_k
from larder.operators.ranking import ordered_by_key
from larder.plans.marts import (
    MART_BRAND_QUALITY_SQL,
    MART_CATEGORY_QUALITY_SQL,
    MART_COUNTRY_PROFILE_SQL,
    grade_ab,
)
from larder.plans.model import FACT_PRODUCTS_CURRENT_SQL, NUTRISCORE_GRADES

CATEGORY = "main_category_en"
BRAND = "brand_name"
COUNTRY = "primary_country_en"


def _rank(mart: DataFrame, key: str, order, columns, k: int, min_n: int | None = None) -> DataFrame:
    if min_n is not None:
        mart = mart.where(F.col("products_cnt") >= min_n)
    return top_k(mart, ordered_by_key(order, [key]), k).select(*columns)


def _by_size():
    return [F.col("products_cnt").desc()]


def _by_ab_share():
    return [F.col("pct_nutriscore_ab").desc(), F.col("products_cnt").desc()]


def _by_sugar():
    return [F.col("avg_sugars_100g").desc_nulls_last()]


def top_categories(category_mart: DataFrame, k: int = 15) -> DataFrame:
    """Largest categories by product count, with brand variety and A/B share."""
    cols = [CATEGORY, "products_cnt", "distinct_brands_cnt", "pct_nutriscore_ab"]
    return _rank(category_mart, CATEGORY, _by_size(), cols, k)


def healthiest_categories(category_mart: DataFrame, min_n: int = 100, k: int = 15) -> DataFrame:
    """Sizeable categories with the highest A/B grade share."""
    cols = [CATEGORY, "products_cnt", "pct_nutriscore_ab", "avg_nutriscore_score"]
    return _rank(category_mart, CATEGORY, _by_ab_share(), cols, k, min_n)


def sugariest_categories(category_mart: DataFrame, min_n: int = 100, k: int = 15) -> DataFrame:
    """Sizeable categories with the highest mean sugar; no sugar values sort last."""
    cols = [CATEGORY, "products_cnt", "avg_sugars_100g", "avg_energy_kcal_100g"]
    return _rank(category_mart, CATEGORY, _by_sugar(), cols, k, min_n)


def largest_brands(brand_mart: DataFrame, min_n: int = 50, k: int = 20) -> DataFrame:
    """Brands with at least ``min_n`` products, by size."""
    cols = [BRAND, "products_cnt", "pct_nutriscore_ab", "avg_sugars_100g", "avg_additives_n"]
    return _rank(brand_mart, BRAND, _by_size(), cols, k, min_n)


def country_ranking(country_mart: DataFrame, min_n: int = 200, k: int = 20) -> DataFrame:
    """Countries with at least ``min_n`` products, by A/B share then size."""
    cols = [COUNTRY, "products_cnt", "pct_nutriscore_ab", "avg_nova_group", "pct_without_nutrition_data"]
    return _rank(country_mart, COUNTRY, _by_ab_share(), cols, k, min_n)


def gold_largest_categories(category_mart: DataFrame, k: int = 20) -> DataFrame:
    """The k largest categories with their brand variety."""
    return _rank(category_mart, CATEGORY, _by_size(), [CATEGORY, "products_cnt", "distinct_brands_cnt"], k)


def gold_healthiest_categories(category_mart: DataFrame, min_n: int = 100, k: int = 20) -> DataFrame:
    """The k sizeable categories with the highest A/B share."""
    return healthiest_categories(category_mart, min_n, k)


def gold_sugariest_brands(brand_mart: DataFrame, min_n: int = 50, k: int = 20) -> DataFrame:
    """The k sizeable brands with the highest mean sugar."""
    cols = [BRAND, "products_cnt", "avg_sugars_100g", "avg_energy_kcal_100g"]
    return _rank(brand_mart, BRAND, _by_sugar(), cols, k, min_n)


def gold_best_countries(country_mart: DataFrame, min_n: int = 200, k: int = 20) -> DataFrame:
    """The k sizeable countries with the highest A/B share."""
    cols = [COUNTRY, "products_cnt", "pct_nutriscore_ab", "avg_nova_group"]
    return _rank(country_mart, COUNTRY, _by_ab_share(), cols, k, min_n)


def demo_top_categories(category_mart: DataFrame, k: int = 10, all_columns: bool = False) -> DataFrame:
    """The k largest categories with A/B share and mean sugar (or every mart column)."""
    cols = category_mart.columns if all_columns else [CATEGORY, "products_cnt", "pct_nutriscore_ab", "avg_sugars_100g"]
    return _rank(category_mart, CATEGORY, _by_size(), cols, k)


def demo_top_brands(brand_mart: DataFrame, min_n: int = 50, k: int = 10) -> DataFrame:
    """The k largest sizeable brands with A/B share and mean additives."""
    cols = [BRAND, "products_cnt", "pct_nutriscore_ab", "avg_additives_n"]
    return _rank(brand_mart, BRAND, _by_size(), cols, k, min_n)


def grade_distribution(fact: DataFrame) -> DataFrame:
    """Products per Nutri-Score grade, with the percentage of all products (0 to 100)."""
    counts = fact.groupBy("nutriscore_grade").agg(F.count(F.lit(1)).alias("products_cnt"))
    return percent_of_total(counts, "products_cnt", "pct_of_products").orderBy(
        F.col("products_cnt").desc(), F.col("nutriscore_grade").asc()
    )


def nova_grade_matrix(fact: DataFrame) -> DataFrame:
    """Long-form processing level x grade: count and mean sugar and salt per pair."""
    return (
        fact.groupBy("nova_group", "nutriscore_grade")
        .agg(
            F.count(F.lit(1)).alias("products_cnt"),
            mean("sugars_100g").alias("avg_sugars_100g"),
            mean("salt_100g").alias("avg_salt_100g"),
        )
        .orderBy(F.col("nova_group").asc_nulls_last(), F.col("nutriscore_grade").asc())
    )


def freshness_snapshot(fact: DataFrame, k: int = 15) -> DataFrame:
    """The k most recent modification days with count, mean completeness and scans."""
    days = fact.groupBy("last_modified_date").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        mean("completeness").alias("avg_completeness"),
        mean("unique_scans_n").alias("avg_unique_scans"),
    )
    return top_k(days, [F.col("last_modified_date").desc()], k)


def standard_answers(category_mart: DataFrame, brand_mart: DataFrame, country_mart: DataFrame, fact: DataFrame) -> DataFrame:
    """All eight standard questions in one long table: question, position, label, group, count and measure.

    Every answer is a short ranking or distribution before its positions are numbered.
    """
    by_grade = [F.col("products_cnt").desc()]
    by_group = [F.col("nova_group").asc_nulls_last()]
    answers = [
        ("top_categories", top_categories(category_mart), CATEGORY, "pct_nutriscore_ab", _by_size()),
        ("healthiest_categories", healthiest_categories(category_mart), CATEGORY, "pct_nutriscore_ab", _by_ab_share()),
        ("sugariest_categories", sugariest_categories(category_mart), CATEGORY, "avg_sugars_100g", _by_sugar()),
        ("largest_brands", largest_brands(brand_mart), BRAND, "pct_nutriscore_ab", _by_size()),
        ("country_ranking", country_ranking(country_mart), COUNTRY, "pct_nutriscore_ab", _by_ab_share()),
        ("grade_distribution", grade_distribution(fact), "nutriscore_grade", "pct_of_products", by_grade),
        ("nova_grade_matrix", nova_grade_matrix(fact), "nutriscore_grade", "avg_sugars_100g", by_group),
        ("freshness_snapshot", freshness_snapshot(fact), "last_modified_date", "avg_completeness", [F.col("last_modified_date").desc()]),
    ]
    parts = []
    for question, rows, label, measure, order in answers:
        position = F.row_number().over(Window.partitionBy("question").orderBy(*ordered_by_key(order, [label])))
        group = F.col("nova_group") if question == "nova_grade_matrix" else F.lit(None)
        parts.append(rows.withColumn("question", F.lit(question)).select(
            "question", position.alias("position"), F.col(label).cast("string").alias("label"),
            group.cast("int").alias("nova_group"), "products_cnt", F.col(measure).cast("double").alias("measure"),
        ))
    return reduce(DataFrame.unionByName, parts)


def grade_label_breakdown(fact: DataFrame, grades: DataFrame) -> DataFrame:
    """Products per grade with the grade dimension's label and rank (NULL when absent).

    The fact is aggregated first, so the join meets one row per grade; the
    six-row dimension is broadcast.
    """
    counts = fact.groupBy("nutriscore_grade").agg(F.count(F.lit(1)).alias("products_cnt"))
    return (
        counts.join(F.broadcast(grades), "nutriscore_grade", "left")
        .select("nutriscore_grade", "nutriscore_label", "severity_rank", "products_cnt")
        .orderBy(F.col("severity_rank").asc_nulls_last(), F.col("nutriscore_grade").asc())
    )


def environmental_grade_distribution(fact: DataFrame) -> DataFrame:
    """Products per environmental grade, percentage of all products, mean score."""
    counts = fact.groupBy("environmental_score_grade").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        mean("environmental_score_score").alias("avg_environmental_score"),
    )
    return percent_of_total(counts, "products_cnt", "pct_of_products").select(
        "environmental_score_grade", "products_cnt", "pct_of_products", "avg_environmental_score"
    )


def country_grade_distribution(fact: DataFrame) -> DataFrame:
    """Products per (country, grade) with the percentage of the country's products."""
    counts = fact.groupBy("primary_country_en", "nutriscore_grade").agg(
        F.count(F.lit(1)).alias("products_cnt")
    )
    return percent_of_total(counts, "products_cnt", "pct_of_country", by=["primary_country_en"])


def category_country_matrix(fact: DataFrame, min_n: int = 1) -> DataFrame:
    """Products and A/B share per (category, country) pair with at least ``min_n`` products."""
    return (
        fact.groupBy("main_category_en", "primary_country_en")
        .agg(F.count(F.lit(1)).alias("products_cnt"), share(grade_ab()).alias("pct_nutriscore_ab"))
        .where(F.col("products_cnt") >= min_n)
    )


# Reference SQL (DuckDB) over ``food_records``.


def _top_sql(mart_sql: str, columns: str, order: str, k: int, where: str = "") -> str:
    return f"SELECT {columns} FROM ({mart_sql}) m {where} ORDER BY {order} LIMIT {k}"


_CAT_SIZE = "products_cnt DESC, main_category_en"
_CAT_AB = "pct_nutriscore_ab DESC, products_cnt DESC, main_category_en"
_CAT_SUGAR = "avg_sugars_100g DESC NULLS LAST, main_category_en"

#: top_categories (k=15).
TOP_CATEGORIES_SQL = _top_sql(
    MART_CATEGORY_QUALITY_SQL, "main_category_en, products_cnt, distinct_brands_cnt, pct_nutriscore_ab", _CAT_SIZE, 15
)
#: healthiest_categories (min_n=100, k=15).
HEALTHIEST_CATEGORIES_SQL = _top_sql(
    MART_CATEGORY_QUALITY_SQL, "main_category_en, products_cnt, pct_nutriscore_ab, avg_nutriscore_score",
    _CAT_AB, 15, "WHERE products_cnt >= 100",
)
#: sugariest_categories (min_n=100, k=15).
SUGARIEST_CATEGORIES_SQL = _top_sql(
    MART_CATEGORY_QUALITY_SQL, "main_category_en, products_cnt, avg_sugars_100g, avg_energy_kcal_100g",
    _CAT_SUGAR, 15, "WHERE products_cnt >= 100",
)
#: largest_brands (min_n=50, k=20).
LARGEST_BRANDS_SQL = _top_sql(
    MART_BRAND_QUALITY_SQL, "brand_name, products_cnt, pct_nutriscore_ab, avg_sugars_100g, avg_additives_n",
    "products_cnt DESC, brand_name", 20, "WHERE products_cnt >= 50",
)
#: country_ranking (min_n=200, k=20).
COUNTRY_RANKING_SQL = _top_sql(
    MART_COUNTRY_PROFILE_SQL,
    "primary_country_en, products_cnt, pct_nutriscore_ab, avg_nova_group, pct_without_nutrition_data",
    "pct_nutriscore_ab DESC, products_cnt DESC, primary_country_en", 20, "WHERE products_cnt >= 200",
)
#: gold_largest_categories (k=20).
GOLD_LARGEST_CATEGORIES_SQL = _top_sql(
    MART_CATEGORY_QUALITY_SQL, "main_category_en, products_cnt, distinct_brands_cnt", _CAT_SIZE, 20
)
#: gold_healthiest_categories (min_n=100, k=20).
GOLD_HEALTHIEST_CATEGORIES_SQL = _top_sql(
    MART_CATEGORY_QUALITY_SQL, "main_category_en, products_cnt, pct_nutriscore_ab, avg_nutriscore_score",
    _CAT_AB, 20, "WHERE products_cnt >= 100",
)
#: gold_sugariest_brands (min_n=50, k=20).
GOLD_SUGARIEST_BRANDS_SQL = _top_sql(
    MART_BRAND_QUALITY_SQL, "brand_name, products_cnt, avg_sugars_100g, avg_energy_kcal_100g",
    "avg_sugars_100g DESC NULLS LAST, brand_name", 20, "WHERE products_cnt >= 50",
)
#: gold_best_countries (min_n=200, k=20).
GOLD_BEST_COUNTRIES_SQL = _top_sql(
    MART_COUNTRY_PROFILE_SQL, "primary_country_en, products_cnt, pct_nutriscore_ab, avg_nova_group",
    "pct_nutriscore_ab DESC, products_cnt DESC, primary_country_en", 20, "WHERE products_cnt >= 200",
)
#: demo_top_categories (k=10).
DEMO_TOP_CATEGORIES_SQL = _top_sql(
    MART_CATEGORY_QUALITY_SQL, "main_category_en, products_cnt, pct_nutriscore_ab, avg_sugars_100g", _CAT_SIZE, 10
)
#: demo_top_brands (min_n=50, k=10).
DEMO_TOP_BRANDS_SQL = _top_sql(
    MART_BRAND_QUALITY_SQL, "brand_name, products_cnt, pct_nutriscore_ab, avg_additives_n",
    "products_cnt DESC, brand_name", 10, "WHERE products_cnt >= 50",
)

#: grade_distribution.
GRADE_DISTRIBUTION_SQL = f"""
SELECT nutriscore_grade, count(*) AS products_cnt,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_of_products
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY nutriscore_grade
ORDER BY products_cnt DESC, nutriscore_grade"""

#: nova_grade_matrix.
NOVA_GRADE_MATRIX_SQL = f"""
SELECT nova_group, nutriscore_grade, count(*) AS products_cnt,
       avg(sugars_100g) AS avg_sugars_100g, avg(salt_100g) AS avg_salt_100g
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY nova_group, nutriscore_grade
ORDER BY nova_group ASC NULLS LAST, nutriscore_grade"""

#: freshness_snapshot (k=15).
FRESHNESS_SNAPSHOT_SQL = f"""
SELECT last_modified_date, count(*) AS products_cnt, avg(completeness) AS avg_completeness,
       avg(unique_scans_n::DOUBLE) AS avg_unique_scans
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY last_modified_date
ORDER BY last_modified_date DESC LIMIT 15"""

_GRADES_VALUES = ", ".join(f"('{g}', '{label}', {rank})" for g, label, rank in NUTRISCORE_GRADES)

#: grade_label_breakdown.
GRADE_LABEL_BREAKDOWN_SQL = f"""
SELECT c.nutriscore_grade, d.nutriscore_label, d.severity_rank, c.products_cnt
FROM (SELECT nutriscore_grade, count(*) AS products_cnt FROM ({FACT_PRODUCTS_CURRENT_SQL}) f
      GROUP BY nutriscore_grade) c
LEFT JOIN (VALUES {_GRADES_VALUES}) d(nutriscore_grade, nutriscore_label, severity_rank)
  ON c.nutriscore_grade = d.nutriscore_grade
ORDER BY d.severity_rank ASC NULLS LAST, c.nutriscore_grade"""

#: environmental_grade_distribution.
ENVIRONMENTAL_GRADE_DISTRIBUTION_SQL = f"""
SELECT environmental_score_grade, count(*) AS products_cnt,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_of_products,
       avg(environmental_score_score) AS avg_environmental_score
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY environmental_score_grade"""

#: country_grade_distribution.
COUNTRY_GRADE_DISTRIBUTION_SQL = f"""
SELECT primary_country_en, nutriscore_grade, count(*) AS products_cnt,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY primary_country_en) AS pct_of_country
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY primary_country_en, nutriscore_grade"""

#: category_country_matrix (min_n=1).
CATEGORY_COUNTRY_MATRIX_SQL = f"""
SELECT main_category_en, primary_country_en, count(*) AS products_cnt,
       avg(CASE WHEN nutriscore_grade IN ('A','B') THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_nutriscore_ab
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY main_category_en, primary_country_en"""
