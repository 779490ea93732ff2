"""Category, brand and country marts over the current fact.

Each mart is one hash aggregation with map-side partial aggregation, so the
'Unknown' groups and the largest country are combined inside every map task
before the shuffle.  The one exact distinct count per mart is planned by Spark
as a two-level aggregation (group and value, then group), which is also
partially aggregated on both levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators import mean, share
from larder.plans.model import FACT_PRODUCTS_CURRENT_SQL


def grade_ab() -> Column:
    return F.col("nutriscore_grade").isin("A", "B")


def category_quality(fact: DataFrame) -> DataFrame:
    """mart_category_quality: size, brand variety, A/B share and nutrient means per category."""
    return fact.groupBy("main_category_en").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        F.count_distinct("brand_name").alias("distinct_brands_cnt"),
        share(grade_ab()).alias("pct_nutriscore_ab"),
        mean("nutriscore_score").alias("avg_nutriscore_score"),
        mean("energy_kcal_100g").alias("avg_energy_kcal_100g"),
        mean("sugars_100g").alias("avg_sugars_100g"),
        mean("salt_100g").alias("avg_salt_100g"),
        mean("additives_n").alias("avg_additives_n"),
    )


def brand_quality(fact: DataFrame, *extra: Column) -> DataFrame:
    """mart_brand_quality: portfolio size, category spread, A/B share, means, additive share.

    ``extra`` aggregates are computed in the same pass.
    """
    return fact.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        F.count_distinct("main_category_en").alias("categories_cnt"),
        share(grade_ab()).alias("pct_nutriscore_ab"),
        mean("nutriscore_score").alias("avg_nutriscore_score"),
        mean("energy_kcal_100g").alias("avg_energy_kcal_100g"),
        mean("sugars_100g").alias("avg_sugars_100g"),
        mean("additives_n").alias("avg_additives_n"),
        share(F.col("additives_n") > 0).alias("pct_with_additives"),
        *extra,
    )


def country_profile(fact: DataFrame) -> DataFrame:
    """mart_country_profile: size, brand variety, A/B share, processing and nutrient means."""
    return fact.groupBy("primary_country_en").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        F.count_distinct("brand_name").alias("distinct_brands_cnt"),
        share(grade_ab()).alias("pct_nutriscore_ab"),
        mean("nova_group").alias("avg_nova_group"),
        mean("energy_kcal_100g").alias("avg_energy_kcal_100g"),
        mean("sugars_100g").alias("avg_sugars_100g"),
        mean("salt_100g").alias("avg_salt_100g"),
        share(F.col("no_nutrition_data")).alias("pct_without_nutrition_data"),
    )


def side_by_side(category: DataFrame, brand: DataFrame, country: DataFrame) -> DataFrame:
    """The measures that all three marts have, one row per ``mart`` and ``group_name``."""
    def named(mart: str, rows: DataFrame, group: str) -> DataFrame:
        return rows.select(
            F.lit(mart).alias("mart"), F.col(group).alias("group_name"), "products_cnt", "pct_nutriscore_ab",
            "avg_energy_kcal_100g", "avg_sugars_100g",
        )

    both = named("category", category, "main_category_en").unionByName(named("brand", brand, "brand_name"))
    return both.unionByName(named("country", country, "primary_country_en"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products and A/B share of every group in two states of the marts, as ``side_by_side`` gives them."""
    def state(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("mart", "group_name", F.col("products_cnt").alias(f"products_{name}"), F.col("pct_nutriscore_ab").alias(f"pct_ab_{name}"))

    count = lambda name: F.coalesce(f"products_{name}", F.lit(0)).cast("bigint").alias(f"products_{name}")
    both = state(before, "before").join(state(after, "after"), ["mart", "group_name"], "full")
    return both.select("mart", "group_name", count("before"), count("after"), "pct_ab_before", "pct_ab_after")


def approx_distinct_brands_per_category(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct brands per category estimated with HyperLogLog++, exact product counts.

    One aggregation with fixed-size sketches instead of the two-level exact
    distinct count; the estimate is clamped to 1..products_cnt.
    """
    agg = fact.groupBy("main_category_en").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        F.approx_count_distinct("brand_name", rsd=relative_sd).alias("_estimate"),
    )
    clamped = F.least(F.greatest(F.col("_estimate"), F.lit(1)), F.col("products_cnt"))
    return agg.select("main_category_en", "products_cnt", clamped.cast("bigint").alias("approx_distinct_brands"))


# Reference SQL (DuckDB) over ``food_records``.

_AB = "avg(CASE WHEN nutriscore_grade IN ('A','B') THEN 1.0 ELSE 0.0 END)::DOUBLE"

#: mart_category_quality.
MART_CATEGORY_QUALITY_SQL = f"""
SELECT main_category_en, count(*) AS products_cnt, count(DISTINCT brand_name) AS distinct_brands_cnt,
       {_AB} AS pct_nutriscore_ab, avg(nutriscore_score::DOUBLE) AS avg_nutriscore_score,
       avg(energy_kcal_100g) AS avg_energy_kcal_100g, avg(sugars_100g) AS avg_sugars_100g,
       avg(salt_100g) AS avg_salt_100g, avg(additives_n::DOUBLE) AS avg_additives_n
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY main_category_en"""

#: mart_brand_quality.
MART_BRAND_QUALITY_SQL = f"""
SELECT brand_name, count(*) AS products_cnt, count(DISTINCT main_category_en) AS categories_cnt,
       {_AB} AS pct_nutriscore_ab, avg(nutriscore_score::DOUBLE) AS avg_nutriscore_score,
       avg(energy_kcal_100g) AS avg_energy_kcal_100g, avg(sugars_100g) AS avg_sugars_100g,
       avg(additives_n::DOUBLE) AS avg_additives_n,
       avg(CASE WHEN additives_n > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_with_additives
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY brand_name"""

#: mart_country_profile.
MART_COUNTRY_PROFILE_SQL = f"""
SELECT primary_country_en, count(*) AS products_cnt, count(DISTINCT brand_name) AS distinct_brands_cnt,
       {_AB} AS pct_nutriscore_ab, avg(nova_group::DOUBLE) AS avg_nova_group,
       avg(energy_kcal_100g) AS avg_energy_kcal_100g, avg(sugars_100g) AS avg_sugars_100g,
       avg(salt_100g) AS avg_salt_100g,
       avg(CASE WHEN no_nutrition_data THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_without_nutrition_data
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY primary_country_en"""
