"""Spark jobs against the DuckDB reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.plans import marts, model, profiles, questions, staging
from larder.plans.catalog import ProductCatalog
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def _catalog_table(attr):
    def run(spark, folder):
        return getattr(ProductCatalog.from_folder(spark, folder), attr)

    return run


CASES = [
    ("clean_product_fields", jobs.clean_product_fields, staging.CLEAN_PRODUCT_FIELDS_SQL, False),
    ("cast_product_numbers", jobs.cast_product_numbers, staging.CAST_PRODUCT_NUMBERS_SQL, False),
    ("parse_last_modified", jobs.parse_last_modified, staging.PARSE_LAST_MODIFIED_SQL, False),
    ("stage_products", _catalog_table("staged"), staging.STAGE_PRODUCTS_SQL, False),
    ("staging_rejects", jobs.staging_rejects, staging.STAGING_REJECTS_SQL, False),
    ("dim_main_category", _catalog_table("dim_main_category"), model.DIM_MAIN_CATEGORY_SQL, False),
    ("current_versions", jobs.current_versions, model.CURRENT_VERSIONS_SQL, False),
    ("fact_products_current", _catalog_table("fact"), model.FACT_PRODUCTS_CURRENT_SQL, False),
    ("range_rule_rejects", jobs.range_rule_rejects, model.RANGE_RULE_REJECTS_SQL, False),
    ("mart_category_quality", _catalog_table("category_mart"), marts.MART_CATEGORY_QUALITY_SQL, False),
    ("mart_brand_quality", _catalog_table("brand_mart"), marts.MART_BRAND_QUALITY_SQL, False),
    ("mart_country_profile", _catalog_table("country_mart"), marts.MART_COUNTRY_PROFILE_SQL, False),
    ("top_categories", jobs.top_categories, questions.TOP_CATEGORIES_SQL, True),
    ("healthiest_categories", jobs.healthiest_categories, questions.HEALTHIEST_CATEGORIES_SQL, True),
    ("sugariest_categories", jobs.sugariest_categories, questions.SUGARIEST_CATEGORIES_SQL, True),
    ("largest_brands", jobs.largest_brands, questions.LARGEST_BRANDS_SQL, True),
    ("country_ranking", jobs.country_ranking, questions.COUNTRY_RANKING_SQL, True),
    ("gold_largest_categories", jobs.gold_largest_categories, questions.GOLD_LARGEST_CATEGORIES_SQL, True),
    ("gold_healthiest_categories", jobs.gold_healthiest_categories, questions.GOLD_HEALTHIEST_CATEGORIES_SQL, True),
    ("gold_sugariest_brands", jobs.gold_sugariest_brands, questions.GOLD_SUGARIEST_BRANDS_SQL, True),
    ("gold_best_countries", jobs.gold_best_countries, questions.GOLD_BEST_COUNTRIES_SQL, True),
    ("demo_top_categories", jobs.demo_top_categories, questions.DEMO_TOP_CATEGORIES_SQL, True),
    ("demo_top_brands", jobs.demo_top_brands, questions.DEMO_TOP_BRANDS_SQL, True),
    ("grade_distribution", jobs.grade_distribution, questions.GRADE_DISTRIBUTION_SQL, True),
    ("nova_grade_matrix", jobs.nova_grade_matrix, questions.NOVA_GRADE_MATRIX_SQL, True),
    ("freshness_snapshot", jobs.freshness_snapshot, questions.FRESHNESS_SNAPSHOT_SQL, True),
    ("grade_label_breakdown", jobs.grade_label_breakdown, questions.GRADE_LABEL_BREAKDOWN_SQL, True),
    ("environmental_grade_distribution", jobs.environmental_grade_distribution,
     questions.ENVIRONMENTAL_GRADE_DISTRIBUTION_SQL, False),
    ("country_grade_distribution", jobs.country_grade_distribution, questions.COUNTRY_GRADE_DISTRIBUTION_SQL, False),
    ("category_country_matrix", jobs.category_country_matrix, questions.CATEGORY_COUNTRY_MATRIX_SQL, False),
    ("parse_failure_profile", jobs.parse_failure_profile, profiles.PARSE_FAILURE_PROFILE_SQL, False),
    ("category_nutrient_profile", jobs.category_nutrient_profile, profiles.CATEGORY_NUTRIENT_PROFILE_SQL, False),
    ("brand_freshness", jobs.brand_freshness, profiles.BRAND_FRESHNESS_SQL, False),
    ("busiest_product_codes", jobs.busiest_product_codes, profiles.BUSIEST_PRODUCT_CODES_SQL, True),
    ("version_history_profile", jobs.version_history_profile, profiles.VERSION_HISTORY_PROFILE_SQL, False),
    ("monthly_partition_profile", jobs.monthly_partition_profile, profiles.MONTHLY_PARTITION_PROFILE_SQL, False),
    ("category_dimension_drift", jobs.category_dimension_drift, profiles.CATEGORY_DIMENSION_DRIFT_SQL, False),
    ("duplicate_raw_records", jobs.duplicate_raw_records, profiles.DUPLICATE_RAW_RECORDS_SQL, False),
    ("late_version_profile", jobs.late_version_profile, profiles.LATE_VERSION_PROFILE_SQL, False),
    ("zero_padded_code_collisions", jobs.zero_padded_code_collisions, profiles.ZERO_PADDED_CODE_COLLISIONS_SQL, False),
    ("nutrient_plausibility_report", jobs.nutrient_plausibility_report,
     profiles.NUTRIENT_PLAUSIBILITY_REPORT_SQL, False),
    ("brand_name_variants", jobs.brand_name_variants, profiles.BRAND_NAME_VARIANTS_SQL, False),
    ("category_version_moves", jobs.category_version_moves, profiles.CATEGORY_VERSION_MOVES_SQL, False),
    ("country_list_profile", jobs.country_list_profile, profiles.COUNTRY_LIST_PROFILE_SQL, False),
    ("brand_variant_merge", jobs.brand_variant_merge, profiles.BRAND_VARIANT_MERGE_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(request, spark, name, job, sql, ordered, which):
    folder = request.getfixturevalue(which)
    actual = rows_of_spark(job(spark, folder))
    expected = rows_of_duck(duck(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)
