"""Column names and types of the dump, raw, staging, fact and mart tables."""

from __future__ import annotations

#: Columns of the product dump as received, in dump order (hyphens of nutrient
#: names written as underscores), followed by the two lineage columns of a
#: record table: the chunk file and the line in it.
DUMP_COLUMNS = [
    "code", "url", "creator", "created_t", "last_modified_datetime", "product_name",
    "abbreviated_product_name", "generic_name", "quantity", "brands", "brands_en",
    "categories_en", "countries_en", "ingredients_text", "serving_size", "serving_quantity",
    "no_nutrition_data", "additives_n", "nutriscore_score", "nutriscore_grade", "nova_group",
    "pnns_groups_1", "pnns_groups_2", "food_groups_en", "states_en", "environmental_score_score",
    "environmental_score_grade", "main_category_en", "completeness", "unique_scans_n",
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
    "fiber_100g", "proteins_100g", "salt_100g", "sodium_100g",
]
RECORD_LINEAGE = ["source_file", "line_no"]

#: Dump header names that differ from the record-table names.
DUMP_HEADER_NAMES = {"energy_kcal_100g": "energy-kcal_100g", "saturated_fat_100g": "saturated-fat_100g"}

#: Source column -> raw column, for the 36 columns the raw table keeps, in raw order.
SOURCE_TO_RAW = [
    ("code", "product_code"),
    ("url", "product_url"),
    ("last_modified_datetime", "last_modified_datetime"),
    ("product_name", "product_name"),
    ("abbreviated_product_name", "abbreviated_product_name"),
    ("generic_name", "generic_name"),
    ("quantity", "quantity_text"),
    ("brands", "brands"),
    ("brands_en", "brands_en"),
    ("categories_en", "categories_en"),
    ("countries_en", "countries_en"),
    ("ingredients_text", "ingredients_text"),
    ("serving_size", "serving_size"),
    ("serving_quantity", "serving_quantity"),
    ("no_nutrition_data", "no_nutrition_data"),
    ("additives_n", "additives_n"),
    ("nutriscore_score", "nutriscore_score"),
    ("nutriscore_grade", "nutriscore_grade"),
    ("nova_group", "nova_group"),
    ("pnns_groups_1", "pnns_groups_1"),
    ("pnns_groups_2", "pnns_groups_2"),
    ("food_groups_en", "food_groups_en"),
    ("environmental_score_score", "environmental_score_score"),
    ("environmental_score_grade", "environmental_score_grade"),
    ("main_category_en", "main_category_en"),
    ("completeness", "completeness"),
    ("unique_scans_n", "unique_scans_n"),
    ("energy_kcal_100g", "energy_kcal_100g"),
    ("fat_100g", "fat_100g"),
    ("saturated_fat_100g", "saturated_fat_100g"),
    ("carbohydrates_100g", "carbohydrates_100g"),
    ("sugars_100g", "sugars_100g"),
    ("fiber_100g", "fiber_100g"),
    ("proteins_100g", "proteins_100g"),
    ("salt_100g", "salt_100g"),
    ("sodium_100g", "sodium_100g"),
]
RAW_COLUMNS = [raw for _, raw in SOURCE_TO_RAW]

#: Integer columns typed by staging, with their Spark type.
INTEGER_COLUMNS = [
    ("nutriscore_score", "int"),
    ("nova_group", "int"),
    ("additives_n", "int"),
    ("unique_scans_n", "bigint"),
]
#: Double columns typed by staging.
DOUBLE_COLUMNS = [
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
    "fiber_100g", "proteins_100g", "salt_100g", "sodium_100g", "serving_quantity",
    "completeness", "environmental_score_score",
]

#: products_stg, in order.
STAGING_SCHEMA = [
    ("product_code", "string"),
    ("product_name", "string"),
    ("brand_name", "string"),
    ("main_category_en", "string"),
    ("primary_country_en", "string"),
    ("nutriscore_grade", "string"),
    ("nutriscore_score", "int"),
    ("nova_group", "int"),
    ("energy_kcal_100g", "double"),
    ("fat_100g", "double"),
    ("saturated_fat_100g", "double"),
    ("carbohydrates_100g", "double"),
    ("sugars_100g", "double"),
    ("fiber_100g", "double"),
    ("proteins_100g", "double"),
    ("salt_100g", "double"),
    ("sodium_100g", "double"),
    ("additives_n", "int"),
    ("ingredients_text", "string"),
    ("serving_quantity", "double"),
    ("completeness", "double"),
    ("unique_scans_n", "bigint"),
    ("environmental_score_grade", "string"),
    ("environmental_score_score", "double"),
    ("no_nutrition_data", "boolean"),
    ("last_modified_ts", "timestamp_ntz"),
    ("last_modified_date", "date"),
    ("last_modified_month", "date"),
    ("source_path", "string"),
]
STAGING_COLUMNS = [name for name, _ in STAGING_SCHEMA]

#: Line of the record in its source file: kept next to staging rows so that the
#: newest-version choice can break ties inside one file.
SOURCE_LINE = "source_line"

#: fact_products_current, in order: staging without source_path, with
#: category_id after brand_name.
FACT_SCHEMA = (
    STAGING_SCHEMA[:3] + [("category_id", "bigint")] + STAGING_SCHEMA[3:-1]
)
FACT_COLUMNS = [name for name, _ in FACT_SCHEMA]

#: Range rules of the fact: (column, inclusive low, inclusive high), in check order.
RANGE_RULES = [
    ("energy_kcal_100g", 0, 9000),
    ("sugars_100g", 0, 100),
    ("salt_100g", 0, 100),
    ("nova_group", 1, 4),
]

PARTITION_COLUMN = "last_modified_month"


def ddl(schema: list[tuple[str, str]]) -> str:
    """A DDL string such as ``"a string, b int"`` for ``createDataFrame`` or ``from_json``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema)
