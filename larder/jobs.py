"""Ready-to-run jobs: each takes a session and the folder of input tables.

Every job reads the Parquet tables it needs from ``folder`` (for example
``food_records.parquet``) and returns a lazy DataFrame.  The building blocks
live in ``larder.plans``; a job only wires them to the tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import history, inventory, marts, model, profiles, quality, questions, retrieval, staging
from larder.plans.catalog import RECORDS_TABLE, ProductCatalog
from larder.plans.warehouse import DEFAULT_DATASET, Warehouse, fact_view, refresh, refresh_with_changes, staged_view, validate
from larder.session import scratch_path, shared_dir, warehouse_root
from larder.sources import dump
from larder.sources.tables import read_table, spread


MARTS = ("mart_category_quality", "mart_brand_quality", "mart_country_profile")


def _catalog(spark: SparkSession, folder: str) -> ProductCatalog:
    return ProductCatalog.from_folder(spark, folder)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, RECORDS_TABLE))


def _records_location(folder: str) -> str:
    return f"{folder.rstrip('/')}/{RECORDS_TABLE}.parquet"


# Record-level cleaning and typing.


def clean_product_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned code, name, brand, category, country and grades of every record."""
    return staging.clean_product_fields(_records(spark, folder))


def cast_product_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed numbers and no-nutrition flag of every record."""
    return staging.cast_product_numbers(_records(spark, folder))


def parse_last_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed modification time, day and month of every record."""
    return staging.parse_last_modified(_records(spark, folder))


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the quarantine table of records that staging drops, with the reason, and return it."""
    return _publish(spark, "staging_rejects", staging.staging_rejects(_records(spark, folder)))


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest staged version of every product, before range rules."""
    return _catalog(spark, folder).current


def range_rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose newest version breaks a range rule, with the rules broken."""
    return model.range_rule_rejects(_catalog(spark, folder).current)


def approx_distinct_brands_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct brands per category of current products."""
    return marts.approx_distinct_brands_per_category(_catalog(spark, folder).fact_rows)


# Business questions.


def top_categories(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Largest categories with brand variety and A/B share."""
    return questions.top_categories(_catalog(spark, folder).category_mart, k)


def healthiest_categories(spark: SparkSession, folder: str, min_n: int = 100, k: int = 15) -> DataFrame:
    """Sizeable categories with the highest A/B share."""
    return questions.healthiest_categories(_catalog(spark, folder).category_mart, min_n, k)


def sugariest_categories(spark: SparkSession, folder: str, min_n: int = 100, k: int = 15) -> DataFrame:
    """Sizeable categories with the highest mean sugar."""
    return questions.sugariest_categories(_catalog(spark, folder).category_mart, min_n, k)


def largest_brands(spark: SparkSession, folder: str, min_n: int = 50, k: int = 20) -> DataFrame:
    """Largest brands with at least ``min_n`` products."""
    return questions.largest_brands(_catalog(spark, folder).brand_mart, min_n, k)


def country_ranking(spark: SparkSession, folder: str, min_n: int = 200, k: int = 20) -> DataFrame:
    """Sizeable countries by A/B share."""
    return questions.country_ranking(_catalog(spark, folder).country_mart, min_n, k)


def gold_largest_categories(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 largest categories with brand variety."""
    return questions.gold_largest_categories(_catalog(spark, folder).category_mart, k)


def gold_healthiest_categories(spark: SparkSession, folder: str, min_n: int = 100, k: int = 20) -> DataFrame:
    """The 20 sizeable categories with the highest A/B share."""
    return questions.gold_healthiest_categories(_catalog(spark, folder).category_mart, min_n, k)


def gold_sugariest_brands(spark: SparkSession, folder: str, min_n: int = 50, k: int = 20) -> DataFrame:
    """The 20 sizeable brands with the highest mean sugar."""
    return questions.gold_sugariest_brands(_catalog(spark, folder).brand_mart, min_n, k)


def gold_best_countries(spark: SparkSession, folder: str, min_n: int = 200, k: int = 20) -> DataFrame:
    """The 20 sizeable countries with the highest A/B share."""
    return questions.gold_best_countries(_catalog(spark, folder).country_mart, min_n, k)


def demo_top_categories(spark: SparkSession, folder: str, k: int = 10, all_columns: bool = False) -> DataFrame:
    """The ten largest categories with A/B share and mean sugar (or every mart column)."""
    return questions.demo_top_categories(_catalog(spark, folder).category_mart, k, all_columns)


def demo_top_brands(spark: SparkSession, folder: str, min_n: int = 50, k: int = 10) -> DataFrame:
    """The ten largest sizeable brands with A/B share and mean additives."""
    return questions.demo_top_brands(_catalog(spark, folder).brand_mart, min_n, k)


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products and percentage of all products per Nutri-Score grade."""
    return questions.grade_distribution(_catalog(spark, folder).fact_rows)


def nova_grade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Processing level x grade counts and means, long form."""
    return questions.nova_grade_matrix(_catalog(spark, folder).fact_rows)


def freshness_snapshot(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The most recent modification days of current products."""
    return questions.freshness_snapshot(_catalog(spark, folder).fact_rows, k)


def grade_label_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Products per grade with the grade dimension's label and rank."""
    cat = _catalog(spark, folder)
    return questions.grade_label_breakdown(cat.fact_rows, cat.dim_nutriscore)


def environmental_grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products, percentage and mean score per environmental grade."""
    return questions.environmental_grade_distribution(_catalog(spark, folder).fact_rows)


def country_grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products per (country, grade) with the share of the country."""
    return questions.country_grade_distribution(_catalog(spark, folder).fact_rows)


def category_country_matrix(spark: SparkSession, folder: str, min_n: int = 1) -> DataFrame:
    """Products and A/B share per (category, country) pair."""
    return questions.category_country_matrix(_catalog(spark, folder).fact_rows, min_n)


# Profiles.


def parse_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, parsed and failed value counts per typed source column."""
    return profiles.parse_failure_profile(_records(spark, folder))


def category_nutrient_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining nutrient means and full-panel coverage per category."""
    return profiles.category_nutrient_profile(_catalog(spark, folder).fact_rows)


def brand_freshness(spark: SparkSession, folder: str, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Newest modification day and stale share per brand."""
    return profiles.brand_freshness(_catalog(spark, folder).fact_rows, cutoff)


def busiest_product_codes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Product codes with the most staged versions."""
    return profiles.busiest_product_codes(_catalog(spark, folder).staged, k)


def version_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, dated versions, files and time span per product."""
    return profiles.version_history_profile(_catalog(spark, folder).staged)


def monthly_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Staged versions and current products per modification month."""
    cat = _catalog(spark, folder)
    return profiles.monthly_partition_profile(cat.staged, cat.fact_rows)


def category_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Products and A/B share per category, as the catalog stood at every month's end."""
    return history.category_quality_trend(_catalog(spark, folder).staged_with_lineage)


def category_dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension categories that no current product uses."""
    cat = _catalog(spark, folder)
    return profiles.category_dimension_drift(cat.dim_main_category, cat.fact_rows)


def duplicate_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return profiles.duplicate_raw_records(_records(spark, folder))


# Warehouse tables, refreshes and checks.


def _warehouse(spark: SparkSession, dataset: str = DEFAULT_DATASET) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark), dataset)


def _publish(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    wh = _warehouse(spark)
    wh.replace(table, df)
    return wh.read(table)


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Replace products_stg (partitioned by month) and return its declared 29 columns."""
    _publish(spark, "products_stg", _catalog(spark, folder).staged_with_lineage)
    return staged_view(_warehouse(spark))


def dim_main_category(spark: SparkSession, folder: str) -> DataFrame:
    """Replace and describe dim_main_category, and return it."""
    return _publish(spark, "dim_main_category", _catalog(spark, folder).dim_main_category)


def fact_products_current(spark: SparkSession, folder: str) -> DataFrame:
    """Replace fact_products_current (partitioned by month, described) and return it."""
    _publish(spark, "fact_products_current", _catalog(spark, folder).fact)
    return fact_view(_warehouse(spark))


def mart_category_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Replace and describe mart_category_quality, and return it."""
    return _publish(spark, "mart_category_quality", _catalog(spark, folder).category_mart)


def mart_brand_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Replace and describe mart_brand_quality, and return it."""
    return _publish(spark, "mart_brand_quality", _catalog(spark, folder).brand_mart)


def mart_country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Replace and describe mart_country_profile, and return it."""
    return _publish(spark, "mart_country_profile", _catalog(spark, folder).country_mart)


def refresh_warehouse(
    spark: SparkSession, folder: str, mode: str = "full", dataset: str = DEFAULT_DATASET
) -> DataFrame:
    """Rebuild every table of a dataset's warehouse from the record table; one row count per table."""
    validate(mode, ["raw"])
    return refresh(_warehouse(spark, dataset), _records_location(folder), mode)


def refresh_from_stage(
    spark: SparkSession, folder: str, stages=("fact", "marts"), mode: str = "full", dataset: str = DEFAULT_DATASET
) -> DataFrame:
    """Resume a stopped refresh: rewrite only the tables of ``stages``, from those that earlier stages left.

    Only the raw stage reads ``folder``.  A missing upstream table fails the job by its name.
    """
    return refresh(_warehouse(spark, dataset), _records_location(folder), mode, stages)


def dump_to_marts(spark: SparkSession, dump_path: str, mode: str = "full", dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Build a dataset's whole warehouse from a downloaded gzip dump; one row per mart and group.

    The mode names the raw folder that the dump is ingested into.  A wrong mode or a dump
    without a needed column fails before anything is written.
    """
    validate(mode, ["raw"])
    wh = _warehouse(spark, dataset)
    dump.ingest_dump(spark, dump_path, wh.root, dataset, mode, overwrite=True, numbered=True)
    refresh(wh, None, mode)
    return marts.side_by_side(*[wh.read(name) for name in MARTS])


def refresh_change_report(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Refresh a stored warehouse from the record table, and report how each group of the marts changed."""
    shared_dir(spark)
    return refresh_with_changes(_warehouse(spark, dataset), _records_location(folder))


def table_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, then read back the 14 published table and column descriptions."""
    refresh_warehouse(spark, folder).collect()
    return _warehouse(spark).descriptions()


#: Example of a parameterized question over a warehouse table.
ADHOC_EXAMPLE_SQL = (
    "SELECT main_category_en, products_cnt, pct_nutriscore_ab FROM IDENTIFIER(:table) "
    "WHERE products_cnt >= :min_n ORDER BY products_cnt DESC, main_category_en"
)


def adhoc_sql(
    spark: SparkSession,
    folder: str,
    text: str = ADHOC_EXAMPLE_SQL,
    args: dict | None = None,
) -> DataFrame:
    """Refresh, then run a user's SQL text with named parameters against the warehouse."""
    wh = _warehouse(spark)
    refresh_warehouse(spark, folder).collect()
    params = args if args is not None else {"table": f"{wh.marts_db}.mart_category_quality", "min_n": 1}
    return wh.sql(text, params)


def _checked_tables(spark: SparkSession, folder: str):
    return quality.ModelTables.from_catalog(_catalog(spark, folder).materialized())


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of raw, staging, fact and marts as named checks."""
    return quality.check_row_counts(_checked_tables(spark, folder))


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-key violation counts."""
    return quality.check_null_keys(_checked_tables(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest modification day of the fact."""
    return quality.check_date_range(_checked_tables(spark, folder))


def check_mart_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows breaking basic invariants."""
    return quality.check_mart_invariants(_checked_tables(spark, folder))


def check_data_contract(spark: SparkSession, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """The data contract as pass/fail rows, checked on the stored tables."""
    return quality.check_data_contract(quality.ModelTables.from_warehouse(_warehouse(spark, dataset)))


def mart_reconciliation(spark: SparkSession, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Mart and dimension totals against the fact and staging counts, all of the stored tables."""
    return quality.mart_reconciliation(quality.ModelTables.from_warehouse(_warehouse(spark, dataset)))


def acceptance_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, then run the 19 acceptance checks over the written tables."""
    wh = _warehouse(spark)
    refresh_warehouse(spark, folder).collect()
    return quality.acceptance_checks(spark, wh.databases, quality.ModelTables.from_warehouse(wh))


def verify_stored_warehouse(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """The 19 acceptance checks on the warehouse as it stands; only the raw table is registered anew.

    Nothing is rebuilt or mended.  A missing namespace fails the job after all checks are reported.
    """
    wh = _warehouse(spark, dataset)
    if wh.has_layer(wh.raw_db):
        wh.register_records(_records_location(folder))
    return quality.acceptance_checks(spark, wh.databases, quality.ModelTables.as_stored(wh))


def answer_stored_questions(spark: SparkSession, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """The eight standard questions, answered from the stored marts and fact without a refresh."""
    wh = _warehouse(spark, dataset)
    names = ["mart_category_quality", "mart_brand_quality", "mart_country_profile", "fact_products_current"]
    return questions.standard_answers(*[wh.read(name) for name in names])


# Inventory of landed files, manifests and the object store.


def _inventory_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def sync_plan(spark: SparkSession, folder: str, mode: str = "full", prune: bool = False) -> DataFrame:
    """Upload plan of landed files against the object store listing."""
    landed, store = _inventory_tables(spark, folder, "landed_files", "store_objects")
    return inventory.sync_plan(landed.select("path", "length"), store, mode, prune)


def stale_remote_objects(spark: SparkSession, folder: str, mode: str = "full") -> DataFrame:
    """Objects under the mode prefix without a landed source file."""
    landed, store = _inventory_tables(spark, folder, "landed_files", "store_objects")
    return inventory.stale_remote_objects(landed.select("path", "length"), store, mode)


def storage_summary(spark: SparkSession, folder: str, mode: str = "full", prune: bool = False) -> DataFrame:
    """Objects and bytes per action of the upload plan, and in total."""
    return inventory.storage_summary(sync_plan(spark, folder, mode, prune))


def prefix_storage_summary(spark: SparkSession, folder: str, prefix: str = "raw/food_catalog/") -> DataFrame:
    """Objects and bytes under a key prefix of the object store."""
    return inventory.prefix_storage_summary(read_table(spark, folder, "store_objects"), prefix)


def manifest_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries that are missing or have a stale size."""
    manifest, landed = _inventory_tables(spark, folder, "dump_manifest", "landed_files")
    return inventory.manifest_file_check(manifest, landed.select("path", "length"))


def duplicate_file_content(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with byte-identical content."""
    return inventory.duplicate_file_content(read_table(spark, folder, "landed_files"))


def manifest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Entries by status and recorded bytes per manifest run."""
    return inventory.manifest_run_summary(read_table(spark, folder, "dump_manifest"))


# Retrieval over embedded catalog descriptions.


def _vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "user_questions"), read_table(spark, folder, "catalog_vectors")


def retrieve_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most similar table descriptions per question."""
    return retrieval.retrieve(*_vectors(spark, folder), "tables")


def retrieve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Hundred most similar column descriptions per question."""
    return retrieval.retrieve(*_vectors(spark, folder), "columns")


def retrieve_past_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Past questions with cosine similarity of at least 0.9."""
    return retrieval.retrieve(*_vectors(spark, folder), "past_questions")


def retrieve_sql_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten question-and-query examples with similarity of at least 0.7."""
    return retrieval.retrieve(*_vectors(spark, folder), "sql_pairs")


def retrieve_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten instructions with similarity of at least 0.7."""
    return retrieval.retrieve(*_vectors(spark, folder), "instructions")


def assistant_context(spark: SparkSession, folder: str) -> DataFrame:
    """All context of every question in one run: tables, columns, past questions, examples, instructions."""
    return retrieval.assistant_context(*_vectors(spark, folder))


def similarity_top_k(
    spark: SparkSession, folder: str, kinds=None, k: int | None = 10, threshold: float | None = None
) -> DataFrame:
    """The k most similar items of chosen kinds per question."""
    return retrieval.similarity_top_k(*_vectors(spark, folder), kinds, k, threshold)


def approx_similarity_top_k(
    spark: SparkSession, folder: str, kinds=None, k: int = 10, threshold: float | None = None
) -> DataFrame:
    """Near-best k items of chosen kinds per question, from a cluster index."""
    return retrieval.approx_similarity_top_k(*_vectors(spark, folder), kinds, k, threshold)


def embedding_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null, wrong-length and all-zero vectors per table and kind."""
    questions, items = _vectors(spark, folder)
    return retrieval.embedding_quality_report(items, questions)


def sample_dump_head(spark: SparkSession, folder: str, mode: str = "sample", n: int | None = None) -> DataFrame:
    """The first N records in file order: 250,000 for 'sample', 1,500,000 for 'full', or ``n``."""
    cap = n if n is not None else dump.MODE_ROWS[mode]
    return dump.head_in_file_order(_records(spark, folder), cap)


def upsert_current_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every chunk file of the record table as a batch, then return the fact.

    Batches are applied one at a time, each merged into the existing tables;
    the result equals the fact built from all rows at once.
    """
    from larder.plans import incremental

    tag = _run_tag()
    wh = Warehouse(spark, f"{warehouse_root(spark)}-incremental-{tag}", dataset=f"food_catalog_upsert_{tag}")
    raw = staging.records_as_raw(_records(spark, folder))
    files = [r.source_path for r in raw.select("source_path").distinct().orderBy("source_path").collect()]
    # One folder per chunk file, so that a batch reads its own records only.
    path = scratch_path(spark, "record-batches")
    folder_name = lambda source_path: F.concat(F.lit("file-"), F.md5(source_path))
    raw.withColumn("batch", folder_name(F.col("source_path"))).hint("rebalance", "batch").write.partitionBy("batch").parquet(path)
    batches = spark.read.parquet(path)
    for source_path in files:
        batch = batches.where(F.col("batch") == folder_name(F.lit(source_path))).drop("batch")
        incremental.apply_batch(wh, batch, source_path, refresh_marts=(source_path == files[-1]))
    return fact_view(wh)


def _run_tag() -> str:
    import uuid

    return uuid.uuid4().hex[:8]


def late_version_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file, versions older than one an earlier file already delivered."""
    return profiles.late_version_profile(_catalog(spark, folder).staged_with_lineage)


def zero_padded_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes that collide with another product's code once zero-padded."""
    return profiles.zero_padded_code_collisions(_catalog(spark, folder).staged)


def nutrient_plausibility_report(spark: SparkSession, folder: str) -> DataFrame:
    """Negative, above-100 g and NaN values of the unchecked nutrients of current products."""
    return profiles.nutrient_plausibility_report(_catalog(spark, folder).fact_rows)


def brand_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Brands whose names differ only by case, spacing or list order."""
    return profiles.brand_name_variants(_catalog(spark, folder).fact_rows)


def category_version_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose newest version moved to another main category, per (first, newest) pair."""
    return profiles.category_version_moves(_catalog(spark, folder).staged_with_lineage)


def country_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current products per country over the whole comma list of countries."""
    return profiles.country_list_profile(_catalog(spark, folder).current_with_countries)


def ingredient_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How widely each ingredient is used, with grades and processing level of its products."""
    return profiles.ingredient_profile(_catalog(spark, folder).fact_rows)


def additive_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current products and their A/B share per additive band and processing level."""
    return profiles.additive_profile(_catalog(spark, folder).fact_rows)


def brand_variant_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The brand mart keyed by the folded brand name, spellings merged."""
    return profiles.brand_variant_merge(_catalog(spark, folder).fact_rows)
