"""Profiles of the raw records, staging and the current fact.

Per-product figures are built from aggregations only (never a window over
one product's rows), so the reused in-store code that holds a large share of
all rows is combined map-side like any other key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import blank_to_null, is_blank, parse_timestamp
from larder.functions.text import WHITESPACE_CHARS
from larder.operators import mean, share, top_k
from larder.operators.skew import split_hot_join
from larder.plans.marts import brand_quality, grade_ab
from larder.plans import _sql
from larder.plans.model import (
    CURRENT_VERSIONS_WITH_LINEAGE_SQL,
    DIM_MAIN_CATEGORY_SQL,
    FACT_PRODUCTS_CURRENT_SQL,
    within_ranges,
)
from larder.plans.staging import STAGE_PRODUCTS_SQL, STAGED_WITH_LINEAGE_SQL, typed_expressions
from larder.schema import DOUBLE_COLUMNS, INTEGER_COLUMNS

#: Typed source columns, in profile order: integers, doubles, the flag, the time.
PROFILED_COLUMNS = [name for name, _ in INTEGER_COLUMNS] + DOUBLE_COLUMNS + ["no_nutrition_data"]

#: Nutrients whose values must all be present for a full nutrition panel.
FULL_PANEL = [
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
    "fiber_100g", "proteins_100g", "salt_100g", "sodium_100g",
]
#: Nutrients not covered by the marts.
REMAINING_NUTRIENTS = ["fat_100g", "saturated_fat_100g", "carbohydrates_100g", "fiber_100g", "proteins_100g", "sodium_100g"]


def parse_failure_profile(records: DataFrame) -> DataFrame:
    """Blank, parsed and failed value counts per typed column, in one pass.

    A single global aggregation (partial per task, one final row) followed by
    an unpivot of that one row.
    """
    typed = typed_expressions()
    pairs = [(name, F.col(name), typed[name]) for name in PROFILED_COLUMNS]
    pairs.append(("last_modified_ts", F.col("last_modified_datetime"), parse_timestamp("last_modified_datetime")))
    aggs, entries = [], []
    for i, (name, text, parsed) in enumerate(pairs):
        blank = is_blank(text)
        aggs += [
            F.count_if(blank).alias(f"b{i}"),
            F.count_if(~blank & parsed.isNotNull()).alias(f"p{i}"),
            F.count_if(~blank & parsed.isNull()).alias(f"f{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"b{i}").alias("blank"),
                F.col(f"p{i}").alias("parsed"),
                F.col(f"f{i}").alias("failed"),
            )
        )
    return records.agg(*aggs).select(F.inline(F.array(*entries)))


def category_nutrient_profile(fact: DataFrame) -> DataFrame:
    """Means of the remaining nutrients and full-panel coverage per category."""
    full = F.lit(True)
    for name in FULL_PANEL:
        full = full & F.col(name).isNotNull()
    return fact.groupBy("main_category_en").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        *[mean(n).alias(f"avg_{n}") for n in REMAINING_NUTRIENTS],
        F.count_if(full).alias("full_panel_cnt"),
    )


def brand_freshness(fact: DataFrame, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Newest modification day and share of products not updated since ``cutoff`` per brand."""
    cutoff_ts = F.lit(cutoff.isoformat() + " 00:00:00").cast("timestamp_ntz")
    ts = F.col("last_modified_ts")
    return fact.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        F.max(F.when(ts.isNotNull(), F.col("last_modified_date"))).alias("latest_modified_date"),
        share(ts.isNull() | (ts < cutoff_ts)).alias("stale_share"),
    )


def busiest_product_codes(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes with the most staged versions, with distinct names and share of rows."""
    per_code = staged.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("product_name").alias("distinct_names")
    )
    total = staged.agg(F.count(F.lit(1))).scalar()
    ranked = top_k(per_code, [F.col("versions").desc(), F.col("product_code").asc()], k)
    return ranked.select(
        "product_code", "versions", "distinct_names", (F.col("versions") / total.cast("double")).alias("share")
    )


def version_history_profile(staged: DataFrame) -> DataFrame:
    """Versions, dated versions, files, time span and ties at the newest time per product.

    Two aggregations joined one-to-one: per product, and per (product, time)
    for the number of rows sharing the newest time.
    """
    ts = F.col("last_modified_ts")
    per_code = staged.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(ts).alias("dated_versions"),
        F.count_distinct("source_path").alias("files"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    per_time = (
        staged.where(ts.isNotNull())
        .groupBy("product_code", ts.alias("last_ts"))
        .agg(F.count(F.lit(1)).alias("tied_latest"))
    )
    return per_code.join(per_time, ["product_code", "last_ts"], "left").select(
        "product_code", "versions", "dated_versions", "files", "first_ts", "last_ts",
        F.coalesce("tied_latest", F.lit(0)).cast("bigint").alias("tied_latest"),
    )


def monthly_partition_profile(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows, undated rows and current products per modification month."""
    month = "last_modified_month"
    stg = staged.groupBy(month).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if(F.col("last_modified_ts").isNull()).alias("undated_rows")
    )
    cur = fact.groupBy(month).agg(F.count(F.lit(1)).alias("current_products"))
    return stg.join(cur, month, "full_outer").select(
        month,
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce("current_products", F.lit(0)).cast("bigint").alias("current_products"),
        F.coalesce("undated_rows", F.lit(0)).cast("bigint").alias("undated_rows"),
    )


def category_dimension_drift(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension rows whose category no current product uses."""
    used = fact.select("main_category_en").distinct()
    return dim.join(used, "main_category_en", "left_anti").select("category_id", "main_category_en", "source_rows")


def row_fingerprint(df: DataFrame) -> list:
    """Two independent hashes of every column plus a NULL mask (96 bits in all).

    Spark's hashes skip NULL inputs, so the mask keeps ("x", NULL) and
    (NULL, "x") apart.
    """
    cols = [F.col(c) for c in df.columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return [F.xxhash64(mask, *cols).alias("_h64"), F.hash(mask, *cols).alias("_h32")]


def duplicate_raw_records(records: DataFrame) -> DataFrame:
    """Records that occur two or more times, equal in every column (NULLs equal).

    Rows are grouped by file, line, code and a 96-bit fingerprint of the whole
    row, so only those keys and partial counts cross the shuffle instead of
    entire rows.
    """
    return (
        records.select("source_file", "line_no", "code", *row_fingerprint(records))
        .groupBy("source_file", "line_no", "code", "_h64", "_h32")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("source_file", "line_no", "code", "copies")
    )


# Reference SQL (DuckDB) over ``food_records``.

_PROFILE_PARTS = [
    (name, name, _sql.parse_int(name, "BIGINT" if dtype == "bigint" else "INTEGER")) for name, dtype in INTEGER_COLUMNS
] + [(name, name, _sql.parse_double(name)) for name in DOUBLE_COLUMNS] + [
    ("no_nutrition_data", "no_nutrition_data", _sql.parse_flag("no_nutrition_data")),
    ("last_modified_ts", "last_modified_datetime", _sql.parse_timestamp("last_modified_datetime")),
]

#: parse_failure_profile.
PARSE_FAILURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, "
    f"count(*) FILTER (WHERE {_sql.blank_to_null(src)} IS NULL) AS blank, "
    f"count(*) FILTER (WHERE {_sql.blank_to_null(src)} IS NOT NULL AND {parsed} IS NOT NULL) AS parsed, "
    f"count(*) FILTER (WHERE {_sql.blank_to_null(src)} IS NOT NULL AND {parsed} IS NULL) AS failed "
    f"FROM food_records"
    for name, src, parsed in _PROFILE_PARTS
)

#: category_nutrient_profile.
CATEGORY_NUTRIENT_PROFILE_SQL = f"""
SELECT main_category_en, count(*) AS products_cnt,
       {', '.join(f'avg({n}) AS avg_{n}' for n in REMAINING_NUTRIENTS)},
       count(*) FILTER (WHERE {' AND '.join(f'{n} IS NOT NULL' for n in FULL_PANEL)}) AS full_panel_cnt
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY main_category_en"""

#: brand_freshness (cutoff 2024-01-01).
BRAND_FRESHNESS_SQL = f"""
SELECT brand_name, count(*) AS products_cnt,
       max(last_modified_date) FILTER (WHERE last_modified_ts IS NOT NULL) AS latest_modified_date,
       avg(CASE WHEN last_modified_ts IS NULL OR last_modified_ts < TIMESTAMP '2024-01-01 00:00:00'
           THEN 1.0 ELSE 0.0 END)::DOUBLE AS stale_share
FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY brand_name"""

#: busiest_product_codes (k=20).
BUSIEST_PRODUCT_CODES_SQL = f"""
SELECT product_code, count(*) AS versions, count(DISTINCT product_name) AS distinct_names,
       count(*) / (SELECT count(*) FROM ({STAGE_PRODUCTS_SQL}) t)::DOUBLE AS share
FROM ({STAGE_PRODUCTS_SQL}) s GROUP BY product_code
ORDER BY versions DESC, product_code LIMIT 20"""

#: version_history_profile.
VERSION_HISTORY_PROFILE_SQL = f"""
SELECT product_code, count(*) AS versions, count(last_modified_ts) AS dated_versions,
       count(DISTINCT source_path) AS files, min(last_modified_ts) AS first_ts, max(last_modified_ts) AS last_ts,
       count(*) FILTER (WHERE last_modified_ts = mx) AS tied_latest
FROM (SELECT *, max(last_modified_ts) OVER (PARTITION BY product_code) AS mx FROM ({STAGE_PRODUCTS_SQL}) s)
GROUP BY product_code"""

#: monthly_partition_profile.
MONTHLY_PARTITION_PROFILE_SQL = f"""
SELECT coalesce(s.m, f.m) AS last_modified_month, coalesce(s.n, 0) AS staged_rows,
       coalesce(f.n, 0) AS current_products, coalesce(s.u, 0) AS undated_rows
FROM (SELECT last_modified_month AS m, count(*) AS n, count(*) FILTER (WHERE last_modified_ts IS NULL) AS u
      FROM ({STAGE_PRODUCTS_SQL}) x GROUP BY 1) s
FULL OUTER JOIN (SELECT last_modified_month AS m, count(*) AS n FROM ({FACT_PRODUCTS_CURRENT_SQL}) y GROUP BY 1) f
  ON s.m = f.m"""

#: category_dimension_drift.
CATEGORY_DIMENSION_DRIFT_SQL = f"""
SELECT category_id, main_category_en, source_rows FROM ({DIM_MAIN_CATEGORY_SQL}) d
WHERE main_category_en NOT IN (SELECT main_category_en FROM ({FACT_PRODUCTS_CURRENT_SQL}) f)"""

#: duplicate_raw_records.
DUPLICATE_RAW_RECORDS_SQL = """
SELECT source_file, line_no, code, copies FROM (
  SELECT *, count(*) AS copies FROM food_records GROUP BY ALL) WHERE copies >= 2"""


def late_version_profile(staged: DataFrame) -> DataFrame:
    """Per source file: staged versions, dated ones, and late ones.

    A dated version is late when an earlier file (in binary path order)
    already delivered a newer version of the same product.  Built from a
    per-(product, file) aggregate, a running maximum over each product's
    files (one row per file it appears in), and a many-to-one join back that
    splits the hot (product, file) keys of a reused code over several tasks.
    """
    ts = F.col("last_modified_ts")
    per_file = staged.groupBy("product_code", "source_path").agg(F.max(ts).alias("_file_max"))
    earlier = Window.partitionBy("product_code").orderBy("source_path").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_file.select("product_code", "source_path", F.max("_file_max").over(earlier).alias("_prior_max"))
    rows = staged.select("product_code", "source_path", "source_line", ts)
    joined = split_hot_join(rows, prior, ["product_code", "source_path"], spread="source_line")
    late = ts.isNotNull() & (ts < F.col("_prior_max"))
    return joined.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("staged_versions"),
        F.count(ts).alias("dated_versions"),
        F.count_if(late).alias("late_versions"),
        share(late).alias("late_share"),
    )


#: Length of a full barcode; shorter all-digit codes may have lost leading zeros.
FULL_CODE_LENGTH = 13


def zero_padded_code_collisions(staged: DataFrame) -> DataFrame:
    """Short all-digit codes whose zero-padded form is another staged code."""
    codes = staged.groupBy("product_code").agg(F.count(F.lit(1)).alias("versions"))
    short = codes.where(F.col("product_code").rlike(f"^[0-9]{{1,{FULL_CODE_LENGTH - 1}}}$")).select(
        F.col("product_code").alias("short_code"),
        F.lpad("product_code", FULL_CODE_LENGTH, "0").alias("padded_code"),
        F.col("versions").alias("short_versions"),
    )
    padded = codes.select(F.col("product_code").alias("padded_code"), F.col("versions").alias("padded_versions"))
    return short.join(padded, "padded_code").select("short_code", "padded_code", "short_versions", "padded_versions")


def nutrient_plausibility_report(fact: DataFrame) -> DataFrame:
    """Per nutrient the range rules leave unchecked: values, negative, above 100 g and NaN counts."""
    aggs, entries = [], []
    for i, name in enumerate(REMAINING_NUTRIENTS):
        v = F.col(name)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v < 0).alias(f"neg{i}"),
            F.count_if(~F.isnan(v) & (v > 100)).alias(f"hi{i}"),
            F.count_if(F.isnan(v)).alias(f"nan{i}"),
        ]
        entries.append(F.struct(
            F.lit(name).alias("nutrient"), F.col(f"n{i}").alias("values"), F.col(f"neg{i}").alias("negative"),
            F.col(f"hi{i}").alias("above_100"), F.col(f"nan{i}").alias("nan_values"),
        ))
    return fact.agg(*aggs).select(F.inline(F.array(*entries)))


#: late_version_profile.
LATE_VERSION_PROFILE_SQL = f"""
SELECT s.source_path, count(*) AS staged_versions, count(s.last_modified_ts) AS dated_versions,
       count(*) FILTER (WHERE s.last_modified_ts < p.prior_max) AS late_versions,
       avg(CASE WHEN s.last_modified_ts < p.prior_max THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM ({STAGE_PRODUCTS_SQL}) s
LEFT JOIN (SELECT product_code, source_path,
                  max(file_max) OVER (PARTITION BY product_code ORDER BY source_path
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM (SELECT product_code, source_path, max(last_modified_ts) AS file_max
                 FROM ({STAGE_PRODUCTS_SQL}) x GROUP BY 1, 2)) p
  ON s.product_code = p.product_code AND s.source_path = p.source_path
GROUP BY s.source_path"""

#: zero_padded_code_collisions.
ZERO_PADDED_CODE_COLLISIONS_SQL = f"""
WITH codes AS (SELECT product_code, count(*) AS versions FROM ({STAGE_PRODUCTS_SQL}) s GROUP BY 1)
SELECT a.product_code AS short_code, b.product_code AS padded_code, a.versions AS short_versions,
       b.versions AS padded_versions
FROM codes a JOIN codes b ON lpad(a.product_code, 13, '0') = b.product_code
WHERE regexp_full_match(a.product_code, '[0-9]{{1,12}}')"""

#: nutrient_plausibility_report.
NUTRIENT_PLAUSIBILITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS nutrient, count({n}) AS values, count(*) FILTER (WHERE {n} < 0) AS negative, "
    f"count(*) FILTER (WHERE NOT isnan({n}) AND {n} > 100) AS above_100, "
    f"count(*) FILTER (WHERE isnan({n})) AS nan_values FROM ({FACT_PRODUCTS_CURRENT_SQL}) f"
    for n in REMAINING_NUTRIENTS
)


def brand_key() -> Column:
    """Brand text folded for comparison: items of a comma list trimmed, lower-cased,
    inner white space collapsed, sorted and re-joined."""
    items = F.transform(
        F.split(F.col("brand_name"), ","),
        lambda x: F.lower(F.regexp_replace(F.trim(x), r"\s+", " ")),
    )
    return F.array_join(F.array_sort(F.filter(items, lambda x: x != "")), ",")


def brand_name_variants(fact: DataFrame) -> DataFrame:
    """Brands of current products whose names differ only by case, spacing or list order."""
    return (
        fact.groupBy(brand_key().alias("brand_key"), "brand_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("brand_key")
        .agg(
            F.array_sort(F.collect_list("brand_name")).alias("variants"),
            F.count(F.lit(1)).alias("variants_cnt"),
            F.sum("_n").cast("bigint").alias("products_cnt"),
        )
        .where(F.col("variants_cnt") >= 2)
    )


def _version_order() -> Column:
    ts = F.col("last_modified_ts")
    return F.struct(
        ts.isNotNull().alias("dated"),
        F.coalesce(ts, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        F.col("source_path"),
        F.col("source_line"),
    )


def category_version_moves(staged_with_lineage: DataFrame) -> DataFrame:
    """Products whose newest version's main category differs from their first version's.

    Counted per (first, newest) category pair.  First and newest come from
    ``min_by``/``max_by`` aggregations (partially aggregated per task), in
    the order that picks current versions: time (undated lowest), file, line.
    """
    per_product = staged_with_lineage.groupBy("product_code").agg(
        F.min_by("main_category_en", _version_order()).alias("first_category"),
        F.max_by("main_category_en", _version_order()).alias("newest_category"),
    )
    return (
        per_product.where(F.col("first_category") != F.col("newest_category"))
        .groupBy("first_category", "newest_category")
        .agg(F.count(F.lit(1)).alias("products_cnt"))
    )


#: brand_name_variants.
BRAND_NAME_VARIANTS_SQL = f"""
SELECT brand_key, list_sort(list(brand_name)) AS variants, count(*) AS variants_cnt,
       CAST(sum(n) AS BIGINT) AS products_cnt
FROM (SELECT array_to_string(list_sort(list_filter(
             list_transform(string_split(brand_name, ','), lambda x: lower(regexp_replace(trim(x), '\\s+', ' ', 'g'))),
             lambda x: x <> '')), ',') AS brand_key, brand_name, count(*) AS n
      FROM ({FACT_PRODUCTS_CURRENT_SQL}) f GROUP BY 1, 2)
GROUP BY brand_key HAVING count(*) >= 2"""

#: category_version_moves.
CATEGORY_VERSION_MOVES_SQL = f"""
SELECT first_category, newest_category, count(*) AS products_cnt FROM (
  SELECT product_code,
         arg_min(main_category_en, (last_modified_ts IS NOT NULL,
                 coalesce(last_modified_ts, TIMESTAMP '0001-01-01 00:00:00'), source_path, source_line)) AS first_category,
         arg_max(main_category_en, (last_modified_ts IS NOT NULL,
                 coalesce(last_modified_ts, TIMESTAMP '0001-01-01 00:00:00'), source_path, source_line)) AS newest_category
  FROM ({STAGED_WITH_LINEAGE_SQL}) s GROUP BY product_code)
WHERE first_category <> newest_category
GROUP BY first_category, newest_category"""


def country_list_profile(current_with_countries: DataFrame) -> DataFrame:
    """Current products per country over the whole comma list of ``countries_en``.

    Input: current versions that carry their raw ``countries_en`` text.  Each
    list item is trimmed; blank items are dropped and a product naming a
    country twice counts once.  ``primary_cnt`` counts the products whose
    primary country it is.
    """
    items = F.array_distinct(
        F.filter(F.transform(F.split(F.col("countries_en"), ","), lambda x: blank_to_null(x)), lambda x: x.isNotNull())
    )
    listed = current_with_countries.where(within_ranges()).select(
        "primary_country_en", F.explode(items).alias("country")
    )
    return listed.groupBy("country").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        F.count_if(F.col("country") == F.col("primary_country_en")).alias("primary_cnt"),
    )

#: country_list_profile.
COUNTRY_LIST_PROFILE_SQL = f"""
WITH cur AS (
  SELECT f.primary_country_en, r.countries_en
  FROM ({FACT_PRODUCTS_CURRENT_SQL}) f
  JOIN (SELECT DISTINCT product_code, source_path, source_line FROM ({CURRENT_VERSIONS_WITH_LINEAGE_SQL}) c) k
    ON f.product_code = k.product_code
  JOIN (SELECT DISTINCT source_file, line_no, countries_en FROM food_records) r
    ON r.source_file = k.source_path AND r.line_no = k.source_line)
SELECT country, count(*) AS products_cnt, count(*) FILTER (WHERE country = primary_country_en) AS primary_cnt
FROM (SELECT primary_country_en,
             unnest(list_distinct(list_filter(list_transform(string_split(countries_en, ','),
                    lambda x: {_sql.blank_to_null('x')}), lambda x: x IS NOT NULL))) AS country
      FROM cur)
GROUP BY country"""


def ingredient_names(text: Column | str) -> Column:
    """Distinct lower-case names in a comma list of ingredients, without a closing percentage.

    ``"Hazelnuts 33.7%, Milk"`` gives ``hazelnuts`` and ``milk``.
    """
    percentage = rf"(^|[{WHITESPACE_CHARS}])[0-9]+([.][0-9]+)?%\z"
    names = F.transform(
        F.split(text, ","), lambda x: blank_to_null(F.regexp_replace(F.lower(F.coalesce(blank_to_null(x), F.lit(""))), percentage, ""))
    )
    return F.array_distinct(F.filter(names, lambda x: x.isNotNull()))


def ingredient_profile(fact: DataFrame) -> DataFrame:
    """Products, categories, A/B share and mean processing level per ingredient.

    A product counts once per ingredient, however often its list repeats it.
    """
    listed = fact.select(
        "main_category_en", "nutriscore_grade", "nova_group", F.explode(ingredient_names("ingredients_text")).alias("ingredient")
    )
    return listed.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("products_cnt"),
        F.count_distinct("main_category_en").alias("categories_cnt"),
        share(grade_ab()).alias("pct_nutriscore_ab"),
        mean("nova_group").alias("avg_nova_group"),
    )


def additive_profile(fact: DataFrame) -> DataFrame:
    """Products and their A/B share per band of additive counts and processing level."""
    n = F.col("additives_n")
    band = (
        F.when(n.isNull() | (n < 0), "unknown").when(n == 0, "none").when(n <= 2, "1-2").when(n <= 5, "3-5").otherwise("6+")
    )
    return fact.groupBy(band.alias("additive_band"), "nova_group").agg(
        F.count(F.lit(1)).alias("products_cnt"), share(grade_ab()).alias("pct_nutriscore_ab")
    )


def brand_variant_merge(fact: DataFrame) -> DataFrame:
    """The brand mart keyed by the folded brand name, with the spellings merged into it.

    Same measures as ``mart_brand_quality``; ``brand_names`` lists the exact
    spellings that fold to the key.
    """
    keyed = fact.withColumn("_spelling", F.col("brand_name")).withColumn("brand_name", brand_key())
    spellings = F.array_sort(F.collect_set("_spelling")).alias("brand_names")
    mart = brand_quality(keyed, spellings).withColumnRenamed("brand_name", "brand_key")
    measures = [c for c in mart.columns if c not in ("brand_key", "brand_names")]
    return mart.select("brand_key", "brand_names", *measures)

_BRAND_KEY_SQL = (
    "array_to_string(list_sort(list_filter(list_transform(string_split(brand_name, ','), "
    "lambda x: lower(regexp_replace(trim(x), '\\s+', ' ', 'g'))), lambda x: x <> '')), ',')"
)

#: brand_variant_merge.
BRAND_VARIANT_MERGE_SQL = f"""
WITH keyed AS (SELECT *, {_BRAND_KEY_SQL} AS brand_key FROM ({FACT_PRODUCTS_CURRENT_SQL}) f)
SELECT brand_key, (SELECT list_sort(list(DISTINCT k2.brand_name)) FROM keyed k2 WHERE k2.brand_key = k.brand_key)
         AS brand_names,
       count(*) AS products_cnt, count(DISTINCT main_category_en) AS categories_cnt,
       avg(CASE WHEN nutriscore_grade IN ('A','B') THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_nutriscore_ab,
       avg(nutriscore_score::DOUBLE) AS avg_nutriscore_score, avg(energy_kcal_100g) AS avg_energy_kcal_100g,
       avg(sugars_100g) AS avg_sugars_100g, avg(additives_n::DOUBLE) AS avg_additives_n,
       avg(CASE WHEN additives_n > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_with_additives
FROM keyed k GROUP BY brand_key"""
