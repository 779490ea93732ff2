"""Edge cases of the cleaning, typing, versioning, aggregation and ranking rules, on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions import (
    blank_to_null,
    first_list_item,
    first_non_blank,
    normalize_grade,
    parse_double,
    parse_flag,
    parse_integer,
    parse_timestamp,
)
from larder.operators import violation_count
from larder.plans import inventory, marts, model, questions, staging
from larder.plans.catalog import ProductCatalog
from larder.schema import DUMP_COLUMNS


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_keeps_no_break_spaces_and_blanks_become_null(spark):
    values = [" 00123 ", "  ", "\t0042\n", " x ", " y　", None, ""]
    assert _one_col(spark, values, blank_to_null) == ["00123", None, "0042", " x ", "y", None, None]


def test_name_falls_back_and_brand_defaults(spark):
    df = spark.createDataFrame(
        [(" ", "", " Generic "), (None, "Abbr", "Gen")], "a string, b string, c string"
    )
    assert [r[0] for r in df.select(first_non_blank("a", "b", "c")).collect()] == ["Generic", "Abbr"]
    brands = spark.createDataFrame([("", "A,B"), (" ", None)], "en string, raw string")
    got = [r[0] for r in brands.select(first_non_blank("en", "raw", default="Unknown")).collect()]
    assert got == ["A,B", "Unknown"]


def test_grades_are_upper_cased_without_domain_check(spark):
    assert _one_col(spark, [" a ", "", "not-applicable", None], normalize_grade) == ["A", "UNKNOWN", "NOT-APPLICABLE", "UNKNOWN"]


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), (" +7 ", 7), ("-3", -3), ("12.7", None), ("12.0", None), ("1e2", None),
     ("3000000000", None), ("two", None), ("", None), (None, None)],
)
def test_integers_need_sign_and_digits_only(spark, text, expected):
    assert _one_col(spark, [text], lambda c: parse_integer(c, "int")) == [expected]


def test_bigint_range(spark):
    assert _one_col(spark, ["3000000000"], lambda c: parse_integer(c, "bigint")) == [3000000000]


@pytest.mark.parametrize(
    "text,expected",
    [("1.5", 1.5), (" 1e3 ", 1000.0), (".5", 0.5), ("-1", -1.0), ("1,5", None), ("<0.1", None),
     ("traces", None), ("1.5d", None), ("inf", None), ("Infinity", float("inf")), ("-INFINITY", float("-inf"))],
)
def test_doubles_accept_decimal_text_only(spark, text, expected):
    assert _one_col(spark, [text], parse_double) == [expected]


def test_nan_in_any_case(spark):
    got = _one_col(spark, ["NaN", "nan", "-NAN"], parse_double)
    assert all(v != v for v in got)


@pytest.mark.parametrize(
    "text,expected",
    [(" Yes", True), ("1", True), ("TRUE", True), ("0", False), ("no", False), ("on", None), ("t", None), ("", None)],
)
def test_flags(spark, text, expected):
    assert _one_col(spark, [text], parse_flag) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-01T00:30:00Z", dt.datetime(2024, 3, 1, 0, 30)),
        ("1709253000", dt.datetime(2024, 3, 1, 0, 30)),
        ("2024-03-01 00:30:00", dt.datetime(2024, 3, 1, 0, 30)),
        ("2024-03-01T00:30:00+02:00", dt.datetime(2024, 3, 1, 0, 30)),
        ("2024-02-29T23:30:00-05:00", dt.datetime(2024, 2, 29, 23, 30)),
        ("2024-03-01T00:30:00.123456Z", dt.datetime(2024, 3, 1, 0, 30, 0, 123000)),
        ("1709253000.4567", dt.datetime(2024, 3, 1, 0, 30, 0, 457000)),
        ("2024-03-01 00:30:00.9999", dt.datetime(2024, 3, 1, 0, 30, 0, 999000)),
        ("n/a", None),
        ("2024-02-30T00:00:00Z", None),
        ("", None),
        ("2024-03-01", None),
        ("1e30", None),
        ("99999999999999999", None),
    ],
)
def test_timestamps_are_zone_free(spark, text, expected):
    assert _one_col(spark, [text], parse_timestamp) == [expected]


def test_timestamps_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one_col(spark, ["1709253000", "2024-03-01T00:30:00+02:00"], parse_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2024, 3, 1, 0, 30)] * 2


def test_first_country(spark):
    values = ["France , Spain", ",Spain", "", "A , World", "lower"]
    assert _one_col(spark, values, first_list_item) == ["France", "Unknown", "Unknown", "A", "lower"]


def _records(spark, rows):
    """Build a record table from dicts; unspecified dump fields are blank."""
    full = []
    for i, r in enumerate(rows):
        base = {c: "" for c in DUMP_COLUMNS}
        base.update(r)
        full.append(tuple(base[c] for c in DUMP_COLUMNS) + (r.get("source_file", "a.csv"), r.get("line_no", i + 2)))
    schema = ", ".join(f"{c} string" for c in DUMP_COLUMNS) + ", source_file string, line_no bigint"
    return spark.createDataFrame(full, schema)


def test_staging_drops_missing_keys_and_rejects_explain_why(spark):
    records = _records(spark, [
        {"code": " 001 ", "product_name": "Tea"},
        {"code": "  ", "product_name": "Tea"},
        {"code": "002", "generic_name": "Only generic"},
        {"code": "003"},
        {"code": ""},
    ])
    staged = ProductCatalog.from_records(records).staged.collect()
    assert sorted((r.product_code, r.product_name) for r in staged) == [("001", "Tea"), ("002", "Only generic")]
    reasons = sorted(r.reason for r in staging.staging_rejects(records).collect())
    assert reasons == ["missing_code", "missing_code_and_name", "missing_name"]


def test_dated_version_beats_undated_and_later_file_breaks_ties(spark):
    records = _records(spark, [
        {"code": "1", "product_name": "undated", "last_modified_datetime": "n/a", "source_file": "z.csv"},
        {"code": "1", "product_name": "dated", "last_modified_datetime": "2020-01-01T00:00:00Z", "source_file": "a.csv"},
        {"code": "2", "product_name": "in a", "last_modified_datetime": "2021-01-01 00:00:00", "source_file": "a.csv"},
        {"code": "2", "product_name": "in b", "last_modified_datetime": "2021-01-01 00:00:00", "source_file": "b.csv"},
        {"code": "3", "product_name": "line 5", "last_modified_datetime": "1600000000", "line_no": 5},
        {"code": "3", "product_name": "line 9", "last_modified_datetime": "1600000000", "line_no": 9},
    ])
    current = {r.product_code: r.product_name for r in ProductCatalog.from_records(records).current.collect()}
    assert current == {"1": "dated", "2": "in b", "3": "line 9"}


def test_newest_version_out_of_range_removes_the_product(spark):
    records = _records(spark, [
        {"code": "9", "product_name": "old ok", "sugars_100g": "10", "last_modified_datetime": "2020-01-01T00:00:00Z"},
        {"code": "9", "product_name": "new bad", "sugars_100g": "150", "last_modified_datetime": "2021-01-01T00:00:00Z"},
        {"code": "8", "product_name": "nan energy", "energy_kcal_100g": "NaN"},
        {"code": "7", "product_name": "edges", "sugars_100g": "100", "salt_100g": "0", "nova_group": "4"},
    ])
    cat = ProductCatalog.from_records(records)
    assert sorted(r.product_code for r in cat.fact.collect()) == ["7"]
    rejects = {r.product_code: r.failed_rules for r in model.range_rule_rejects(cat.current).collect()}
    assert rejects == {"9": ["sugars_100g"], "8": ["energy_kcal_100g"]}


def test_category_of_a_superseded_version_is_in_the_dimension_only(spark):
    records = _records(spark, [
        {"code": "1", "product_name": "x", "main_category_en": "Old", "last_modified_datetime": "2020-01-01T00:00:00Z"},
        {"code": "1", "product_name": "x", "main_category_en": "New", "last_modified_datetime": "2021-01-01T00:00:00Z"},
        {"code": "2", "product_name": "y", "main_category_en": "Apples"},
    ])
    cat = ProductCatalog.from_records(records)
    dim = {r.main_category_en: (r.category_id, r.source_rows) for r in cat.dim_main_category.collect()}
    assert dim == {"Apples": (1, 1), "New": (2, 1), "Old": (3, 1)}
    assert {r.main_category_en for r in cat.category_mart.collect()} == {"New", "Apples"}
    assert {r.category_id for r in cat.fact.collect()} == {1, 2}


def test_means_skip_nulls_and_shares_count_all_rows(spark):
    records = _records(spark, [
        {"code": str(i), "product_name": "p", "brands": "B", "additives_n": a, "nutriscore_grade": g}
        for i, (a, g) in enumerate([("2", "a"), ("0", "B"), ("", "c"), ("x", "")])
    ])
    [brand] = marts.brand_quality(ProductCatalog.from_records(records).fact).collect()
    assert brand.avg_additives_n == 1.0 and brand.pct_with_additives == 0.25 and brand.pct_nutriscore_ab == 0.5


def test_violation_counts_are_null_on_empty_tables(spark):
    empty = spark.createDataFrame([], "x int")
    assert empty.agg(violation_count(F.col("x") > 0)).first()[0] is None


def test_null_sugar_means_sort_last_and_null_nova_is_its_own_group(spark):
    mart = spark.createDataFrame(
        [("A", 150, None, 1.0), ("B", 120, 5.0, 1.0), ("C", 99, 50.0, 1.0)],
        "main_category_en string, products_cnt bigint, avg_sugars_100g double, avg_energy_kcal_100g double",
    )
    got = [r.main_category_en for r in questions.sugariest_categories(mart, min_n=100).collect()]
    assert got == ["B", "A"]
    fact = spark.createDataFrame(
        [(None, "A", 1.0, 1.0), (1, "B", 2.0, 2.0), (None, "A", 3.0, None)],
        "nova_group int, nutriscore_grade string, sugars_100g double, salt_100g double",
    )
    rows = [tuple(r) for r in questions.nova_grade_matrix(fact).collect()]
    assert rows == [(1, "B", 1, 2.0, 2.0), (None, "A", 2, 2.0, 1.0)]


def test_top_k_ties_break_by_key(spark):
    mart = spark.createDataFrame(
        [("b", 5, 1, 0.5), ("a", 5, 1, 0.5), ("c", 7, 1, 0.1)],
        "main_category_en string, products_cnt bigint, distinct_brands_cnt bigint, pct_nutriscore_ab double",
    )
    assert [r[0] for r in questions.top_categories(mart, k=2).collect()] == ["c", "a"]


def test_sync_plan_cases(spark):
    landed = spark.createDataFrame(
        [("full/a.csv", 3), ("full/b.csv", 4), ("full/c.csv", 5), ("sample/s.csv", 1)], "path string, length bigint"
    )
    store = spark.createDataFrame(
        [("raw/food_catalog/full/a.csv", 3), ("raw/food_catalog/full/b.csv", 9), ("raw/food_catalog/full/old.csv", 7),
         ("raw/food_catalog/full/", 0), ("raw/other/full/x.csv", 1), ("raw/food_catalog_legacy/full/a.csv", 3)],
        "object_key string, size_bytes bigint",
    ).withColumn("last_modified", F.lit(None).cast("timestamp_ntz"))
    plan = {r.object_key: (r.size_bytes, r.action) for r in inventory.sync_plan(landed, store).collect()}
    assert plan == {
        "raw/food_catalog/full/a.csv": (3, "SKIP"),
        "raw/food_catalog/full/b.csv": (4, "UPLOAD"),
        "raw/food_catalog/full/c.csv": (5, "UPLOAD"),
    }
    pruned = {r.object_key: r.action for r in inventory.sync_plan(landed, store, prune=True).collect()}
    assert pruned["raw/food_catalog/full/old.csv"] == "DELETE" and pruned["raw/food_catalog/full/"] == "DELETE"
    assert not any(k.startswith("raw/other") or "legacy" in k for k in pruned)
    summary = inventory.prefix_storage_summary(store, "raw/food_catalog/").first()
    assert (summary.objects, summary.bytes) == (4, 19)
    with pytest.raises(ValueError):
        inventory.sync_plan(landed, store, mode="bogus")


def test_duplicates_need_equal_rows_including_null_positions(spark):
    from larder.plans.profiles import duplicate_raw_records

    # Made-up rows for the test: the first pair differ only in which field is NULL.
    schema = "code string, product_name string, brands string, source_file string, line_no bigint"
    rows = [("1", None, "x", "f", 2), ("1", "x", None, "f", 2), ("2", "a", "b", "f", 3), ("2", "a", "b", "f", 3),
            ("2", "a", "b", "f", 3), (None, None, None, "g", 4), (None, None, None, "g", 4)]
    got = sorted(tuple(r) for r in duplicate_raw_records(spark.createDataFrame(rows, schema)).collect())
    assert got == [("f", 3, "2", 3), ("g", 4, None, 2)]


def test_storage_summary_reports_a_total_for_an_empty_plan(spark):
    empty = spark.createDataFrame([], "object_key string, size_bytes bigint, action string")
    assert [tuple(r) for r in inventory.storage_summary(empty).collect()] == [("TOTAL", 0, 0)]


def test_corrupted_tables_fail_the_matching_contract_rows(spark, sf_small):
    from larder.plans.quality import ModelTables, check_data_contract

    tables = ModelTables.from_catalog(ProductCatalog.from_folder(spark, sf_small))
    clean = {r.check_name: r.passed for r in check_data_contract(tables).collect()}
    assert all(clean.values())
    one = tables.fact.limit(1)
    tables.fact = tables.fact.unionByName(one).unionByName(
        one.withColumn("product_code", F.lit("corrupt-1")).withColumn("sugars_100g", F.lit(150.0))
    ).unionByName(one.withColumn("product_code", F.lit("corrupt-2")).withColumn("product_name", F.lit(None).cast("string")))
    broken = {r.check_name: r.passed for r in check_data_contract(tables).collect()}
    assert not broken["fact_duplicate_codes"] and not broken["fact_range_violations"]
    assert not broken["fact_missing_keys"] and not broken["fact_not_latest"]
    assert broken["stg_missing_keys"] and broken["marts_min_rows"]


def test_scale_conf_sizes_partitions_from_input():
    from larder.session import scale_conf

    small = scale_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 * (1 << 40), cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_hot_keys_are_split_and_every_row_still_joins_once(spark):
    from larder.operators.skew import hot_keys, split_hot_join

    # Made-up rows for the test: key 'hot' holds most rows, the rest are rare.
    big = spark.createDataFrame(
        [("hot", i) for i in range(2000)] + [(f"k{i}", i) for i in range(50)] + [("none", 1)],
        "k string, line long",
    )
    small = spark.createDataFrame([("hot", 1.5)] + [(f"k{i}", float(i)) for i in range(50)], "k string, v double")
    assert [r.k for r in hot_keys(big, ["k"], share=0.01).collect()] == ["hot"]
    joined = split_hot_join(big, small, ["k"], spread="line", splits=8, share=0.01)
    assert joined.count() == big.count()
    assert joined.where("k = 'hot' AND v = 1.5").count() == 2000 and joined.where("v IS NULL").count() == 1


def test_apply_scale_conf_sets_runtime_settings(spark):
    from larder.session import apply_scale_conf

    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        conf = apply_scale_conf(spark, 64 << 30)
        assert spark.conf.get("spark.sql.shuffle.partitions") == conf["spark.sql.shuffle.partitions"]
        assert int(conf["spark.sql.shuffle.partitions"]) >= 256
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
