"""Laws that tie the tables together: counts add up, order and repetition change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from larder import jobs
from larder.plans import model, profiles, questions, staging
from larder.plans.catalog import ProductCatalog
from larder.plans.warehouse import Warehouse, refresh
from larder.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_add_up(spark, sf_small):
    cat = ProductCatalog.from_folder(spark, sf_small)
    records = read_table(spark, sf_small, "food_records")
    n_fact, n_staged = cat.fact.count(), cat.staged.count()
    assert n_staged + staging.staging_rejects(records).count() == records.count()
    for mart in (cat.category_mart, cat.brand_mart, cat.country_mart):
        assert _sum(mart, "products_cnt") == n_fact
    assert _sum(cat.dim_main_category, "source_rows") == n_staged
    distinct_codes = cat.staged.select("product_code").distinct().count()
    assert model.range_rule_rejects(cat.current).count() + n_fact == distinct_codes
    assert abs(_sum(questions.grade_distribution(cat.fact), "pct_of_products") - 100) < 1e-9
    per_country = questions.country_grade_distribution(cat.fact).groupBy("primary_country_en").agg(
        F.sum("pct_of_country").alias("p")
    )
    assert all(abs(r.p - 100) < 1e-9 for r in per_country.collect())
    assert _sum(profiles.version_history_profile(cat.staged), "versions") == n_staged
    monthly = profiles.monthly_partition_profile(cat.staged, cat.fact)
    assert _sum(monthly, "staged_rows") == n_staged and _sum(monthly, "current_products") == n_fact
    assert monthly.where("undated_rows > 0 AND last_modified_month <> DATE'1970-01-01'").count() == 0
    drift = profiles.category_dimension_drift(cat.dim_main_category, cat.fact).count()
    assert cat.dim_main_category.count() == cat.category_mart.count() + drift
    failures = jobs.parse_failure_profile(spark, sf_small).collect()
    assert len(failures) == 18 and all(r.blank + r.parsed + r.failed == records.count() for r in failures)


def test_shuffled_input_gives_the_same_fact(spark, sf_small):
    records = read_table(spark, sf_small, "food_records")
    shuffled = records.orderBy(F.rand(17)).repartition(5)
    expected = rows_of_spark(ProductCatalog.from_records(records).fact)
    assert_same_rows(rows_of_spark(ProductCatalog.from_records(shuffled).fact), expected)


def test_second_refresh_changes_nothing(spark, sf_small, scratch):
    raw = staging.records_as_raw(read_table(spark, sf_small, "food_records"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"), dataset="law_test")
    first = sorted(tuple(r) for r in refresh(wh, raw).collect())
    snapshot = {t: rows_of_spark(wh.read(t)) for t in ("dim_main_category", "fact_products_current", "mart_brand_quality")}
    second = sorted(tuple(r) for r in refresh(wh, raw).collect())
    assert first == second
    for table, rows in snapshot.items():
        assert_same_rows(rows_of_spark(wh.read(table)), rows)


def test_refresh_validates_before_writing(spark, scratch):
    import pytest

    wh = Warehouse(spark, os.path.join(scratch, "wh"), dataset="validate_test")
    with pytest.raises(ValueError):
        refresh(wh, None, mode="daily")
    with pytest.raises(ValueError):
        refresh(wh, None, stages=["fact", "bogus"])
    assert not spark.catalog.databaseExists("validate_test_stg")
    from larder.plans.warehouse import MissingTableError

    with pytest.raises(MissingTableError, match="products_stg"):
        refresh(wh, None, stages=["fact"])


def test_smoke_table_round_trip(spark, scratch):
    from larder.plans.warehouse import smoke_test

    wh = Warehouse(spark, os.path.join(scratch, "wh"), dataset="smoke")
    assert [tuple(r) for r in smoke_test(wh).collect()] == [("test-name",)]


def test_demo_variant_returns_every_mart_column(spark, sf_small):
    wide = jobs.demo_top_categories(spark, sf_small, all_columns=True)
    assert len(wide.columns) == 9 and wide.count() == 10
