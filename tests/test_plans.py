"""Physical plan shapes that the design relies on at scale."""

from __future__ import annotations

import contextlib
import io

from larder import jobs


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_newest_version_limits_each_map_task_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.current_versions(spark, sf_small))
    tree = plan.split("\n\n")[0]
    assert "WindowGroupLimit" in tree
    partial = plan.index("row_number(), 1, Partial")
    final = plan.index("row_number(), 1, Final")
    assert partial < final
    # The shuffle on the product code sits between the final and the partial
    # limit, so each map task sends at most one row per product.
    lines = tree.splitlines()
    final_at, partial_at = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line][:2]
    assert any("Exchange" in line for line in lines[final_at:partial_at])


def test_rankings_use_take_ordered(spark, sf_small):
    plan = _plan(jobs.top_categories(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_model_queries_run_without_python(spark, sf_small):
    for job in (jobs.top_categories, jobs.country_ranking, jobs.version_history_profile, jobs.parse_failure_profile):
        plan = _plan(job(spark, sf_small))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.top_categories(spark, sf_small))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("ingredients_text", "url", "creator", "fiber_100g", "states_en"):
        assert unused not in read_schema


def test_prefix_filters_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.sync_plan(spark, sf_small))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("StringStartsWith(path,full/)" in line for line in pushed)
    assert any("StringStartsWith(object_key,raw/food_catalog/full/)" in line for line in pushed)


def test_marts_aggregate_partially_before_shuffling(spark, sf_small):
    plan = _plan(jobs.largest_brands(spark, sf_small))
    assert "partial_count" in plan and "partial_avg" in plan


def test_category_lookup_is_a_broadcast_join(spark, sf_small):
    from larder.plans.catalog import ProductCatalog

    plan = _plan(ProductCatalog.from_folder(spark, sf_small).fact)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_totals_and_spellings_need_one_record_scan(spark, sf_tiny):
    for job in (jobs.grade_distribution, jobs.environmental_grade_distribution, jobs.brand_variant_merge):
        tree = _plan(job(spark, sf_tiny)).split("\n\n")[0]
        assert tree.count("Scan parquet") == 1
