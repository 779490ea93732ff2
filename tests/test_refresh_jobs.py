"""Refresh jobs: datasets side by side, single stages, and the quarantine table."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.plans.warehouse import MissingTableError, Warehouse
from larder.session import warehouse_root


def test_raw_stage_alone_then_missing_upstream_is_named(spark, sf_tiny):
    counts = jobs.refresh_from_stage(spark, sf_tiny, ["raw"], dataset="only_raw").collect()
    records = spark.read.parquet(f"{sf_tiny}/food_records.parquet").count()
    assert [tuple(row) for row in counts] == [("raw", records)]
    with pytest.raises(MissingTableError, match="only_raw_stg.products_stg"):
        jobs.refresh_from_stage(spark, sf_tiny, ["fact"], dataset="only_raw")


def test_datasets_live_side_by_side(spark, sf_tiny, odd_dir):
    stages = ["raw", "staging"]
    first = {r[0]: r[1] for r in jobs.refresh_from_stage(spark, sf_tiny, stages, dataset="side_a").collect()}
    second = {r[0]: r[1] for r in jobs.refresh_from_stage(spark, odd_dir, stages, dataset="side_b").collect()}
    for dataset, counts in (("side_a", first), ("side_b", second)):
        warehouse = Warehouse(spark, warehouse_root(spark), dataset)
        assert {t: warehouse.read(t).count() for t in counts} == counts


def test_staging_and_quarantine_account_for_every_record(spark, odd_dir):
    jobs.staging_rejects(spark, odd_dir)
    quarantined = Warehouse(spark, warehouse_root(spark)).read("staging_rejects").count()
    records = spark.read.parquet(f"{odd_dir}/food_records.parquet").count()
    assert quarantined > 0
    assert jobs.stage_products(spark, odd_dir).count() + quarantined == records
