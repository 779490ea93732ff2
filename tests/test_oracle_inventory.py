"""Inventory jobs against the DuckDB reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.plans import inventory
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("sync_plan", jobs.sync_plan, inventory.SYNC_PLAN_SQL),
    ("stale_remote_objects", jobs.stale_remote_objects, inventory.STALE_REMOTE_OBJECTS_SQL),
    ("storage_summary", jobs.storage_summary, inventory.STORAGE_SUMMARY_SQL),
    ("prefix_storage_summary", jobs.prefix_storage_summary, inventory.PREFIX_STORAGE_SUMMARY_SQL),
    ("manifest_file_check", jobs.manifest_file_check, inventory.MANIFEST_FILE_CHECK_SQL),
    ("duplicate_file_content", jobs.duplicate_file_content, inventory.DUPLICATE_FILE_CONTENT_SQL),
    ("manifest_run_summary", jobs.manifest_run_summary, inventory.MANIFEST_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_inventory_matches_reference_sql(request, spark, name, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_sync_plan_prune_adds_deletes_equal_to_stale_objects(spark, sf_small):
    plan = jobs.sync_plan(spark, sf_small, prune=True)
    deletes = {(r.object_key, r.size_bytes) for r in plan.where("action = 'DELETE'").collect()}
    stale = {(r.object_key, r.size_bytes) for r in jobs.stale_remote_objects(spark, sf_small).collect()}
    assert deletes == stale
    summary = {r.action: (r.objects, r.bytes) for r in jobs.storage_summary(spark, sf_small, prune=True).collect()}
    parts = [v for k, v in summary.items() if k != "TOTAL"]
    assert summary["TOTAL"] == (sum(p[0] for p in parts), sum(p[1] for p in parts))
