"""A refresh stopped after any stage and resumed equals an uninterrupted one."""

from __future__ import annotations

import os

import pytest

from larder.plans import model
from larder.plans.warehouse import STAGES, Warehouse, fact_view, refresh
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

TABLES = ["products_stg", "dim_main_category", "fact_products_current", "mart_category_quality",
          "mart_brand_quality", "mart_country_profile"]


@pytest.mark.parametrize("stopped_after", range(1, len(STAGES)))
def test_resumed_refresh_equals_full_refresh(spark, odd_dir, scratch, stopped_after):
    records = os.path.join(odd_dir, "food_records.parquet")
    full = Warehouse(spark, os.path.join(scratch, "full"), dataset=f"resume_full_{stopped_after}")
    refresh(full, records)
    resumed = Warehouse(spark, os.path.join(scratch, "resumed"), dataset=f"resume_part_{stopped_after}")
    refresh(resumed, records, stages=STAGES[:stopped_after])
    written = refresh(resumed, None, stages=STAGES[stopped_after:]).collect()
    assert written and all(r.row_count >= 0 for r in written)
    for table in TABLES:
        assert_same_rows(rows_of_spark(resumed.read(table)), rows_of_spark(full.read(table)))
    assert_same_rows(rows_of_spark(fact_view(resumed)), rows_of_duck(duck(odd_dir), model.FACT_PRODUCTS_CURRENT_SQL))
