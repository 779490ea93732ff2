"""A refresh beside the stored tables reports changes and can stop without harm."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import marts, warehouse
from larder.plans.catalog import ProductCatalog
from larder.session import warehouse_root
from tests.compare import assert_same_rows, rows_of_spark


def mart_rows(catalog: ProductCatalog) -> dict[tuple, tuple]:
    rows = marts.side_by_side(catalog.category_mart, catalog.brand_mart, catalog.country_mart).collect()
    return {(r.mart, r.group_name): (r.products_cnt, r.pct_nutriscore_ab) for r in rows}


def test_changes_equal_two_builds_and_a_stop_keeps_the_old_tables(spark, odd_dir, scratch, monkeypatch):
    records = spark.read.parquet(f"{odd_dir}/food_records.parquet")
    newest = records.agg(F.max("source_file")).head()[0]
    records.where(F.col("source_file") < newest).write.parquet(f"{scratch}/food_records.parquet")
    before, after = (mart_rows(ProductCatalog.from_folder(spark, folder)) for folder in (scratch, odd_dir))
    expected = [
        (*key, before.get(key, (0, None))[0], after.get(key, (0, None))[0], before.get(key, (0, None))[1], after.get(key, (0, None))[1])
        for key in before | after
    ]
    jobs.refresh_warehouse(spark, scratch, dataset="grown")
    stored = lambda: warehouse.Warehouse(spark, warehouse_root(spark), "grown")
    shown = lambda: {r.main_category_en: r.products_cnt for r in stored().read("mart_category_quality").collect()}
    old = shown()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(warehouse.Warehouse, "adopt", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.refresh_change_report(spark, odd_dir, dataset="grown")
    assert shown() == old == {name: n for (mart, name), (n, _) in before.items() if mart == "category"}

    assert_same_rows(rows_of_spark(jobs.refresh_change_report(spark, odd_dir, dataset="grown")), expected)
    assert shown() == {name: n for (mart, name), (n, _) in after.items() if mart == "category"}
    assert stored().descriptions().count() == 14
    again = jobs.refresh_change_report(spark, odd_dir, dataset="grown")
    assert again.where("NOT (products_before <=> products_after)").isEmpty() and again.count() == len(after)
    spark.sql("DROP DATABASE grown_marts CASCADE")
    assert shown() == {name: n for (mart, name), (n, _) in after.items() if mart == "category"}
