"""A warehouse built from a gzip dump, and the data contract on its stored tables."""

from __future__ import annotations

import csv
import gzip

import duckdb
import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import marts
from larder.plans.catalog import ProductCatalog
from larder.plans.warehouse import MissingTableError, Warehouse, refresh
from larder.schema import DUMP_COLUMNS, DUMP_HEADER_NAMES
from larder.session import warehouse_root
from larder.sources.dump import MissingColumnsError
from tests.compare import assert_same_rows, rows_of_spark


def write_dump(path: str, rows: list[tuple], columns=DUMP_COLUMNS) -> str:
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        out = csv.writer(file, delimiter="\t", lineterminator="\n")
        out.writerows([[DUMP_HEADER_NAMES.get(c, c) for c in columns], *rows])
    return path


def test_dump_gives_the_marts_of_its_records(spark, odd_dir, scratch):
    query = f"SELECT {', '.join(DUMP_COLUMNS)} FROM '{odd_dir}/food_records.parquet' ORDER BY source_file, line_no"
    path = write_dump(f"{scratch}/dump.tsv.gz", duckdb.sql(query).fetchall())
    catalog = ProductCatalog.from_folder(spark, odd_dir)
    expected = rows_of_spark(marts.side_by_side(catalog.category_mart, catalog.brand_mart, catalog.country_mart))
    assert_same_rows(rows_of_spark(jobs.dump_to_marts(spark, path, dataset="from_dump")), expected)

    # Made-up products: of two versions with the same time, the later in the dump counts.
    def record(**values):
        return [values.get(c, "") for c in DUMP_COLUMNS]

    time = "2024-05-05T10:00:00Z"
    rows = [record(code=str(i % 50), product_name="x", last_modified_datetime=time, main_category_en=f"c{i // 50}") for i in range(200)]
    small = write_dump(f"{scratch}/small.tsv.gz", rows)
    for _ in range(2):
        got = jobs.dump_to_marts(spark, small, mode="sample", dataset="small_dump").where("mart = 'category'").collect()
        assert [(r.group_name, r.products_cnt) for r in got] == [("c3", 50)]
    with pytest.raises(ValueError, match="mode"):
        jobs.dump_to_marts(spark, small, mode="daily", dataset="never_built")
    with pytest.raises(MissingColumnsError, match="code"):
        jobs.dump_to_marts(spark, write_dump(f"{scratch}/short.tsv.gz", [], DUMP_COLUMNS[1:]), dataset="never_built")
    assert not spark.catalog.databaseExists("never_built_stg")
    with pytest.raises(MissingTableError, match="full"):
        refresh(Warehouse(spark, warehouse_root(spark), "small_dump"), None, "full", ["raw"])
    first = Warehouse(spark, warehouse_root(spark), "from_dump")
    assert_same_rows(rows_of_spark(marts.side_by_side(*[first.read(name) for name in jobs.MARTS])), expected)


def test_contract_and_totals_see_changed_tables(spark, sf_tiny):
    jobs.refresh_warehouse(spark, sf_tiny, dataset="corrupted")
    assert all(r.passed for r in jobs.check_data_contract(spark, "corrupted").collect() + jobs.mart_reconciliation(spark, "corrupted").collect())
    fact = spark.table("corrupted_marts.fact_products_current")
    row = fact.where("sugars_100g IS NOT NULL").limit(1).withColumns({"sugars_100g": F.lit(500.0), "product_name": F.lit(None).cast("string")})
    spark.createDataFrame(row.collect(), row.schema).write.insertInto("corrupted_marts.fact_products_current")
    spark.catalog.refreshTable("corrupted_marts.fact_products_current")
    contract = {r.check_name: r.value for r in jobs.check_data_contract(spark, "corrupted").where("NOT passed").collect()}
    assert contract == {"fact_missing_keys": 1, "fact_duplicate_codes": 1, "fact_not_latest": 1, "fact_range_violations": 1}
    failed = {r.check_name for r in jobs.mart_reconciliation(spark, "corrupted").where("NOT passed").collect()}
    assert failed == {"category_mart_total", "brand_mart_total", "country_mart_total"}
