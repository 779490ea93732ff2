"""Dump reading, projection, the row caps and the raw CSV round trip, on small built files."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from larder.schema import RAW_COLUMNS
from larder.sources import dump
from larder.sources.raw_table import register_raw_table

HEADER = [name for name, _ in dump.NEEDED_DUMP_COLUMNS] + ["creator", "states_en"]


def _write_dump(path, header, rows):
    lines = ["\t".join(header)] + ["\t".join(r) for r in rows]
    with gzip.open(path, "wb") as handle:
        handle.write(("\n".join(lines) + "\n").encode("utf-8"))


def _row(code, name, extra=None):
    values = {name_: "" for name_ in HEADER}
    values.update({"code": code, "product_name": name})
    values.update(extra or {})
    return [values[h] for h in HEADER]


def test_projection_renames_and_ignores_extra_columns(spark, scratch):
    path = os.path.join(scratch, "dump.csv.gz")
    _write_dump(path, HEADER, [_row("001", "Tea", {"energy-kcal_100g": "12", "creator": "x"})])
    rows = dump.project_source_columns(dump.read_dump(spark, path)).collect()
    assert list(rows[0].asDict()) == RAW_COLUMNS
    assert rows[0].product_code == "001" and rows[0].energy_kcal_100g == "12"


def test_quoted_line_breaks_and_doubled_quotes_stay_in_one_record(spark, scratch):
    path = os.path.join(scratch, "dump.csv.gz")
    _write_dump(path, HEADER, [_row("002", '"Say ""hi""\nthere"'), _row("003", " padded ")])
    rows = {r.product_code: r for r in dump.project_source_columns(dump.read_dump(spark, path)).collect()}
    assert rows["002"].product_name == 'Say "hi"\nthere'
    assert rows["003"].product_name == " padded "


def test_missing_columns_are_named_in_one_error(spark, scratch):
    path = os.path.join(scratch, "dump.csv.gz")
    header = [h for h in HEADER if h not in ("code", "url")]
    _write_dump(path, header, [["x"] * len(header)])
    with pytest.raises(dump.MissingColumnsError) as err:
        dump.project_source_columns(dump.read_dump(spark, path))
    assert "code" in str(err.value) and "url" in str(err.value)


def test_empty_dump_is_an_error(spark, scratch):
    path = os.path.join(scratch, "empty.csv.gz")
    with gzip.open(path, "wb"):
        pass
    with pytest.raises(dump.EmptyDumpError):
        dump.read_dump(spark, path)


def test_short_rows_read_missing_fields_as_null(spark, scratch):
    path = os.path.join(scratch, "dump.csv.gz")
    lines = ["\t".join(HEADER), "004\thttp://x"]
    with gzip.open(path, "wb") as handle:
        handle.write(("\n".join(lines) + "\n").encode())
    [row] = dump.project_source_columns(dump.read_dump(spark, path)).collect()
    assert row.product_code == "004" and row.product_url == "http://x" and row.product_name in (None, "")


@pytest.mark.parametrize("bad", [0, -5, 2.5, True])
def test_row_cap_must_be_positive_integer(spark, bad):
    df = spark.range(3)
    with pytest.raises(ValueError):
        dump.head_sample(df, bad)
    with pytest.raises(ValueError):
        dump.head_in_file_order(df, bad)


def test_head_in_file_order_cuts_inside_the_right_file(spark):
    # (file, line) pairs; the repeated line 2 of b.csv is a delivered-twice copy.
    rows = [("b.csv", 1), ("b.csv", 2), ("b.csv", 2), ("a.csv", 3), ("a.csv", 1), ("c.csv", 1)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint")
    got = sorted(tuple(r) for r in dump.head_in_file_order(df, 4).collect())
    assert got == [("a.csv", 1), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2)]
    assert dump.head_in_file_order(df, 100).count() == 6


def test_raw_csv_round_trip_keeps_text_verbatim(spark, scratch):
    values = [("  spaced  ", 'quote "q"', "comma, here", "line\nbreak")]
    df = spark.createDataFrame(values, "product_code string, product_name string, brands string, generic_name string")
    full = df.select(*[(df[c] if c in df.columns else F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS])
    out = os.path.join(scratch, "raw")
    dump.write_raw_csv(full, out, overwrite=True, partitions=2)
    back = register_raw_table(spark, out, "raw_ext.roundtrip_test").collect()
    assert len(back) == 1
    r = back[0]
    assert (r.product_code, r.product_name, r.brands, r.generic_name) == values[0]
    dump.write_raw_csv(full.limit(0), out, overwrite=False)
    assert register_raw_table(spark, out, "raw_ext.roundtrip_test").count() == 1


def test_large_remainders_are_numbered_not_buffered(spark, monkeypatch):
    monkeypatch.setattr(dump, "TOP_K_MAX_ROWS", 1)
    rows = [("a.csv", i) for i in range(1, 6)] + [("b.csv", i) for i in range(1, 8)] + [("b.csv", 3)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint")
    got = sorted(tuple(r) for r in dump.head_in_file_order(df, 10).collect())
    assert got == [("a.csv", i) for i in range(1, 6)] + [("b.csv", 1), ("b.csv", 2), ("b.csv", 3), ("b.csv", 3), ("b.csv", 4)]


def test_raw_table_replaces_a_view_of_the_same_name(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_ext")
    spark.sql("CREATE OR REPLACE VIEW raw_ext.view_then_table AS SELECT 1 AS x")
    out = os.path.join(scratch, "raw")
    full = spark.createDataFrame([("1",)], "product_code string").select(
        *[(F.col(c) if c == "product_code" else F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS]
    )
    dump.write_raw_csv(full, out, overwrite=True, partitions=1)
    assert register_raw_table(spark, out, "raw_ext.view_then_table").count() == 1


def test_a_larger_dump_makes_more_raw_files(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "dump.csv.gz")
    _write_dump(path, HEADER, [_row(str(n), "Tea") for n in range(500)])
    files = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(dump, "PART_BYTES", -(-os.path.getsize(path) // files))
    folder = dump.ingest_dump(spark, path, scratch)
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) > files / 2
    assert spark.read.csv(folder, header=True).count() == 500
