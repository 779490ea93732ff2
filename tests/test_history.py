"""Development of categories against a rebuild of every month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import history
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_every_month_equals_a_rebuild(request, spark, which):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(jobs.category_quality_trend(spark, folder))
    assert_same_rows(got, rows_of_duck(duck(folder), history.CATEGORY_QUALITY_TREND_SQL))


def test_products_move_leave_and_return(spark):
    # Made-up versions: code, time, category, grade, sugar.
    rows = [
        ("1", "2020-01-05", "tea", "A", 1.0), ("1", "2020-01-20", "tea", "C", 1.0), ("1", "2020-04-01", "jam", "B", 1.0),
        ("2", "2020-02-01", "tea", "B", 1.0), ("2", "2020-03-01", "tea", "B", 500.0), ("2", "2020-05-01", "tea", "B", 2.0), ("3", None, "tea", "A", 1.0),
    ]
    staged = spark.createDataFrame(rows, "product_code string, t string, main_category_en string, nutriscore_grade string, sugars_100g double")
    ranged = {name: F.lit(None).cast("double") for name in ("energy_kcal_100g", "salt_100g", "nutriscore_score", "nova_group", "additives_n", "completeness")}
    staged = staged.withColumns(ranged | {
        "last_modified_ts": F.col("t").cast("timestamp_ntz"), "last_modified_month": F.trunc(F.col("t").cast("date"), "month"),
        "source_path": F.lit("f"), "source_line": F.lit(1),
    })
    got = {(str(r.month)[:7], r.main_category_en, r.products_cnt, r.pct_nutriscore_ab) for r in history.category_quality_trend(staged).collect()}
    assert got == {
        ("2020-01", "tea", 1, 0.0), ("2020-02", "tea", 2, 0.5), ("2020-03", "tea", 1, 0.0),
        ("2020-04", "jam", 1, 1.0), ("2020-05", "jam", 1, 1.0), ("2020-05", "tea", 1, 1.0),
    }
