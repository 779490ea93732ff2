"""Checks and questions on stored tables, and the ingredient and additive profiles."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import profiles


def test_stored_tables_are_checked_and_asked_as_they_stand(spark, sf_tiny):
    jobs.refresh_warehouse(spark, sf_tiny, dataset="stored")
    before = {r.check_name: r.value for r in jobs.verify_stored_warehouse(spark, sf_tiny, "stored").collect()}
    assert len(before) == 19 and before["fact_products_count"] == spark.table("stored_marts.fact_products_current").count()

    answers = jobs.answer_stored_questions(spark, "stored").orderBy("question", "position").collect()
    for question, key in [("top_categories", "main_category_en"), ("grade_distribution", "nutriscore_grade"), ("nova_grade_matrix", "nutriscore_grade")]:
        direct = [(r[key], r.products_cnt) for r in getattr(jobs, question)(spark, sf_tiny).collect()]
        assert [(r.label, r.products_cnt) for r in answers if r.question == question] == direct
    assert all(r.nova_group is None for r in answers if r.question != "nova_grade_matrix")

    mart = spark.table("stored_marts.mart_category_quality").limit(1).withColumn("products_cnt", F.lit(0).cast("bigint"))
    spark.createDataFrame(mart.collect(), mart.schema).write.insertInto("stored_marts.mart_category_quality")
    after = {r.check_name: r.value for r in jobs.verify_stored_warehouse(spark, sf_tiny, "stored").collect()}
    changed = {name for name in before if before[name] != after[name]}
    assert changed == {"mart_category_quality_count", "mart_category_non_positive_products_rows"}

    spark.sql("DROP DATABASE stored_stg CASCADE")
    with pytest.raises(RuntimeError, match="schema_stg_exists"):
        jobs.verify_stored_warehouse(spark, sf_tiny, "stored")
    assert not spark.catalog.databaseExists("stored_stg")


def test_ingredient_and_additive_profiles(spark):
    # Made-up products for the test.
    rows = [
        ("a", "A", 1, 0, "Hazelnuts 33.7%, milk,MILK , ,12%"), ("b", "C", None, 2, "milk 5 %, hazelnuts"),
        ("a", "B", 4, 6, None), ("a", "E", 4, -1, "milk\u20035%"), ("b", "D", 4, None, ""),
    ]
    fact = spark.createDataFrame(rows, "main_category_en string, nutriscore_grade string, nova_group int, additives_n int, ingredients_text string")
    found = {r.ingredient: tuple(r)[1:] for r in profiles.ingredient_profile(fact).collect()}
    assert found == {"hazelnuts": (2, 2, 0.5, 1.0), "milk": (2, 1, 0.5, 2.5), "milk 5 %": (1, 1, 0.0, None)}
    bands = Counter({(r.additive_band, r.nova_group): r.products_cnt for r in profiles.additive_profile(fact).collect()})
    assert bands == {("none", 1): 1, ("1-2", None): 1, ("6+", 4): 1, ("unknown", 4): 2}
