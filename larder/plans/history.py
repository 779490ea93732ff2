"""How the catalog developed: each version of a product counts while it was the newest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators import latest_per_key
from larder.plans.marts import grade_ab
from larder.plans.model import _RANGES_SQL, newest_first, within_ranges
from larder.plans.staging import STAGED_WITH_LINEAGE_SQL


def category_quality_trend(staged: DataFrame) -> DataFrame:
    """Products and A/B share per month and main category, as the catalog stood at each month's end.

    Only a product's last version of a month can be in force at its end, and it stays so until
    the product's next month with a version.  It thus adds to its category in the first of
    these months and takes the same away in the other, if it passes the range rules.  Running
    sums of these changes give every month, without a row for each product and month.
    """
    dated = staged.where("last_modified_ts IS NOT NULL")
    last = latest_per_key(dated, ["product_code", "last_modified_month"], newest_first())
    following = F.lead("last_modified_month").over(Window.partitionBy("product_code").orderBy("last_modified_month"))
    ab = F.when(grade_ab(), 1).otherwise(0)
    in_force = last.select(
        "main_category_en", ab.alias("ab"), F.col("last_modified_month").alias("start"), following.alias("stop"), within_ranges().alias("kept")
    ).where("kept")
    change = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("products"), (sign * F.col("ab")).alias("ab"))
    changes = in_force.select("main_category_en", F.inline(F.array(change("start", 1), change("stop", -1)))).where("month IS NOT NULL")
    changes = changes.groupBy("main_category_en", "month").agg(F.sum("products").alias("products"), F.sum("ab").alias("ab"))

    # From here on there is at most one row for each category and month.
    by_month = Window.partitionBy("main_category_en").orderBy("month")
    stands = changes.select(
        "main_category_en", "month", F.lead("month").over(by_month).alias("until"),
        F.sum("products").over(by_month).alias("products_cnt"), F.sum("ab").over(by_month).alias("ab"),
    ).where("products_cnt > 0")
    # The list of months is as long as the catalog is old, so it goes along with every row.
    months = dated.agg(F.sort_array(F.collect_set("last_modified_month")).alias("months"))
    until = lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until")))
    return stands.crossJoin(F.broadcast(months)).select(
        F.explode(F.filter("months", until)).alias("month"), "main_category_en", F.col("products_cnt").cast("bigint"),
        (F.col("ab") / F.col("products_cnt")).alias("pct_nutriscore_ab"),
    )


#: Reference SQL (DuckDB): category_quality_trend, by choosing the versions of every month anew.
CATEGORY_QUALITY_TREND_SQL = f"""
WITH staged AS (SELECT * FROM ({STAGED_WITH_LINEAGE_SQL}) s WHERE last_modified_ts IS NOT NULL),
months AS (SELECT DISTINCT last_modified_month AS month FROM staged),
chosen AS (
  SELECT month, staged.*, row_number() OVER (PARTITION BY month, product_code
    ORDER BY last_modified_ts DESC, source_path DESC, source_line DESC) AS rn
  FROM months JOIN staged ON last_modified_month <= month)
SELECT month, main_category_en, count(*) AS products_cnt,
       avg(CASE WHEN nutriscore_grade IN ('A', 'B') THEN 1.0 ELSE 0.0 END) AS pct_nutriscore_ab
FROM chosen WHERE rn = 1 AND {_RANGES_SQL} GROUP BY month, main_category_en"""
