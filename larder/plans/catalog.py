"""The product model over one record table, built lazily.

Every property is a lazy DataFrame; nothing runs until an action.  Derived
tables share their upstream plans, so Catalyst prunes every unused column down
to the Parquet scan of the record table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.plans import marts, model, staging
from larder.schema import FACT_COLUMNS, STAGING_COLUMNS
from larder.session import shared_dir
from larder.sources.tables import read_table, spread

RECORDS_TABLE = "food_records"


class ProductCatalog:
    """Staging, dimensions, current fact and marts derived from raw product records."""

    def __init__(self, spark: SparkSession, raw: DataFrame):
        self.spark = spark
        self.raw = raw

    @classmethod
    def from_records(cls, records: DataFrame) -> "ProductCatalog":
        """Model over a record table (dump column names plus ``source_file``, ``line_no``)."""
        return cls(records.sparkSession, staging.records_as_raw(records))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ProductCatalog":
        """Model over ``<folder>/food_records.parquet``."""
        return cls.from_records(spread(read_table(spark, folder, RECORDS_TABLE)))

    def materialized(self) -> "ProductCatalog":
        """This model with staging and current versions written once to the shared folder.

        For jobs that read them several times (the checks): every later table
        is derived from the two checkpoints instead of from the raw scan.
        """
        shared_dir(self.spark)
        copy = ProductCatalog(self.spark, self.raw)
        copy.__dict__["staged_with_lineage"] = self.staged_with_lineage.checkpoint(eager=True)
        copy.__dict__["current_with_lineage"] = model.current_versions(copy.staged_with_lineage).checkpoint(eager=True)
        return copy

    @cached_property
    def staged_with_lineage(self) -> DataFrame:
        return staging.stage_with_lineage(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        return self.staged_with_lineage.select(*STAGING_COLUMNS)

    @cached_property
    def dim_main_category(self) -> DataFrame:
        return model.dim_main_category(self.staged_with_lineage)

    @cached_property
    def dim_nutriscore(self) -> DataFrame:
        return model.dim_nutriscore(self.spark)

    @cached_property
    def current_with_lineage(self) -> DataFrame:
        return model.current_versions(self.staged_with_lineage)

    @cached_property
    def current(self) -> DataFrame:
        return self.current_with_lineage.select(*STAGING_COLUMNS)

    @cached_property
    def current_with_countries(self) -> DataFrame:
        """Current versions that also carry their raw ``countries_en`` list."""
        keep = ("countries_en",)
        return model.current_versions(staging.stage_with_lineage(self.raw, keep))

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_products_current(self.current_with_lineage, self.dim_main_category)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact's rows without ``category_id``, for work that does not read the id.

        The dimension lookup is a many-to-one left join on a unique key, so it
        neither adds nor drops rows; skipping it spares the dimension build
        (an aggregation and a distributed numbering) for the marts and the
        questions asked of them.
        """
        return self.current_with_lineage.where(model.within_ranges()).select(
            *[c for c in FACT_COLUMNS if c != "category_id"]
        )

    @cached_property
    def category_mart(self) -> DataFrame:
        return marts.category_quality(self.fact_rows)

    @cached_property
    def brand_mart(self) -> DataFrame:
        return marts.brand_quality(self.fact_rows)

    @cached_property
    def country_mart(self) -> DataFrame:
        return marts.country_profile(self.fact_rows)
