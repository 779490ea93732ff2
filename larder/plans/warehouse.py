"""The warehouse: namespaces, table replacement, descriptions and refreshes.

Tables are external Parquet tables in the session catalog, each at a fixed
folder under the warehouse root, so files survive a dropped table and a new
session can re-attach them.  Staging and the fact are partitioned by
modification month; the write uses a rebalance on the month, which lets
adaptive execution split a crowded month (the 1970 stand-in month collects
every undated row) over several tasks instead of one.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


from larder.plans import marts, model, staging
from larder.schema import FACT_COLUMNS, PARTITION_COLUMN, RAW_COLUMNS, SOURCE_TO_RAW, STAGING_COLUMNS
from larder.sources.dump import raw_location
from larder.sources.raw_table import register_raw_table
from larder.sources.tables import spread

DEFAULT_DATASET = "food_catalog"
MODES = ("sample", "full")
#: Pipeline stages, in run order.
STAGES = ("raw", "staging", "dimensions", "fact", "marts")

#: Tables that a refresh writes.
STORED_TABLES = (
    "products_stg", "dim_nutriscore", "dim_main_category", "fact_products_current",
    "mart_category_quality", "mart_brand_quality", "mart_country_profile",
)

#: Table descriptions, published after every replacement.
TABLE_DESCRIPTIONS = {
    "fact_products_current": "Newest usable version of every product, cleaned, typed and range-checked.",
    "dim_main_category": "Main categories seen in staging, with surrogate ids and staged row counts.",
    "dim_nutriscore": "Nutri-Score grades with their labels and severity ranks.",
    "mart_category_quality": "Per main category: size, brand variety, A/B grade share and nutrient means.",
    "mart_brand_quality": "Per brand: portfolio size, category spread, A/B grade share, means and additive share.",
    "mart_country_profile": "Per primary country: size, brand variety, A/B share, processing and nutrient means.",
}
#: Column descriptions of the fact, published after every replacement.
FACT_COLUMN_DESCRIPTIONS = {
    "product_code": "Product barcode, trimmed; one row per code.",
    "last_modified_date": "Day of the version's last modification; 1970-01-01 when unknown.",
    "last_modified_month": "First day of the modification month; the partition column.",
    "nutriscore_grade": "Nutri-Score grade, upper-cased; UNKNOWN when missing.",
    "nova_group": "NOVA processing level, 1 to 4, when given.",
    "energy_kcal_100g": "Energy in kcal per 100 g, 0 to 9000 when given.",
    "sugars_100g": "Sugars in g per 100 g, 0 to 100 when given.",
    "salt_100g": "Salt in g per 100 g, 0 to 100 when given.",
}


class MissingTableError(RuntimeError):
    """A stage's input table does not exist."""


@dataclass(frozen=True)
class TableSpec:
    database: str
    name: str
    partition_by: str | None = None

    @property
    def qualified(self) -> str:
        return f"{self.database}.{self.name}"


class Warehouse:
    """Tables of one dataset under one root folder.

    A refresh can also build all tables ``beside`` the stored ones: in namespaces and a folder of
    their own, which ``adopt`` then makes the place of the dataset's tables.
    """

    def __init__(self, spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET, beside: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dataset = dataset
        self._suffix = "_beside" if beside else ""
        self.raw_db = f"raw_ext{self._suffix}"
        self.stg_db = f"{dataset}_stg{self._suffix}"
        self.marts_db = f"{dataset}_marts{self._suffix}"
        self.base = f"{self.root}/{dataset}-{time.time_ns()}" if beside else self._newest_base()

    def _newest_base(self) -> str:
        """Folder of the last complete refresh beside the stored tables; the root if there was none."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.dataset}-*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        names = [status.getPath().getParent().getName() for status in found or []]
        return f"{self.root}/{max(names)}" if names else self.root

    # Layout.

    @property
    def databases(self) -> list[str]:
        return [self.raw_db, self.stg_db, self.marts_db]

    def spec(self, table: str) -> TableSpec:
        if table == "raw":
            return TableSpec(self.raw_db, f"{self.dataset}_products")
        if table == "products_stg":
            return TableSpec(self.stg_db, "products_stg", PARTITION_COLUMN)
        if table == "newest_versions":
            return TableSpec(self.stg_db, table, "code_bucket")
        if table in ("staging_rejects", "batch_log"):
            return TableSpec(self.stg_db, table)
        if table == "fact_products_current":
            return TableSpec(self.marts_db, table, PARTITION_COLUMN)
        return TableSpec(self.marts_db, table)

    def location(self, spec: TableSpec) -> str:
        return f"{self.base}/{spec.database.removesuffix(self._suffix)}/{spec.name}"

    def ensure_layers(self, *databases: str) -> None:
        """Create the raw, staging and marts namespaces, or only those named, if they do not exist."""
        for db in databases or self.databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}'")

    def has_layer(self, database: str) -> bool:
        """Whether a namespace exists, in this session's catalog or as a folder another session left."""
        if self.spark.catalog.databaseExists(database):
            return True
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{database}")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return False
        self.ensure_layers(database)
        return True

    # Tables.

    def exists(self, table: str) -> bool:
        """Whether ``table`` exists in this warehouse (its folder), attaching it if needed.

        A table registered under the same name but at another folder (another
        warehouse in the same session) is detached first; its files stay.
        The raw layer may be a view over the record files, which is taken as is.
        """
        spec = self.spec(table)
        if self.spark.catalog.tableExists(spec.qualified):
            if self._is_view(spec):
                return True
            if self._registered_location(spec) == self._normalized(self.location(spec)):
                return True
            self.spark.sql(f"DROP TABLE {spec.qualified}")
        return self._reattach(spec)

    def adopt(self, beside: "Warehouse") -> None:
        """Take the tables of a complete refresh as this warehouse's own.

        One marker file decides, so a stop leaves either all old tables or all new ones.  The
        old files stay where they are.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{beside.base}/_SUCCESS")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(path, True).close()
        self.base = beside.base
        for table in STORED_TABLES:
            self.exists(table)
            self.publish_descriptions(table)
            self.spark.sql(f"DROP TABLE IF EXISTS {beside.spec(table).qualified}")

    def _is_view(self, spec: TableSpec) -> bool:
        return self.spark.catalog.getTable(spec.qualified).tableType == "VIEW"

    def register_records(self, location: str) -> int:
        """Make the raw layer a view over Parquet record files at ``location``, without copying them.

        The files are registered as an external table (dropping it keeps them)
        and the view renames the dump columns to raw names and exposes the
        chunk file and line as ``source_path`` and ``source_line``.  Returns
        the raw row count, which Parquet answers from file footers.
        """
        records = self._new_records_table()
        self.spark.sql(f"CREATE TABLE {records} USING parquet LOCATION '{location}'")
        columns = ", ".join(f"`{src}` AS {raw}" for src, raw in SOURCE_TO_RAW)
        return self._view_records(f"{columns}, source_file AS source_path, line_no AS source_line")

    def register_raw_files(self, mode: str) -> int:
        """Make the raw layer a view over the numbered CSV files ingested for ``mode``; return its row count.

        A dump's records are spread over the files at random, so ``source_path`` is the folder
        and ``source_line`` the record's number in the dump: the later record ranks as the newer one.
        """
        location = raw_location(self.root, self.dataset, mode)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            raise MissingTableError(f"no raw files at {location}; ingest a dump in mode {mode!r} first")
        register_raw_table(self.spark, location, self._new_records_table(), numbered=True)
        return self._view_records(f"{', '.join(RAW_COLUMNS)}, '{location}' AS source_path, source_line")

    def _new_records_table(self) -> str:
        """Name of the table below the raw view, free to be made anew."""
        self.ensure_layers(self.raw_db)
        records, view = f"{self.raw_db}.{self.dataset}_records", self.spec("raw").qualified
        if self.spark.catalog.tableExists(view):
            self.spark.sql(f"DROP {'VIEW' if self._is_view(self.spec('raw')) else 'TABLE'} {view}")
        self.spark.sql(f"DROP TABLE IF EXISTS {records}")
        return records

    def _view_records(self, columns: str) -> int:
        view = self.spec("raw").qualified
        self.spark.sql(f"CREATE VIEW {view} AS SELECT {columns} FROM {self.raw_db}.{self.dataset}_records")
        return self.spark.table(view).count()

    def _registered_location(self, spec: TableSpec) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {spec.qualified}").collect()
        for row in rows:
            if row.col_name == "Location":
                return self._normalized(row.data_type)
        return ""

    def _normalized(self, path: str) -> str:
        jvm = self.spark._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return str(fs.makeQualified(hadoop_path).toString()).rstrip("/")

    def _reattach(self, spec: TableSpec) -> bool:
        """Register a table whose files exist but which this session does not know."""
        path = self.location(spec)
        jvm = self.spark._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
            return False
        self.ensure_layers(spec.database)
        if not spec.partition_by:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.qualified} USING parquet LOCATION '{path}'")
            return True
        # The files hold neither the partition column nor its description, so the columns are written out.
        texts = {c: text.replace("'", "\\'") for c, text in FACT_COLUMN_DESCRIPTIONS.items() if spec.name == "fact_products_current"}
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT '{texts[f.name]}'" if f.name in texts else "")
            for f in self.spark.read.parquet(path).schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {spec.qualified} ({columns}) USING parquet PARTITIONED BY ({spec.partition_by}) LOCATION '{path}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {spec.qualified}")
        return True

    def read(self, table: str) -> DataFrame:
        """The current contents of ``table``; fails naming it when it is missing."""
        if not self.exists(table):
            raise MissingTableError(f"table {self.spec(table).qualified} does not exist; run its stage first")
        return self.spark.table(self.spec(table).qualified)

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace ``table`` with ``df``, reapply its descriptions, return its row count."""
        spec = self.spec(table)
        self.ensure_layers()
        if table == "fact_products_current":
            for column, text in FACT_COLUMN_DESCRIPTIONS.items():
                df = df.withMetadata(column, {"comment": text})
        writer_df = df.hint("rebalance", spec.partition_by) if spec.partition_by else df
        writer = writer_df.write.mode("overwrite").format("parquet").option("path", self.location(spec))
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        writer.saveAsTable(spec.qualified)
        self.publish_descriptions(table)
        return self.spark.table(spec.qualified).count()

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Replace those partitions of a stored ``table`` that ``df`` has rows of; the others keep their files."""
        spec = self.spec(table)
        writer = df.hint("rebalance", spec.partition_by).write.mode("overwrite").partitionBy(spec.partition_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.location(spec))
        self.spark.sql(f"MSCK REPAIR TABLE {spec.qualified}")
        self.spark.catalog.refreshTable(spec.qualified)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table`` (created on first use), partitioned like the table."""
        spec = self.spec(table)
        self.ensure_layers()
        exists = self.exists(table)
        writer_df = df.hint("rebalance", spec.partition_by) if spec.partition_by else df
        writer = writer_df.write.mode("append" if exists else "overwrite").format("parquet")
        writer = writer.option("path", self.location(spec))
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        writer.saveAsTable(spec.qualified)
        if not exists:
            self.publish_descriptions(table)

    # Descriptions.

    def publish_descriptions(self, table: str) -> None:
        """Set the table description; column descriptions travel in the written schema."""
        qualified = self.spec(table).qualified
        if table in TABLE_DESCRIPTIONS:
            text = TABLE_DESCRIPTIONS[table].replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('comment' = '{text}')")

    def descriptions(self) -> DataFrame:
        """Published table and column descriptions, read back from the catalog."""
        rows = []
        for table in TABLE_DESCRIPTIONS:
            if not self.exists(table):
                continue
            qualified = self.spec(table).qualified
            rows.append((table, None, self.spark.catalog.getTable(qualified).description))
            if table == "fact_products_current":
                for col in self.spark.catalog.listColumns(qualified):
                    if col.description:
                        rows.append((table, col.name, col.description))
        return self.spark.createDataFrame(rows, "table_name string, column_name string, description string")

    def sql(self, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run a user's SQL text with named parameters (``:name``) against the warehouse.

        Table names may be passed as parameters too, with ``IDENTIFIER(:table)``.
        """
        self.ensure_layers()
        for table in ["raw", "products_stg", "dim_nutriscore", "dim_main_category", "fact_products_current",
                      "mart_category_quality", "mart_brand_quality", "mart_country_profile"]:
            self.exists(table)
        return self.spark.sql(text, args=dict(args or {}))


def smoke_test(warehouse: Warehouse) -> DataFrame:
    """Create a one-column table, insert one literal row and read it back.

    A quick check that the namespaces accept writes and reads.
    """
    warehouse.ensure_layers()
    name = f"{warehouse.marts_db}.smoke_test"
    warehouse.spark.sql(f"DROP TABLE IF EXISTS {name}")
    warehouse.spark.sql(
        f"CREATE TABLE {name} (name STRING) USING parquet LOCATION '{warehouse.root}/{warehouse.marts_db}/smoke_test'"
    )
    warehouse.spark.sql(f"INSERT INTO {name} VALUES ('test-name')")
    return warehouse.spark.table(name)


def validate(mode: str, stages: Iterable[str]) -> list[str]:
    """Check the mode and stage names before anything is written; return stages in run order."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    chosen = list(stages)
    unknown = [s for s in chosen if s not in STAGES]
    if unknown or not chosen:
        raise ValueError(f"stages must be a non-empty subset of {STAGES}, got {chosen!r}")
    return [s for s in STAGES if s in chosen]


def refresh(
    warehouse: Warehouse,
    raw: DataFrame | str | None,
    mode: str = "full",
    stages: Iterable[str] = STAGES,
) -> DataFrame:
    """Run ``stages`` in pipeline order; each reads the tables earlier stages left behind.

    ``raw`` is either the location of Parquet record files, which the raw
    stage registers in place (no copy), or a DataFrame of raw rows (raw
    column names plus ``source_path`` and ``source_line``), which it writes as
    the raw table.  Without it, the raw stage takes the files last ingested
    for ``mode``, which chooses nothing else.  Returns one row per table
    written, with its row count.
    """
    order = validate(mode, stages)
    spark = warehouse.spark
    warehouse.ensure_layers()
    counts: list[tuple[str, int]] = []
    for stage in order:
        if stage == "raw":
            if raw is None:
                rows = warehouse.register_raw_files(mode)
            else:
                rows = warehouse.register_records(raw) if isinstance(raw, str) else warehouse.replace("raw", raw)
            counts.append(("raw", rows))
        elif stage == "staging":
            staged = staging.stage_with_lineage(spread(warehouse.read("raw")))
            counts.append(("products_stg", warehouse.replace("products_stg", staged)))
        elif stage == "dimensions":
            counts.append(("dim_nutriscore", warehouse.replace("dim_nutriscore", model.dim_nutriscore(spark))))
            dim = model.dim_main_category(warehouse.read("products_stg"))
            counts.append(("dim_main_category", warehouse.replace("dim_main_category", dim)))
        elif stage == "fact":
            current = model.current_versions(warehouse.read("products_stg"))
            fact = model.fact_products_current(current, warehouse.read("dim_main_category"))
            counts.append(("fact_products_current", warehouse.replace("fact_products_current", fact)))
        elif stage == "marts":
            fact = warehouse.read("fact_products_current")
            for name, build in [
                ("mart_category_quality", marts.category_quality),
                ("mart_brand_quality", marts.brand_quality),
                ("mart_country_profile", marts.country_profile),
            ]:
                counts.append((name, warehouse.replace(name, build(fact))))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_with_changes(warehouse: Warehouse, location: str, mode: str = "full") -> DataFrame:
    """Rebuild every table from the record files at ``location``, and compare the marts before and after.

    One row per mart and group of either side.  The new tables are built beside the stored ones, which can
    be read all the while and stay in force if the refresh stops.
    """
    names = [name for name in STORED_TABLES if name.startswith("mart_")]
    beside = Warehouse(warehouse.spark, warehouse.root, warehouse.dataset, beside=True)
    refresh(beside, location, mode)
    after = marts.side_by_side(*[beside.read(name) for name in names])
    known = [warehouse.read(name) if warehouse.exists(name) else beside.read(name).limit(0) for name in names]
    changes = marts.changes(marts.side_by_side(*known), after).checkpoint()
    warehouse.adopt(beside)
    warehouse.register_records(location)
    return changes


def staged_view(warehouse: Warehouse) -> DataFrame:
    """products_stg as declared: the 29 staging columns, without the line lineage."""
    return warehouse.read("products_stg").select(*STAGING_COLUMNS)


def fact_view(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("fact_products_current").select(*FACT_COLUMNS)





def _refresh_counts_sql() -> tuple[str, str]:
    from larder.plans.marts import MART_BRAND_QUALITY_SQL, MART_CATEGORY_QUALITY_SQL, MART_COUNTRY_PROFILE_SQL
    from larder.plans.model import DIM_MAIN_CATEGORY_SQL, FACT_PRODUCTS_CURRENT_SQL
    from larder.plans.staging import STAGE_PRODUCTS_SQL

    later = [
        ("fact_products_current", f"({FACT_PRODUCTS_CURRENT_SQL})"),
        ("mart_category_quality", f"({MART_CATEGORY_QUALITY_SQL})"),
        ("mart_brand_quality", f"({MART_BRAND_QUALITY_SQL})"),
        ("mart_country_profile", f"({MART_COUNTRY_PROFILE_SQL})"),
    ]
    every = [
        ("raw", "food_records"),
        ("products_stg", f"({STAGE_PRODUCTS_SQL})"),
        ("dim_nutriscore", "(SELECT * FROM range(6))"),
        ("dim_main_category", f"({DIM_MAIN_CATEGORY_SQL})"),
    ] + later

    def union(parts):
        return "\nUNION ALL\n".join(
            f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {src} t" for name, src in parts
        )

    return union(every), union(later)


#: Reference SQL (DuckDB): refresh_warehouse and refresh_from_stage (fact and marts) row counts.
REFRESH_WAREHOUSE_SQL, REFRESH_FROM_STAGE_SQL = _refresh_counts_sql()
