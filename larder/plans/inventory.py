"""Inventory of landed files, download manifests and the object store.

Every comparison of folders, manifests and bucket listings is a join or an
aggregation over listing tables, so it scales with the number of objects
rather than running as a loop on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.landing import list_files, with_checksums

DEFAULT_DATASET = "food_catalog"
MANIFEST_ROOT = "/data/food_catalog/"


def object_prefix(dataset: str = DEFAULT_DATASET) -> str:
    return f"raw/{dataset}/"


def file_manifest(
    spark: SparkSession, root: str, checksum: bool = False, output: str | None = None
) -> DataFrame:
    """Every file under ``root``: relative path, size and, if asked, its SHA-256.

    With ``output``, the records are written as JSON lines to
    ``<output>/records`` and as one JSON document ``{"files": [...]}`` to
    ``<output>/document``.  One task writes the document, record by record from
    sorted input that can spill, so its memory doesn't grow with the listing.
    """
    listing = list_files(spark, root)
    if checksum:
        manifest = with_checksums(listing, root)
    else:
        manifest = listing.withColumn("sha256", F.lit(None).cast("string"))
    manifest = manifest.select("path", "size_bytes", "sha256")
    if output:
        manifest.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{output}/records")
        manifest = spark.read.schema(manifest.schema).json(f"{output}/records")
        _manifest_document(manifest).write.mode("overwrite").text(f"{output}/document")
    return manifest


def _manifest_document(manifest: DataFrame) -> DataFrame:
    """Lines of the JSON document ``{"files": [...]}``, in order, in one partition."""
    first = manifest.agg(F.min("path").alias("first"))
    record = F.to_json(F.struct("path", "size_bytes", "sha256"), {"ignoreNullFields": "false"})
    comma = F.when(F.col("path") == F.col("first"), "").otherwise(",")
    records = manifest.join(F.broadcast(first), how="cross").select(F.lit(1).alias("part"), "path", F.concat(comma, record).alias("value"))
    frame = manifest.sparkSession.createDataFrame([(0, "", '{"files": ['), (2, "", "]}")], "part int, path string, value string")
    return records.unionByName(frame).repartition(1).sortWithinPartitions("part", "path").select("value")


def _source(landed_files: DataFrame, mode: str, dataset: str) -> DataFrame:
    return (
        landed_files.where(F.col("path").startswith(f"{mode}/"))
        .select(
            F.concat(F.lit(object_prefix(dataset)), F.col("path")).alias("object_key"),
            F.col("length").alias("size_bytes"),
        )
        .dropDuplicates(["object_key"])
    )


def _target(store_objects: DataFrame, mode: str, dataset: str) -> DataFrame:
    return store_objects.where(F.col("object_key").startswith(f"{object_prefix(dataset)}{mode}/"))


def _check_mode(mode: str) -> None:
    if mode not in ("full", "sample"):
        raise ValueError(f"mode must be 'full' or 'sample', got {mode!r}")


def sync_plan(
    landed_files: DataFrame,
    store_objects: DataFrame,
    mode: str = "full",
    prune: bool = False,
    dataset: str = DEFAULT_DATASET,
) -> DataFrame:
    """Upload plan: SKIP equal-size objects, UPLOAD missing or resized ones, DELETE strays when pruning.

    Content and times are not compared.  Keys outside the mode prefix are
    never touched.  Nothing is moved; the plan is returned.
    """
    _check_mode(mode)
    src = _source(landed_files, mode, dataset).alias("s")
    tgt = _target(store_objects, mode, dataset).select("object_key", "size_bytes").alias("t")
    how = "full_outer" if prune else "left"
    joined = src.join(tgt, F.col("s.object_key") == F.col("t.object_key"), how)
    action = (
        F.when(F.col("s.object_key").isNull(), F.lit("DELETE"))
        .when(F.col("t.size_bytes") == F.col("s.size_bytes"), F.lit("SKIP"))
        .otherwise(F.lit("UPLOAD"))
    )
    return joined.select(
        F.coalesce(F.col("s.object_key"), F.col("t.object_key")).alias("object_key"),
        F.coalesce(F.col("s.size_bytes"), F.col("t.size_bytes")).alias("size_bytes"),
        action.alias("action"),
    )


def stale_remote_objects(
    landed_files: DataFrame, store_objects: DataFrame, mode: str = "full", dataset: str = DEFAULT_DATASET
) -> DataFrame:
    """Objects under the mode prefix with no landed source file (candidates for pruning)."""
    _check_mode(mode)
    src = _source(landed_files, mode, dataset)
    return (
        _target(store_objects, mode, dataset)
        .join(src.select("object_key"), "object_key", "left_anti")
        .select("object_key", "size_bytes", F.col("last_modified").cast("timestamp_ntz").alias("last_modified"))
    )


def storage_summary(plan: DataFrame) -> DataFrame:
    """Objects and bytes per plan action, plus a TOTAL row over all actions.

    The TOTAL row is a global aggregate, so an empty plan still reports it
    (0 objects, 0 bytes).
    """
    measures = [
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    ]
    per_action = plan.groupBy("action").agg(*measures)
    total = plan.agg(*measures).select(F.lit("TOTAL").alias("action"), "objects", "bytes")
    return per_action.unionByName(total)


def prefix_storage_summary(store_objects: DataFrame, prefix: str = "raw/food_catalog/") -> DataFrame:
    """Objects and bytes stored under a key prefix (case-sensitive); one row, zeros if none."""
    return store_objects.where(F.col("object_key").startswith(prefix)).agg(
        F.lit(prefix).alias("prefix"),
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def manifest_file_check(dump_manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Manifest entries against the landing folder: ok, missing, unknown_size or stale_size."""
    entries = dump_manifest.distinct().where(F.col("local_path").startswith(MANIFEST_ROOT))
    entries = entries.withColumn("_rel", F.substring(F.col("local_path"), len(MANIFEST_ROOT) + 1, 1 << 30))
    files = landed_files.select(F.col("path").alias("_rel"), F.col("length").alias("actual_bytes"))
    joined = entries.join(files, "_rel", "left")
    state = (
        F.when(F.col("actual_bytes").isNull(), F.lit("missing"))
        .when(F.col("size_bytes").isNull(), F.lit("unknown_size"))
        .when(F.col("size_bytes") != F.col("actual_bytes"), F.lit("stale_size"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("run_id", "local_path", "status", "size_bytes", "actual_bytes", state.alias("state"))


def duplicate_file_content(landed_files: DataFrame) -> DataFrame:
    """Contents shared by two or more landed files, with their SHA-256 and sorted paths.

    Files are grouped by SHA-256 and length, so only 64-character digests,
    not file contents, are shuffled.
    """
    hashed = landed_files.select("path", F.sha2(F.col("content"), 256).alias("sha256"), F.length("content").alias("len"))
    return (
        hashed.groupBy("sha256", "len")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
        .select("sha256", F.col("files").cast("bigint"), F.col("len").cast("bigint").alias("bytes_each"), "paths")
    )


def manifest_run_summary(dump_manifest: DataFrame) -> DataFrame:
    """Per manifest run and status: entries, recorded bytes, checksummed entries, write times."""
    return (
        dump_manifest.distinct()
        .groupBy("run_id", "status")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("recorded_bytes"),
            F.count("sha256").alias("with_checksum"),
            F.min("written_at").cast("timestamp_ntz").alias("first_written"),
            F.max("written_at").cast("timestamp_ntz").alias("last_written"),
        )
    )


# Reference SQL (DuckDB) over the listing tables.

_SRC_FULL = """(SELECT DISTINCT 'raw/food_catalog/' || path AS object_key, length AS size_bytes
  FROM landed_files WHERE starts_with(path, 'full/'))"""
_TGT_FULL = "(SELECT * FROM store_objects WHERE starts_with(object_key, 'raw/food_catalog/full/'))"

#: sync_plan (mode full, no pruning).
SYNC_PLAN_SQL = f"""
SELECT s.object_key, s.size_bytes, CASE WHEN t.size_bytes = s.size_bytes THEN 'SKIP' ELSE 'UPLOAD' END AS action
FROM {_SRC_FULL} s LEFT JOIN {_TGT_FULL} t ON s.object_key = t.object_key"""

#: stale_remote_objects (mode full).
STALE_REMOTE_OBJECTS_SQL = f"""
SELECT object_key, size_bytes, last_modified FROM {_TGT_FULL} t
WHERE object_key NOT IN (SELECT object_key FROM {_SRC_FULL} s)"""

#: storage_summary (mode full, no pruning).
STORAGE_SUMMARY_SQL = f"""
SELECT coalesce(action, 'TOTAL') AS action, count(*) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS bytes
FROM ({SYNC_PLAN_SQL}) p GROUP BY ROLLUP (action)"""

#: prefix_storage_summary (prefix raw/food_catalog/).
PREFIX_STORAGE_SUMMARY_SQL = """
SELECT 'raw/food_catalog/' AS prefix, count(*) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS bytes
FROM store_objects WHERE starts_with(object_key, 'raw/food_catalog/')"""

#: manifest_file_check.
MANIFEST_FILE_CHECK_SQL = f"""
SELECT m.run_id, m.local_path, m.status, m.size_bytes, f.length AS actual_bytes,
       CASE WHEN f.length IS NULL THEN 'missing' WHEN m.size_bytes IS NULL THEN 'unknown_size'
            WHEN m.size_bytes <> f.length THEN 'stale_size' ELSE 'ok' END AS state
FROM (SELECT DISTINCT * FROM dump_manifest WHERE starts_with(local_path, '{MANIFEST_ROOT}')) m
LEFT JOIN landed_files f ON f.path = substr(m.local_path, {len(MANIFEST_ROOT) + 1})"""

#: duplicate_file_content.
DUPLICATE_FILE_CONTENT_SQL = """
SELECT sha256(content) AS sha256, count(*) AS files, octet_length(content) AS bytes_each, list_sort(list(path)) AS paths
FROM landed_files GROUP BY content HAVING count(*) >= 2"""

#: manifest_run_summary.
MANIFEST_RUN_SUMMARY_SQL = """
SELECT run_id, status, count(*) AS entries, coalesce(sum(size_bytes), 0)::BIGINT AS recorded_bytes,
       count(sha256) AS with_checksum, min(written_at) AS first_written, max(written_at) AS last_written
FROM (SELECT DISTINCT * FROM dump_manifest) GROUP BY run_id, status"""
