"""Session helpers: shared working folders and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a session running these jobs should have.  AQE coalesces the small
#: post-aggregation partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

#: Settings read when the session starts (pass them to the builder or spark-submit).
#: The cleaner removes checkpoint files of DataFrames that are no longer referenced,
#: so the checkpoints this library writes do not pile up in the shared folder.
RECOMMENDED_STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Target bytes per shuffle partition and per scan split.
TARGET_PARTITION_BYTES = 256 << 20


def scale_conf(input_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` on ``cores`` task slots.

    The initial shuffle partition count is high enough that no partition
    exceeds ``target_bytes`` even before coalescing (at least two waves of
    tasks); AQE then merges small partitions toward the same advisory size and
    splits skewed ones.  Scan splits are capped at the same size.
    """
    partitions = max(2 * cores, -(-input_bytes // target_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(target_bytes, 128 << 20)),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_bytes),
    }


def apply_scale_conf(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Opt-in: set ``scale_conf`` on a session (runtime SQL settings only) and return it."""
    conf = scale_conf(input_bytes, spark.sparkContext.defaultParallelism)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The folder is the session's checkpoint directory (``spark.checkpoint.dir``),
    which on a cluster must be on storage every executor can reach.  Only a
    local session without one gets a fresh temporary folder, so that tests and
    single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables written by the refresh jobs.

    ``larder.warehouse.root`` wins when set; otherwise the tables live under the
    shared folder.
    """
    configured = spark.conf.get("larder.warehouse.root", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/larder-warehouse"


def ship_package(spark: SparkSession) -> None:
    """Make the ``larder`` package importable in executor Python workers.

    Jobs with Arrow-batched Python tasks (``mapInPandas``) call this once per
    session.  The package is zipped in memory, written to the shared folder
    and added with ``addPyFile``, the same as ``--py-files`` on submission.
    A session that already ships it is left alone.
    """
    import io
    import os
    import zipfile

    flag = "larder.package.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{scratch_path(spark, 'pyfiles')}/larder.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, "true")
