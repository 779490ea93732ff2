"""Files of a landing folder: listing, sizes and streamed SHA-256 checksums.

Spark's ``binaryFile`` source skips empty files and names starting with ``_``
or ``.`` and holds a whole file in one row, so the inventory lists the folder
through ``pyarrow.fs`` (local, HDFS or object stores alike) and hashes the
files inside executor tasks, reading each file in fixed-size chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from larder.session import ship_package

CHUNK_BYTES = 1 << 20

LISTING_SCHEMA = "path string, size_bytes bigint"


def _filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return pafs.LocalFileSystem(), root


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root`` at any depth: path relative to ``root`` and size.

    Directories get no row.  Paths use ``/`` and never start with the root.
    """
    filesystem, base = _filesystem(root)
    base = base.rstrip("/")
    infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
    rows = [
        (info.path[len(base) + 1:], int(info.size))
        for info in infos
        if info.type == pafs.FileType.File
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _sha256_batches(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        base = base.rstrip("/")
        for batch in batches:
            digests = []
            for rel in batch["path"]:
                digest = hashlib.sha256()
                with filesystem.open_input_stream(f"{base}/{rel}", compression=None) as stream:
                    while chunk := stream.read(CHUNK_BYTES):
                        digest.update(chunk)
                digests.append(digest.hexdigest())
            yield batch.assign(sha256=digests)

    return run


def with_checksums(listing: DataFrame, root: str, tasks: int | None = None) -> DataFrame:
    """Add ``sha256``: the lower-case hex SHA-256 of each listed file, computed in executors.

    The listing is spread over ``tasks`` partitions (default: the session's
    default parallelism) so large folders hash in parallel.
    """
    spark = listing.sparkSession
    ship_package(spark)
    n = tasks or spark.sparkContext.defaultParallelism
    return listing.repartition(n).mapInPandas(
        _sha256_batches(root), f"{LISTING_SCHEMA}, sha256 string"
    )
