"""The product dump: read the gzip tab-separated file, project it, write the raw CSV folder.

A gzip file cannot be split, so one task reads it; the rows are spread over
tasks right after the read, one for every ``PART_BYTES`` of the dump, and the raw
folder is written as that many CSV parts, which later scans read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.keys import with_dense_id
from larder.schema import DUMP_HEADER_NAMES, SOURCE_LINE, SOURCE_TO_RAW

#: Header name in the dump of each source column the raw table keeps, in raw order.
NEEDED_DUMP_COLUMNS = [(DUMP_HEADER_NAMES.get(src, src), raw) for src, raw in SOURCE_TO_RAW]

#: Row caps of the two load modes.
MODE_ROWS = {"sample": 250_000, "full": 1_500_000}
#: Largest remainder taken with a top-k (a bounded buffer per task); more is numbered instead.
TOP_K_MAX_ROWS = 100_000
#: Compressed bytes of the dump for each raw CSV file.  Quoted fields may span lines, so one task has to
#: read a whole file.
PART_BYTES = 16 << 20


class MissingColumnsError(ValueError):
    """The dump header lacks needed columns; the message names all of them."""


class EmptyDumpError(ValueError):
    """The dump file holds no header and no rows."""


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the dump: tab-separated, header first, ``"`` quoting with doubled quotes.

    Quoted fields may span lines; invalid UTF-8 bytes become U+FFFD.  An empty
    file is an error.  Every field is read as text.
    """
    df = (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if not df.columns:
        raise EmptyDumpError(f"dump {path} is empty")
    return df


def project_source_columns(dump: DataFrame) -> DataFrame:
    """Keep the 36 needed columns by header name, renamed to raw names; extras are ignored.

    Fails with one error naming every missing column.  Fields are copied
    verbatim; a missing field of a short row reads as NULL.
    """
    missing = [name for name, _ in NEEDED_DUMP_COLUMNS if name not in dump.columns]
    if missing:
        raise MissingColumnsError("dump is missing columns: " + ", ".join(missing))
    return dump.select(*[F.col(f"`{name}`").alias(raw) for name, raw in NEEDED_DUMP_COLUMNS])


def head_sample(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a dump read (one file, read in order by one task)."""
    if not isinstance(n, int) or isinstance(n, bool) or n <= 0:
        raise ValueError(f"row cap must be a positive integer, got {n!r}")
    return df.limit(n)


def head_in_file_order(records: DataFrame, n: int, file_col: str = "source_file", line_col: str = "line_no") -> DataFrame:
    """The first ``n`` records in file order (file name, then line), without a global sort.

    Per-file row counts (one row per file) locate the file where the cut
    falls; files before it are kept whole by a filter, and only that file is
    ordered by line to take its remaining rows.  Copies of one record are
    identical, so which copies straddle the cut does not matter.
    """
    if not isinstance(n, int) or isinstance(n, bool) or n <= 0:
        raise ValueError(f"row cap must be a positive integer, got {n!r}")
    per_file = records.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"))
    upto = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        per_file.withColumn("_through", F.sum("_rows").over(upto))
        .where(F.col("_through") >= n)
        .orderBy(file_col)
        .select(file_col, (F.lit(n) - (F.col("_through") - F.col("_rows"))).alias("_take"))
        .head()
    )
    if cut is None:
        return records
    cut_file, take = cut[0], int(cut[1])
    before = records.where(F.col(file_col) < F.lit(cut_file))
    in_file = records.where(F.col(file_col) == F.lit(cut_file))
    if take <= TOP_K_MAX_ROWS:
        inside = in_file.orderBy(F.col(line_col)).limit(take)
    else:
        # A large remainder is numbered by a distributed sort instead of one task's top-k buffer.
        numbered = with_dense_id(in_file, [F.col(line_col).asc()], "_pos")
        inside = numbered.where(F.col("_pos") <= take).drop("_pos")
    return before.unionByName(inside)


def write_raw_csv(df: DataFrame, path: str, overwrite: bool = False, partitions: int | None = None) -> None:
    """Write raw rows as UTF-8 comma CSV with header, minimal quoting and LF line ends.

    Existing output is kept unless ``overwrite``.  Text is written verbatim:
    no trimming, empty fields stay empty.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    (
        df.repartition(n)
        .write.mode("overwrite" if overwrite else "ignore")
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def raw_location(root: str, dataset: str, mode: str) -> str:
    """Folder of the raw CSV files of a dataset and mode."""
    return f"{root.rstrip('/')}/raw/{dataset}/{mode}/processing"


def _parts(spark: SparkSession, dump_path: str) -> int:
    """Number of raw files for a dump: at least one per core, more for a large dump."""
    size = spark.read.format("binaryFile").load(dump_path).agg(F.sum("length")).head()[0]
    return max(spark.sparkContext.defaultParallelism, -(-size // PART_BYTES))


def ingest_dump(
    spark: SparkSession,
    dump_path: str,
    root: str,
    dataset: str = "food_catalog",
    mode: str = "full",
    max_rows: int | None = None,
    overwrite: bool = False,
    numbered: bool = False,
) -> str:
    """Dump to raw folder: read, project, optionally cap in file order, write.  Returns the folder.

    ``numbered`` adds each record's number in the dump as the last column, so that its order
    survives the spread over many files.
    """
    if mode not in MODE_ROWS:
        raise ValueError(f"mode must be one of {tuple(MODE_ROWS)}, got {mode!r}")
    rows = project_source_columns(read_dump(spark, dump_path))
    if max_rows is not None:
        rows = head_sample(rows, max_rows)
    if numbered:
        rows = rows.withColumn(SOURCE_LINE, F.monotonically_increasing_id() + 1)
    target = raw_location(root, dataset, mode)
    write_raw_csv(rows, target, overwrite=overwrite, partitions=_parts(spark, dump_path))
    return target




#: Reference SQL (DuckDB): the first 250,000 records in file order (mode 'sample').
SAMPLE_DUMP_HEAD_SQL = "SELECT * FROM food_records ORDER BY source_file, line_no LIMIT 250000"
