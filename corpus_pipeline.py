"""Corpus preparation in five stages: toxicity, quality, near duplicates, benchmark leaks, source mixture.

Every stage takes (spark, docs, tables) and returns the documents it keeps, with the
columns of ``documents``; only the last adds columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontaminate import without_leaks
from larder.llm.mixture import mix_sources
from larder.llm.near_duplicates import near_duplicate_groups
from larder.llm.quality import KEEP_SCORE, fit_quality, score_quality
from larder.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity
from larder.session import scratch_path


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that no column name can clash with a score's."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    weights = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(_packed(docs), weights, ["row"]).where(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(_packed(docs), weights, ["row"]).where(F.col("score") >= KEEP_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group whose five-word shingles are 80 % alike.

    A missing id counts as smallest.  Rows that repeat an id with another text are documents of
    their own; of rows that repeat both, one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), words=5)
    path = scratch_path(spark, "kept-documents")
    groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("__key")).agg(F.count("*").alias("__n")).write.parquet(path)
    kept = spark.read.parquet(path)
    single = docs.join(kept.where("__n = 1"), key == F.col("__key"), "left_semi")
    repeated = docs.join(kept.where("__n > 1"), key == F.col("__key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of ten words of a benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of the rebalanced corpus, with how often each is used."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
