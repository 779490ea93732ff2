"""Benchmark passages in training documents, found by winnowing.

Both sides are cut into overlapping k-grams of words, and of every window of k-grams
the one with the smallest hash is kept.  Any shared span of at least window + k - 1
words then shares a kept fingerprint, so joining the few fingerprints finds every
document that can hold a passage.  In those documents each hit is extended: every span
as long as a benchmark window is compared, and the words inside equal ones are marked.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import scratch_path

#: Consecutive item words that make a leak; a shorter item counts as a whole.
WINDOW_WORDS = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z folded to a-z; null has none."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` many times."""
    return F.transform(F.array(value), body)[0]


def _grams(hashes: Column, length: int) -> Column:
    """Hash of every run of ``length`` words; empty if there are fewer."""
    last = F.size(hashes) - length
    gram = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), gram)).otherwise(F.array().cast("array<bigint>"))


def fingerprints(text: Column, span: int) -> Column:
    """Winnowed k-gram hashes such that texts sharing ``span`` words share one of them."""
    k = (span + 1) // 2
    window = span - k + 1

    def winnow(grams: Column) -> Column:
        lowest = lambda i: F.least(*[F.get(grams, i + j) for j in range(window)]) if window > 1 else F.get(grams, i)
        last = F.size(grams) - window
        return F.when(last >= 0, F.array_distinct(F.transform(F.sequence(F.lit(0), last), lowest)))

    hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    return _bind(_bind(_bind(words_of(text), hashes), lambda h: _grams(h, k)), winnow)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_key, hit_words, items) of the documents that hold a benchmark window.

    Positions count words from 0 and are distinct and sorted; items are distinct.  Rows
    with the same id and text give one row.  Items without words match nothing.
    """
    items = _stored(
        benchmark.select("item_id", "text", F.size(words_of(F.col("text"))).alias("n")).where("n > 0")
        .select("item_id", "text", F.least("n", F.lit(window)).alias("span")), "benchmark-items",
    )
    spans = sorted(r.span for r in items.select("span").distinct().collect())  # at most `window` numbers
    found = None
    for span in spans:
        own = items.where(F.col("span") == span)
        marks = _stored(own.select(F.explode(fingerprints(F.col("text"), span)).alias("mark")).distinct(), "benchmark-marks")
        hit = docs.select("doc_id", F.explode(fingerprints(F.col("text"), span)).alias("mark")).join(marks, "mark", "left_semi")
        found = hit.select("doc_id") if found is None else found.unionByName(hit.select("doc_id"))
    if found is None:
        found = docs.select("doc_id").limit(0)
    suspects = _stored(found.distinct().withColumnRenamed("doc_id", "__id"), "benchmark-suspects")
    suspects = docs.select("doc_id", "text").join(suspects, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi").distinct()

    hits = None
    for span in spans:
        grams = lambda text: _bind(_bind(words_of(text), lambda w: F.transform(w, lambda x: F.xxhash64(x))), lambda h: _grams(h, span))
        own = items.where(F.col("span") == span)
        leaks = _stored(own.select("item_id", F.explode(grams(F.col("text"))).alias("gram")).distinct(), "benchmark-grams")
        at = suspects.select("doc_id", "text", F.posexplode(grams(F.col("text"))).alias("start", "gram"))
        at = at.select("doc_id", F.xxhash64("text").alias("text_key"), "start", "gram").join(leaks, "gram")
        at = at.select("doc_id", "text_key", "start", "item_id", F.lit(span).alias("span"))
        hits = at if hits is None else hits.unionByName(at)
    if hits is None:
        hits = suspects.selectExpr("doc_id", "xxhash64(text) AS text_key", "0 AS start", "0L AS item_id", "0 AS span").limit(0)
    words = hits.select("doc_id", "text_key", F.explode(F.sequence("start", F.col("start") + F.col("span") - 1)).alias("word"))
    words = words.distinct().groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("word")).alias("hit_words"))
    named = hits.select("doc_id", "text_key", "item_id").distinct().groupBy("doc_id", "text_key")
    named = named.agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("items"))
    return words.alias("w").join(
        named.alias("n"), F.expr("w.doc_id <=> n.doc_id AND w.text_key = n.text_key")
    ).select("w.doc_id", "w.text_key", "hit_words", "items")


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that hold no benchmark window."""
    hits = _stored(benchmark_hits(docs, benchmark, window), "benchmark-hits")
    hits = hits.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    return docs.join(hits, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__key")), "left_anti")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of how many items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    hits = _stored(benchmark_hits(docs, spark.read.parquet(f"{tables}/benchmark.parquet")), "benchmark-hits")
    hits = hits.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "hit_words", "items")
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return sizes.join(
        hits, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")), "left"
    ).select(
        "doc_id", "n_words", F.when(F.col("hit_words").isNull(), F.lit(0).cast("long")).otherwise(n_hit).alias("n_hit"),
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )
