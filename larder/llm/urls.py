"""URL filter: explicit host and path rules, and boosted trees for every other address.

The trees see lexical features only: lengths, path depth, digit ratio, character
entropy, parameter count, how often addresses with the same host suffix are blocked for
their host, and how often addresses in the same section (the path's first part) are blocked
for their path.  A rule for one path says nothing about the rest of its host, nor one for a
host about the sections of others.  The trees learn only from addresses that a rule covers,
so they can block or allow the others; where neither statistic is known, nothing is blocked.  Everything runs as Spark SQL and Spark ML operations.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import scratch_path

#: Rules of a crawl: verdict for a host with all its subdomains, below a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Most labelled addresses the trees are fitted on.
SAMPLE_ROWS = 5_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["n_chars", "host_chars", "depth", "digit_share", "entropy", "parameters", "suffix_blocked", "suffix_seen",
            "section_blocked", "section_seen"]


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or a parent of it, and whose path starts its path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own_host, slash, own_path = rule.partition("/")
        fits.append(F.when(((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _lexical(rows: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return rows.withColumns({
        "n_chars": length, "host_chars": F.length("host").cast("double"), "depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "digit_share": count("[0-9]") / length, "entropy": entropy, "parameters": count("[?&][^=&#]+="),
        "suffix": F.substring_index("host", ".", -2), "section": F.regexp_extract("path", "^/([^/]*)/", 1),
    })


def judge_urls(pages: DataFrame, labelled: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``pages`` (url, host, path, ...) with ``blocked_by_trees``, learned from ``labelled`` (…, blocked 0/1, host_wide).

    Suffix statistics count all addresses whose label holds for the whole host, section statistics all others;
    the trees are fitted on at most ``rows`` addresses, picked by hash.  Without any, nothing is blocked.
    """
    spark = pages.sparkSession

    def shares(addresses: DataFrame, part: str) -> DataFrame:
        path = scratch_path(spark, f"url-{part}")
        _lexical(addresses).groupBy(part).agg(
            ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias(f"{part}_blocked"), F.log1p(F.count("*")).alias(f"{part}_seen")
        ).write.parquet(path)
        return spark.read.parquet(path)

    suffixes, sections = shares(labelled.where("host_wide"), "suffix"), shares(labelled.where("NOT host_wide"), "section")

    def featured(addresses: DataFrame) -> DataFrame:
        known = _lexical(addresses).join(suffixes, "suffix", "left").join(sections, "section", "left")
        known = known.fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0, "section_blocked": 0.5, "section_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    path = scratch_path(spark, "url-sample")
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(rows)
    featured(sample).select("features", F.col("blocked").cast("double").alias("label")).write.parquet(path)
    sample = spark.read.parquet(path)
    if sample.isEmpty():
        return pages.withColumn("blocked_by_trees", F.lit(False))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(sample)
    judged = model.transform(featured(pages)).withColumn(
        "blocked_by_trees", (F.col("prediction") == 1.0) & (F.col("suffix_seen") + F.col("section_seen") > 0)
    )
    return judged.select(*pages.columns, "blocked_by_trees")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its address; the trees judge what no rule covers."""
    url = F.col("url")
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), RULES))
    ruling = F.element_at(F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair]), F.col("rule"))
    host_wide = F.col("rule").isin([rule for rule in RULES if rule.partition("/")[2] == ""])
    labelled = pages.where("rule IS NOT NULL").withColumns({"blocked": (ruling == "block").cast("int"), "host_wide": host_wide})
    judged = judge_urls(pages, labelled)
    verdict = F.coalesce(ruling, F.when(F.col("blocked_by_trees"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
