"""Mixing corpus sources to target weights with a hierarchical token budget.

Weights run down a domain - language - source tree.  A node that has fewer tokens than
its share passes the shortage to its siblings first; only what a whole family can't
fill reaches the family's own siblings.  Each source then takes a prefix of its
documents from a seeded order, epoch after epoch, until its budget is full.  Everything
runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import scratch_path

#: How often a document may be repeated to fill a budget.
MAX_EPOCHS = 4
#: Parts a source's seeded order is cut into; only the part where a budget ends is sorted.
SLICES = 4_096


def _share_out(children: DataFrame, parents: DataFrame | None, path: list[str], total: float) -> DataFrame:
    """Give each child its share of the parent's budget, at most its capacity.

    With siblings ordered by capacity per weight, the first ones fill up.  The level of
    the others is the budget that remains over the weight that remains.
    """
    above = path[:-1]
    rows = children.withColumn("pot", F.lit(float(total)))
    if parents is not None:
        rows = children.join(parents.select(*above, F.col("budget").alias("pot")), above)
    family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
    fill = F.col("capacity") / F.col("weight")
    before = family.orderBy(fill, path[-1]).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    level = (F.col("pot") - earlier("capacity")) / (F.sum("weight").over(family) - earlier("weight"))
    rows = rows.withColumn("fill", fill).withColumn("level", level)
    first_open = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", path[-1], "level"))).over(family)
    budget = F.coalesce(F.least("capacity", first_open["level"] * F.col("weight")), "capacity")
    return rows.select(*path, "weight", "capacity", budget.alias("budget"))


def leaf_budgets(leaves: DataFrame, path: list[str], total: float) -> DataFrame:
    """``leaves`` (``path`` columns without nulls, weight > 0, capacity) with their token ``budget``.

    A family weighs as much as its leaves together.  If all capacity is below ``total``,
    every leaf gets its capacity.
    """
    level = None
    for depth in range(1, len(path) + 1):
        nodes = leaves.groupBy(*path[:depth]).agg(F.sum("weight").alias("weight"), F.sum("capacity").alias("capacity"))
        level = _share_out(nodes, level, path[:depth], total)
    return level


def mix_sources(docs: DataFrame, seed: int = 1, max_epochs: int = MAX_EPOCHS, weights: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, source) that a mixture of the same size uses.

    Sources with a tenth of all words or more form the domain ``major``, the others
    ``minor``.  A source and language weighs the square root of its words, which lifts
    small ones, unless ``weights`` (lang, source, weight) names the target weights; sources
    that it leaves out, or gives no positive weight, are then unused, and repeated entries
    add up.  The budget is the number of words of the whole input.  Adds ``epochs``,
    how often the whole document is used, and ``last_words``, how many of its first words
    the unfinished last epoch takes.  Unused documents and those without words are left
    out, and every repeated row counts.  A null language or source is a group of its own.  Columns of those two names are replaced.
    """
    kept = [f"`{name}`" for name in docs.columns if name not in ("epochs", "last_words")]
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    leaf = ["__domain", "__lang", "__source"]
    name = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("none"))
    turn = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.withColumns({"__words": words.cast("long"), "__lang": name("lang"), "__source": name("source"), "__turn": turn})
    slim = rows.select("__lang", "__source", "__words", "__turn", F.pmod("__turn", F.lit(SLICES)).alias("__slice")).where("__words > 0")
    path = scratch_path(docs.sparkSession, "mixture-slices")
    slim.groupBy("__lang", "__source", "__slice").agg(F.sum("__words").alias("words")).write.parquet(path)
    slices = docs.sparkSession.read.parquet(path)

    total = slices.agg(F.sum("words")).head()[0] or 0
    sources = slices.groupBy("__source").agg(F.sum("words").alias("all"))
    domain = F.when(F.col("all") >= 0.1 * total, "major").otherwise("minor")
    leaves = slices.groupBy("__lang", "__source").agg(F.sum("words").alias("words"))
    leaves = leaves.join(sources.select("__source", domain.alias("__domain")), "__source").withColumns(
        {"weight": F.sqrt("words"), "capacity": (F.col("words") * max_epochs).cast("double")}
    )
    if weights is not None:
        given = weights.groupBy(name("lang").alias("__lang"), name("source").alias("__source")).agg(F.sum("weight").cast("double").alias("weight"))
        leaves = leaves.drop("weight").join(given.where("weight > 0 AND NOT isnan(weight)"), ["__lang", "__source"])
    budgets = leaf_budgets(leaves, leaf, total).join(leaves.select(*leaf, "words"), leaf).select(
        "__lang", "__source", F.floor(F.col("budget") / F.col("words")).alias("__epochs"),
        F.floor(F.col("budget") % F.col("words")).alias("__rest"),
    )
    before = Window.partitionBy("__lang", "__source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("__before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    path = scratch_path(docs.sparkSession, "mixture-plan")
    starts.join(budgets, ["__lang", "__source"]).select(
        "__lang", "__source", "__slice", "__epochs", (F.col("__rest") - F.col("__before")).alias("__left"), "words"
    ).write.parquet(path)
    plan = docs.sparkSession.read.parquet(path)

    rows = rows.where("__words > 0").withColumn("__slice", F.pmod("__turn", F.lit(SLICES)))
    leaf_epochs = plan.groupBy("__lang", "__source").agg(F.first("__epochs").alias("__epochs"), F.max(F.when(F.col("__left") > 0, F.col("__slice"))).alias("__edge"), F.min(F.when(F.col("__left") > 0, F.col("__left"))).alias("__left"))
    # Written, so that the planner knows how small it is and does not shuffle the documents for the join.
    path = scratch_path(docs.sparkSession, "mixture-leaves")
    leaf_epochs.write.parquet(path)
    rows = rows.join(docs.sparkSession.read.parquet(path), ["__lang", "__source"])
    order = Window.partitionBy("__lang", "__source").orderBy("__turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col("__left") - F.coalesce(F.sum("__words").over(order), F.lit(0))
    edge = rows.where("__slice = __edge").withColumn("__last", F.greatest(F.lit(0), F.least("__words", taken)))
    others = rows.where("__edge IS NULL OR __slice <> __edge").withColumn("__last", F.when(F.col("__slice") < F.col("__edge"), F.col("__words")).otherwise(0))
    return (
        others.unionByName(edge)
        .select(*kept, F.col("__epochs").alias("epochs"), F.col("__last").cast("long").alias("last_words"))
        .where("epochs > 0 OR last_words > 0")
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents a rebalanced corpus of the same size uses, and how often."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix_sources(docs).drop("text")
