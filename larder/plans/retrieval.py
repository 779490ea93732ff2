"""Question retrieval over the catalog's embedded descriptions.

Five presets match the question assistant's retrieval steps: table and
column descriptions (top 10 and top 100), near-copy past questions (cosine of
at least 0.9), and question-and-query examples and instructions (at least
0.7, at most 10).  Vectors that are NULL, of the wrong length or all zeros
take no part; ``embedding_quality_report`` counts them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.vectors import EMBEDDING_DIM, is_usable_vector, is_zero_vector
from larder.operators.similarity import approx_cosine_top_k, cosine_best_by_kind, cosine_top_k
from larder.operators.skew import split_hot_join

KINDS = ("table", "column", "past_question", "sql_pair", "instruction")

#: Retrieval presets: item kind -> (k, threshold).
PRESETS = {
    "tables": ("table", 10, None),
    "columns": ("column", 100, None),
    "past_questions": ("past_question", None, 0.9),
    "sql_pairs": ("sql_pair", 10, 0.7),
    "instructions": ("instruction", 10, 0.7),
}


def usable_questions(questions: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    return questions.where(is_usable_vector("embedding", dim)).select("question_id", "embedding")


def usable_items(items: DataFrame, kinds: Iterable[str] | None = None, dim: int = EMBEDDING_DIM) -> DataFrame:
    chosen = items if kinds is None else items.where(F.col("kind").isin(*list(kinds)))
    return chosen.where(is_usable_vector("embedding", dim)).select("item_id", "embedding")


def similarity_top_k(
    questions: DataFrame,
    items: DataFrame,
    kinds: Iterable[str] | None = None,
    k: int | None = 10,
    threshold: float | None = None,
) -> DataFrame:
    """For each question, its ``k`` most similar items of ``kinds``, optionally above ``threshold``."""
    return cosine_top_k(usable_questions(questions), usable_items(items, kinds), k=k, threshold=threshold)


def approx_similarity_top_k(
    questions: DataFrame,
    items: DataFrame,
    kinds: Iterable[str] | None = None,
    k: int = 10,
    threshold: float | None = None,
    candidates_per_k: int = 8,
) -> DataFrame:
    """Near-best ``k`` items per question from a cluster index; scores are exact cosines.

    """
    return approx_cosine_top_k(
        usable_questions(questions), usable_items(items, kinds), k=k, threshold=threshold,
        candidates_per_k=candidates_per_k,
    )


def retrieve(questions: DataFrame, items: DataFrame, preset: str) -> DataFrame:
    """One of the assistant's retrieval presets (see ``PRESETS``)."""
    kind, k, threshold = PRESETS[preset]
    return similarity_top_k(questions, items, [kind], k, threshold)


def assistant_context(questions: DataFrame, items: DataFrame) -> DataFrame:
    """Everything the assistant is told about each question: a list of item ids per preset, best first.

    All presets are answered in one scan of the items.  Questions without finds, or without a usable
    vector, have empty lists.  ``context_chars`` is the length of all listed items together.
    """
    usable = items.where(is_usable_vector("embedding", EMBEDDING_DIM))
    found = cosine_best_by_kind(usable_questions(questions), usable, {kind: (k, least) for kind, k, least in PRESETS.values()})
    # The join below reads the finds several times; their search runs once.
    found = found.checkpoint(eager=True)
    # Some items, such as the main tables, belong to very many questions.
    sizes = items.select("item_id", F.char_length("content").alias("chars"))
    found = split_hot_join(found, sizes, ["item_id"], spread="question_id")

    def ids(kind: str) -> Column:
        ranked = F.collect_list(F.when(F.col("kind") == kind, F.struct("rank", "item_id")))
        return F.transform(F.sort_array(ranked), lambda x: x.item_id)

    lists = {f"{name.removesuffix('s')}_ids": ids(kind) for name, (kind, _, _) in PRESETS.items()}
    context = found.groupBy("question_id").agg(*[made.alias(name) for name, made in lists.items()], F.sum("chars").alias("chars"))
    none = F.array().cast("array<bigint>")
    return questions.select("question_id").join(context, "question_id", "left").select(
        "question_id", *[F.coalesce(name, none).alias(name) for name in lists],
        F.coalesce("chars", F.lit(0)).cast("bigint").alias("context_chars"),
    )


def embedding_quality_report(items: DataFrame, questions: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Null, wrong-length and all-zero vectors per table and kind, and the usable rest."""
    def report(df: DataFrame, source: str, kind) -> DataFrame:
        v = F.col("embedding")
        wrong = v.isNotNull() & (F.size(v) != dim)
        zero = v.isNotNull() & (F.size(v) == dim) & is_zero_vector(v)
        return df.groupBy(kind.alias("kind")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(v.isNull()).alias("null_vectors"),
            F.count_if(wrong).alias("wrong_length"),
            F.count_if(zero).alias("zero_vectors"),
        ).select(F.lit(source).alias("source"), "kind", "rows", "null_vectors", "wrong_length", "zero_vectors")

    both = report(items, "catalog_vectors", F.col("kind")).unionByName(
        report(questions, "user_questions", F.lit("question"))
    )
    usable = F.col("rows") - F.col("null_vectors") - F.col("wrong_length") - F.col("zero_vectors")
    return both.withColumn("usable", usable.cast("bigint"))


# Reference SQL (DuckDB) over ``catalog_vectors`` and ``user_questions``.

_USABLE = (
    "embedding IS NOT NULL AND len(embedding) = 1024 "
    "AND list_bool_or(list_transform(embedding, lambda x: x <> 0))"
)


def _retrieval_sql(kinds: list[str] | None, k: int | None, threshold: float | None) -> str:
    kind_filter = "" if kinds is None else "AND kind IN (" + ", ".join(f"'{x}'" for x in kinds) + ")"
    conds = []
    if k is not None:
        conds.append(f"rank <= {k}")
    if threshold is not None:
        conds.append(f"score >= {threshold}")
    return f"""
SELECT question_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT question_id, item_id, score,
         row_number() OVER (PARTITION BY question_id ORDER BY score DESC, item_id) AS rank
  FROM (
    SELECT q.question_id, i.item_id,
           list_dot_product(q.embedding::DOUBLE[], i.embedding::DOUBLE[])
             / (sqrt(list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]))
                * sqrt(list_dot_product(i.embedding::DOUBLE[], i.embedding::DOUBLE[]))) AS score
    FROM (SELECT * FROM user_questions WHERE {_USABLE}) q,
         (SELECT * FROM catalog_vectors WHERE {_USABLE} {kind_filter}) i
    {"WHERE score >= " + str(threshold) if threshold is not None else ""}))
WHERE {" AND ".join(conds)}"""


#: retrieve_tables: top 10 table descriptions.
RETRIEVE_TABLES_SQL = _retrieval_sql(["table"], 10, None)
#: retrieve_columns: top 100 column descriptions.
RETRIEVE_COLUMNS_SQL = _retrieval_sql(["column"], 100, None)
#: retrieve_past_questions: past questions with cosine >= 0.9.
RETRIEVE_PAST_QUESTIONS_SQL = _retrieval_sql(["past_question"], None, 0.9)
#: retrieve_sql_pairs: up to 10 examples with cosine >= 0.7.
RETRIEVE_SQL_PAIRS_SQL = _retrieval_sql(["sql_pair"], 10, 0.7)
#: retrieve_instructions: up to 10 instructions with cosine >= 0.7.
RETRIEVE_INSTRUCTIONS_SQL = _retrieval_sql(["instruction"], 10, 0.7)
#: similarity_top_k: all kinds, k = 10, no threshold.
SIMILARITY_TOP_K_SQL = _retrieval_sql(None, 10, None)

#: embedding_quality_report.
EMBEDDING_QUALITY_REPORT_SQL = """
SELECT source, kind, rows, null_vectors, wrong_length, zero_vectors,
       rows - null_vectors - wrong_length - zero_vectors AS usable
FROM (
  SELECT 'catalog_vectors' AS source, kind, count(*) AS rows,
         count(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
         count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 1024) AS wrong_length,
         count(*) FILTER (WHERE len(embedding) = 1024
                          AND NOT list_bool_or(list_transform(embedding, lambda x: x <> 0))) AS zero_vectors
  FROM catalog_vectors GROUP BY kind
  UNION ALL
  SELECT 'user_questions', 'question', count(*),
         count(*) FILTER (WHERE embedding IS NULL),
         count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 1024),
         count(*) FILTER (WHERE len(embedding) = 1024
                          AND NOT list_bool_or(list_transform(embedding, lambda x: x <> 0)))
  FROM user_questions)"""
