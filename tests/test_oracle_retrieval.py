"""Retrieval jobs against brute-force DuckDB SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.plans import retrieval
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("retrieve_tables", jobs.retrieve_tables, retrieval.RETRIEVE_TABLES_SQL),
    ("retrieve_columns", jobs.retrieve_columns, retrieval.RETRIEVE_COLUMNS_SQL),
    ("retrieve_past_questions", jobs.retrieve_past_questions, retrieval.RETRIEVE_PAST_QUESTIONS_SQL),
    ("retrieve_sql_pairs", jobs.retrieve_sql_pairs, retrieval.RETRIEVE_SQL_PAIRS_SQL),
    ("retrieve_instructions", jobs.retrieve_instructions, retrieval.RETRIEVE_INSTRUCTIONS_SQL),
    ("similarity_top_k", jobs.similarity_top_k, retrieval.SIMILARITY_TOP_K_SQL),
    ("embedding_quality_report", jobs.embedding_quality_report, retrieval.EMBEDDING_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_retrieval_matches_brute_force(request, spark, name, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
