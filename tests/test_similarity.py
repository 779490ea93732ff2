"""Exact and approximate cosine retrieval against numpy brute force."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from larder import jobs
from larder.operators import similarity
from larder.operators.similarity import approx_cosine_top_k, cosine_top_k


def _frames(spark, queries, items):
    q = spark.createDataFrame(
        [(int(i), [float(x) for x in v]) for i, v in queries], "question_id bigint, embedding array<float>"
    )
    it = spark.createDataFrame(
        [(int(i), [float(x) for x in v]) for i, v in items], "item_id bigint, embedding array<float>"
    )
    return q, it


def _brute(queries, items, k=None, threshold=None):
    out = {}
    for qid, qv in queries:
        qv = np.asarray(qv, dtype=np.float32).astype(np.float64)
        scored = []
        for iid, iv in items:
            iv = np.asarray(iv, dtype=np.float32).astype(np.float64)
            s = float(qv @ iv / (np.linalg.norm(qv) * np.linalg.norm(iv)))
            if threshold is None or s >= threshold:
                scored.append((-s, iid, s))
        scored.sort()
        if k is not None:
            scored = scored[:k]
        for rank, (_, iid, s) in enumerate(scored, start=1):
            out[(qid, iid)] = (s, rank)
    return out


def _clustered(rng, n_topics, per_topic, dim, spread, centers=None):
    centers = rng.normal(size=(n_topics, dim)) if centers is None else centers
    rows = []
    for t in range(n_topics):
        for _ in range(per_topic):
            rows.append(centers[t] + spread * rng.normal(size=dim))
    return rows


@pytest.mark.parametrize("k,threshold", [(5, None), (None, 0.5), (3, 0.2)])
def test_exact_matches_brute_force_across_query_slices(spark, k, threshold):
    rng = np.random.default_rng(3)
    dim = 16
    items = list(enumerate(_clustered(rng, 6, 20, dim, 0.6), start=100))
    # Made-up odd rows for the test: an exact duplicate vector (tie broken by
    # item id) and a scaled copy, which must score the same.
    items.append((999, items[0][1]))
    items.append((1000, items[1][1] * 7.5))
    queries = list(enumerate(_clustered(rng, 6, 3, dim, 0.6), start=1))
    q, it = _frames(spark, queries, items)
    expected = _brute(queries, items, k, threshold)
    for budget in (1 << 30, 200):  # one broadcast slice, then slices of a few queries
        got = {(r.question_id, r.item_id): (r.score, r.rank)
               for r in cosine_top_k(q, it, k=k, threshold=threshold, dim=dim, max_broadcast_bytes=budget).collect()}
        assert set(got) == set(expected)
        for key, (s, rank) in expected.items():
            assert got[key][1] == rank and abs(got[key][0] - s) < 1e-9


def test_approximate_recall_and_high_score_guarantee(spark):
    rng = np.random.default_rng(11)
    dim = 24
    topics = rng.normal(size=(40, dim))
    items = list(enumerate(_clustered(rng, 40, 50, dim, 0.35, topics), start=1))
    # Made-up questions for the test: most near a topic, some far from all.
    queries = list(enumerate(_clustered(rng, 40, 2, dim, 0.35, topics) + _clustered(rng, 5, 1, dim, 0.1), start=10_000))
    q, it = _frames(spark, queries, items)
    exact = {(r.question_id, r.item_id): r.score for r in cosine_top_k(q, it, k=10, dim=dim).collect()}
    approx = {(r.question_id, r.item_id): r.score for r in approx_cosine_top_k(q, it, k=10, dim=dim).collect()}
    assert len(set(exact) & set(approx)) >= 0.9 * len(exact)
    loose = {(r.question_id, r.item_id) for r in approx_cosine_top_k(q, it, k=10, dim=dim, refine=False).collect()}
    assert len(set(exact) & loose) >= 0.5 * len(exact)
    for key, score in approx.items():
        assert abs(score - float(np.dot(
            np.asarray(dict(queries)[key[0]], np.float32).astype(float) / np.linalg.norm(np.asarray(dict(queries)[key[0]], np.float32).astype(float)),
            np.asarray(dict(items)[key[1]], np.float32).astype(float) / np.linalg.norm(np.asarray(dict(items)[key[1]], np.float32).astype(float)),
        ))) < 1e-6
    lean = {(r.question_id, r.item_id)
            for r in approx_cosine_top_k(q, it, k=10, dim=dim, candidates_per_k=1, refine=False).collect()}
    high = [key for key, s in exact.items() if s >= 0.9]
    assert high and all(key in lean for key in high)
    per_query = {}
    for qid, _ in approx:
        per_query[qid] = per_query.get(qid, 0) + 1
    assert max(per_query.values()) <= 10


def test_approximate_search_on_a_one_item_corpus(spark):
    # Made-up vectors for the test: one item, two questions.
    q, it = _frames(spark, [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0])], [(7, [1.0, 1.0, 0.0])])
    got = sorted((r.question_id, r.item_id, r.rank) for r in approx_cosine_top_k(q, it, k=3, dim=3).collect())
    assert got == [(1, 7, 1), (2, 7, 1)]


def test_approximate_equals_exact_on_a_small_corpus(spark):
    rng = np.random.default_rng(5)
    items = list(enumerate(_clustered(rng, 3, 10, 8, 0.3), start=1))
    queries = list(enumerate(_clustered(rng, 3, 2, 8, 0.3), start=500))
    q, it = _frames(spark, queries, items)
    exact = {(r.question_id, r.item_id, r.rank) for r in cosine_top_k(q, it, k=4, dim=8).collect()}
    assert {(r.question_id, r.item_id, r.rank) for r in approx_cosine_top_k(q, it, k=4, dim=8).collect()} == exact


def test_running_best_keeps_ties_in_order():
    best, made, rows = similarity._RunningBest(3, 4), np.random.default_rng(1), []
    for _ in range(20):
        found = made.integers(0, 3, 15), made.integers(0, 500, 15), np.round(made.random(15), 1)
        best.add(*found)
        rows += zip(*[x.tolist() for x in found])
    expected = [r for q in range(3) for r in sorted((q, -s, i) for p, i, s in rows if p == q)[:4]]
    assert [(q, -s, i) for q, i, s in zip(best.queries.tolist(), best.items.tolist(), best.scores.tolist())] == expected


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_context_lists_equal_the_single_retrievals(request, spark, which):
    folder = request.getfixturevalue(which)
    got = {r.question_id: r for r in jobs.assistant_context(spark, folder).collect()}
    assert set(got) == {r.question_id for r in spark.read.parquet(f"{folder}/user_questions.parquet").select("question_id").collect()}
    chars = {r.item_id: r.n for r in spark.read.parquet(f"{folder}/catalog_vectors.parquet").select("item_id", F.length("content").alias("n")).collect()}
    listed = dict.fromkeys(got, 0)
    for preset in ("tables", "columns", "past_questions", "sql_pairs", "instructions"):
        lists = {q: [] for q in got}
        for r in getattr(jobs, f"retrieve_{preset}")(spark, folder).orderBy("question_id", "rank").collect():
            lists[r.question_id].append(r.item_id)
            listed[r.question_id] += chars[r.item_id]
        assert {q: r[f"{preset[:-1]}_ids"] for q, r in got.items()} == lists
    assert {q: r.context_chars for q, r in got.items()} == listed


def test_many_questions_are_scored_in_slices_of_bounded_size(spark):
    questions = spark.range(9_000).withColumnRenamed("id", "question_id")
    slices = similarity._query_slices(questions, 9_000, 1024, similarity.DEFAULT_MAX_BROADCAST_BYTES)
    sizes = [part.count() for part in slices]
    assert sum(sizes) == 9_000 and max(sizes) * 1024 * 8 <= 32 << 20


def test_a_task_hands_over_its_finds_in_small_batches():
    made = np.random.default_rng(2)
    vectors = made.normal(size=(1_500, 8)).astype(np.float32)
    items = pa.RecordBatch.from_pydict({"item_id": np.arange(3_000), "embedding": list(made.normal(size=(3_000, 8))), "kind": ["a", "b"] * 1_500})
    batches = list(similarity._scorer(SimpleNamespace(value=(np.arange(1_500), vectors)), {"a": (5, None), "b": (None, 0.5)})([items]))
    found = pa.Table.from_batches(batches)
    assert max(len(b) for b, kind in ((b, b["kind"][0].as_py()) for b in batches) if kind == "a") <= 5 * similarity.BLOCK_QUERIES
    assert max(len(b) for b in batches) <= similarity.BLOCK_ITEMS * similarity.BLOCK_QUERIES
    assert found["kind"].to_pylist().count("a") == 5 * 1_500


def test_context_searches_the_items_once(spark, sf_tiny):
    plan = jobs.assistant_context(spark, sf_tiny)._jdf.queryExecution().toString()
    assert "MapIn" not in plan
