"""Nearest vectors against the products of every two vectors."""

from __future__ import annotations

import math
import random

from larder.llm import nearest


def expected(rows: list[tuple]) -> set[tuple]:
    whole = {}
    for i, e in rows:
        if i is not None and e and all(x is not None and math.isfinite(x) for x in e):
            v = [math.floor(1024 * x) for x in e]
            whole[i] = max(whole.get(i, v), v)
    out = set()
    for q in whole:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    return out


def found(spark, folder: str, rows: list[tuple]) -> list[tuple]:
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return [tuple(r) for r in nearest.nearest_embeddings(spark, folder).collect()]


def test_nearest_vectors_equal_all_products(spark, tmp_path):
    made = random.Random(2)
    rows = [(i, [made.gauss(0, 1) for _ in range(4)]) for i in range(700)]
    rows += [(i + 1000, rows[i][1]) for i in range(60)] + [rows[5]] * 40 + [(2001, [0.5, 0.5, 0.5, 0.5])] * 30  # ties and repeated rows
    rows += [(3000, None), (3100, [1.0, None, 0.0, 0.0]), (3200, [math.nan, 0.0, 0.0, 0.0]), (3300, [math.inf, 0.0, 0.0, 0.0]), (None, rows[0][1])]
    got = found(spark, str(tmp_path / "usual"), rows)
    assert len(got) == len(set(got)) and set(got) == expected(rows)

    large = [(i, [made.choice([1.0, -1.0]) * 2.0 ** made.randrange(10, 22), made.random(), 0.0, 3.0]) for i in range(90, 130)]
    assert set(found(spark, str(tmp_path / "large"), large)) == expected(large)
    few = [(0, [1.0, 0.0]), (7, [0.0, 2.0]), (8, [-1.0, 0.0])]
    assert set(found(spark, str(tmp_path / "few"), few)) == expected(few)
    assert found(spark, str(tmp_path / "none"), []) == []
