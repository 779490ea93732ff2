"""Ranked search against scores of all documents by their written-out formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from larder.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_scores(docs, items, k):
    bags = [(i, Counter(TERM.findall((text or "").translate(FOLD)))) for i, text in docs if i is not None]
    total, length = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    held = Counter(term for _, b in bags for term in b)
    out = set()
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 75 + 25 * sum(bag.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t in TERM.findall((text or "").translate(FOLD)) if bag[t]
            )
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("pass_terms", [1 << 20, 60])
def test_best_documents_equal_full_scoring(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    made = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "ab_c", "X1"]
    texts = [" ".join(made.choices(words, weights=range(len(words), 0, -1), k=made.randrange(1, 60))) for _ in range(300)]
    docs = list(enumerate(texts + texts[:40] + [None, "", "?!", "w1 " * 3000])) + [(None, "w1 w2")]
    items = [(i, " ".join(made.choices(words, k=8))) for i in range(12)] + [(20, None), (21, "unknown"), (22, "W1 w1, w1")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS terms", "2 AS score").repartition(5)
    asked = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    got = ranked_search.search_documents(frame, asked, k=7).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == all_scores(docs, items, 7)
    assert ranked_search.search_documents(frame.limit(0), asked).count() == ranked_search.search_documents(frame, asked.limit(0)).count() == 0
