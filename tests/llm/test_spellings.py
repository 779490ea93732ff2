"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from larder.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared(words: list[str | None]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 4 and n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 3 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("pass_blocks", [1 << 22, 40])
def test_variants_equal_all_comparisons(spark, monkeypatch, pass_blocks):
    monkeypatch.setattr(spellings, "PASS_BLOCKS", pass_blocks)
    made = random.Random(3)
    words = ["".join(made.choices("abé\U0001f642", k=made.randrange(3, 8))) for _ in range(400)]
    words = [w for w in words for _ in range(made.choice([1, 2, 3, 7, 30, 100]))] + [None, "", "aaaa", "aaaa", "aaaaa", "aaaaa"]
    frame = spark.createDataFrame([(w,) for w in words], "word string").selectExpr("*", "1 AS n").repartition(3)
    got = spellings.group_spellings(frame, least_letters=4, least_count=2, times=3).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == compared(words)
    assert spellings.group_spellings(frame.limit(0)).count() == 0
