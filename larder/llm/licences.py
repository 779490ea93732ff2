"""Licence notices in documents: winnowed template fingerprints pick candidates, banded
alignment measures them.

Templates are cut into 3-word grams; of every three neighbouring grams the smallest hash
is indexed, so a shared run of five words always shares an indexed gram.  Where a
document holds one, template and text are aligned word by word within a narrow band
around that diagonal.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.llm.labelled import add_columns
from larder.llm.words import PLAIN_WORDS, sequence_hashes, text_slices, tokenize

#: Licence notices as they stand in published works, by SPDX name.
TEMPLATES = {
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
}
GRAM, WINDOW = 3, 3
#: Words by which a text may run ahead of or behind its template.
BAND = 8
#: Share of a template's words that must be found in order.
COVERAGE = 0.8


def _hashes(text: str) -> np.ndarray:
    _, data, offsets = next(text_slices(pa.array([text])))
    return tokenize(data, offsets, PLAIN_WORDS).hashes


def build_index(templates: dict[str, str]) -> tuple[dict[str, np.ndarray], dict[int, list[tuple[str, int]]]]:
    """Word hashes of each template, and its winnowed grams: hash to (template, word position)."""
    words, index = {}, defaultdict(list)
    for name, text in templates.items():
        words[name] = _hashes(text)
        grams = sequence_hashes(words[name], min(GRAM, len(words[name])))
        last = max(len(grams) - WINDOW + 1, 1)
        for at in {i + int(np.argmin(grams[i : i + WINDOW])) for i in range(last)} if len(grams) else ():
            index[int(grams[at])].append((name, at))
    return words, dict(index)


def align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most template words found in order near the diagonal ``text = template + shift``.

    Returns (words matched, first matched text word, last matched text word).
    """
    best = {d: (0, 0, -1) for d in range(-BAND, BAND + 1)}
    for i, word in enumerate(template):
        row, left = {}, (0, 0, -1)
        for d in range(-BAND, BAND + 1):
            j = i + shift + d
            options = [left, best.get(d + 1, (0, 0, -1))]
            if 0 <= j < len(text) and text[j] == word:
                n, first, _ = best[d]
                options.append((n + 1, first if n else j, j))
            left = row[d] = max(options, key=lambda o: (o[0], o[1] - o[2]))
        best = row
    return max(best.values(), key=lambda o: (o[0], o[1] - o[2]))


def find_licences(docs: DataFrame, keep: list[str], templates: dict[str, str] | None = None) -> DataFrame:
    """``keep`` columns and ``licences``: (name, coverage, start, end) of every notice in the whole text.

    Start and end count characters.  Notices are in text order; an empty or null text has
    none.  The template index is small and travels with the task.
    """
    words, index = build_index(templates or TEMPLATES)
    known = np.array(sorted(index), np.uint64)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        out = []
        for _, data, offsets in text_slices(texts):
            tokens = tokenize(data, offsets, PLAIN_WORDS)
            grams = sequence_hashes(tokens.hashes, GRAM)
            hits = np.flatnonzero(np.isin(grams, known))
            for row, (first, last) in enumerate(zip(tokens.first[:-1], tokens.first[1:])):
                found, done = [], {}
                own = tokens.hashes[first:last]
                for at in hits[np.searchsorted(hits, first) : np.searchsorted(hits, last - GRAM + 1)]:
                    for name, position in index[int(grams[at])]:
                        shift = int(at - first) - position
                        if shift - done.get(name, -1 << 60) <= BAND:
                            continue
                        n, start, end = align(words[name], own, shift)
                        if n >= COVERAGE * len(words[name]):
                            done[name] = shift
                            body = data[offsets[row] : offsets[row + 1]].tobytes()
                            spot = [int(x - offsets[row]) for x in (tokens.starts[first + start], tokens.ends[first + end])]
                            start, end = (len(body[:x].decode("utf-8", "replace")) for x in spot)
                            found.append({"name": name, "coverage": n / len(words[name]), "start": start, "end": end})
                out.append(sorted(found, key=lambda f: (f["start"], f["name"])))
        kind = pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        return {"licences": pa.array(out, kind)}

    return add_columns(docs, compute, "licences array<struct<name: string, coverage: double, start: bigint, end: bigint>>", keep)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document with their coverage and place."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"), ["doc_id"])
