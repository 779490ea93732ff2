"""Spelling variants: words one edit apart, and the usual form of each.

Each word makes all words that lack one of its letters or have another letter in one
place.  Most of these don't exist.  Bloom filters over the vocabulary, one for each word
length and cut into 64-bit blocks, name the few that may; only those are shuffled, to a join
with the vocabulary that settles them.  Words with an added letter are found from their own
side.  The filters are broadcast in passes of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import mix
from larder.session import scratch_path, ship_package

#: Filter bits a word takes, how many of them it sets, and 64-bit blocks broadcast at once.
WORD_BITS, SET_BITS, PASS_BLOCKS = 24, 5, 1 << 22
#: Edited words probed at once.
_PROBES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_MULTIPLIER, -1, 1 << 64))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of each length: their rows, and a matrix of their code points."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        points = np.frombuffer("".join([texts[row] for row in rows]).encode("utf-32-le"), np.uint32)
        yield rows, points.reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, _MULTIPLIER, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _place(hashes: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hashed word in the filter of its length, and the bits that it sets there."""
    hashes = mix(hashes)
    bits = np.zeros(hashes.shape, np.uint64)
    for k in range(SET_BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return first + ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _edits(points: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Place of an edit, whether it deletes, and per word the hashes of its results and which to probe.

    A replacement has a column for each letter, of which only those greater than the old one count.
    """
    powers, wide = _powers(points.shape[1]), points.astype(np.uint64)
    parts = wide * powers
    whole = parts.sum(axis=1, dtype=np.uint64)
    before = np.zeros(len(points), np.uint64)
    for i in range(points.shape[1]):
        after = whole - before - parts[:, i]
        if points.shape[1] > 1:
            # In a run of equal letters only the first is deleted.
            yield i, True, (before + after * _INVERSE)[:, None], (points[:, i] != points[:, i - 1])[:, None] if i else np.ones((len(points), 1), bool)
        yield i, False, (before + after)[:, None] + letters.astype(np.uint64) * powers[i], letters > points[:, i, None]
        before += parts[:, i]


def _edited(points: np.ndarray, place: int, letter: np.ndarray | None) -> list[str]:
    """Words with the letter at ``place`` deleted or replaced."""
    if letter is None:
        points = np.delete(points, place, axis=1)
    else:
        points = points.copy()
        points[:, place] = letter
    text, length = points.tobytes().decode("utf-32-le"), points.shape[1]
    return [text[at : at + length] for at in range(0, len(text), length)]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words of ``vocabulary`` (word, n) one edit apart, in both orders.

    An edit adds, drops or replaces one code point.  Words are different and not empty.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)
    sizes = {r.length: r.words for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct()
    letters = np.array(sorted(ord(r.letter) for r in letters.collect()), np.uint32)  # at most all of Unicode
    blocks = {length: -(-words * WORD_BITS // 64) for length, words in sorted(sizes.items())}
    firsts = dict(zip(blocks, np.cumsum([0, *blocks.values()]).tolist()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _by_length(batch["word"]):
                length = points.shape[1]
                block, bits = _place((points * _powers(length)).sum(axis=1, dtype=np.uint64), firsts[length], blocks[length])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    found = []
    placed = vocabulary.select("word").mapInArrow(place, "block bigint, bits bigint")
    for start in range(0, sum(blocks.values()), PASS_BLOCKS):
        full = placed.where(F.col("block").between(start, start + PASS_BLOCKS - 1)).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(min(PASS_BLOCKS, sum(blocks.values()) - start), np.uint64)
        table[full["block"].to_numpy() - start] = full["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(table)

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, start=start) -> Iterator[pa.RecordBatch]:
            table = shared.value
            for batch in batches:
                for rows, points in _by_length(batch["word"]):
                    step = max(1, _PROBES // len(letters))
                    for at in range(0, len(rows), step):
                        some = points[at : at + step]
                        sources, made = [], []
                        for i, deleted, hashes, asked in _edits(some, letters):
                            length = points.shape[1] - deleted
                            if length not in blocks or firsts[length] >= start + len(table) or firsts[length] + blocks[length] <= start:
                                continue
                            block, bits = _place(hashes, firsts[length] - start, blocks[length])
                            inside = asked & (block >= 0) & (block < len(table))
                            row, column = np.nonzero(inside & (table[np.where(inside, block, 0)] & bits == bits))
                            sources.append(rows[at + row])
                            made += _edited(some[row], i, None if deleted else letters[column])
                        if made:
                            source = pa.array(np.concatenate(sources))
                            yield pa.RecordBatch.from_arrays([batch["word"].take(source), batch["n"].take(source), pa.array(made)], ["word", "n", "near"])

        found.append(vocabulary.select("word", "n").mapInArrow(probe, "word string, n bigint, near string"))
    if not found:
        return vocabulary.selectExpr("word", "n", "word AS near", "n AS near_n")
    exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = _stored(reduce(DataFrame.unionByName, found).join(exact, "near"), "spelling-pairs")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "n", "near", "near_n").unionByName(back)


def group_spellings(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every different ``word`` of enough letters and occurrences.

    Input: a row for each occurrence; null counts as no word, other columns play no role.
    ``n`` counts occurrences and ``n_near`` the words one edit away.  ``form`` is the most frequent of these,
    the first in code-point order among equals, if it occurs at least ``times`` as often as the
    word; else null.  ``root`` follows the forms to the last.
    """
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = _stored(counts.where(F.col("n") >= least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    linked = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= times * F.col("n")
    linked = _stored(linked.select(
        "word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ), "spelling-forms")

    # Each form is several times as frequent as its word, so chains are short; every step doubles their reach.
    roots = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = _stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return vocabulary.join(linked, "word", "left").join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"
    )
