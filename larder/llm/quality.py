"""Document quality: logistic regression on hashed word n-grams, fitted online with
follow-the-regularised-leader updates and scored as sparse dot products.

Tokens are words and runs of punctuation.  A token that repeats one of the two before
it counts as a repeat mark, so repetition is seen whatever word is repeated.  Each
document's n-gram counts are square-rooted and scaled to length one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.labelled import SAMPLE_ROWS, add_columns, gather, held_out, labelled_sample, sigmoid
from larder.llm.words import WORDS_AND_MARKS, mix, text_slices, tokenize

BUCKETS = 1 << 18
#: A document whose score is below this is of low quality.
KEEP_SCORE = 0.3

_REPEAT = np.uint64(0x5245504541544544)


def ngram_vectors(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bucket numbers, values) of each text; an empty text has none."""
    vectors = []
    for _, data, offsets in text_slices(texts):
        tokens = tokenize(data, offsets, WORDS_AND_MARKS)
        for first, last in zip(tokens.first[:-1], tokens.first[1:]):
            plain = tokens.hashes[first:last]
            words = plain.copy()
            words[1:][plain[1:] == plain[:-1]] = _REPEAT
            words[2:][plain[2:] == plain[:-2]] = _REPEAT
            pairs = mix(words[:-1] * np.uint64(3) + words[1:])
            grams = np.concatenate([words, pairs]) & np.uint64(BUCKETS - 1)
            buckets, counts = np.unique(grams.astype(np.int32), return_counts=True)
            vectors.append((buckets, np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)))
    return vectors


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    passes: int = 2,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.2,
    l2: float = 0.01,
) -> np.ndarray:
    """Bucket weights after ``passes`` over the examples; the last entry is the intercept."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for buckets, values, y in examples:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(z[at], n[at])
            gradient = (sigmoid(w @ x) - y) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(z, n).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights fitted on at most ``rows`` labelled documents; all zero when there are none."""

    def encode(texts: pa.Array) -> list[bytes]:
        return [b.tobytes() + v.tobytes() for b, v in ngram_vectors(texts)]

    examples = []
    for packed, y in gather(labelled_sample(docs, labels, "quality", rows), encode):
        half = len(packed) // 2
        examples.append((np.frombuffer(packed[:half], np.int32), np.frombuffer(packed[half:], np.float32), y))
    order = np.random.default_rng(1).permutation(len(examples))
    return fit_ftrl([examples[i] for i in order])


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1, higher is better) for every row, whole texts.

    A null or empty text scores by the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        w = shared.value
        sums = np.array([w[b] @ v + w[-1] for b, v in ngram_vectors(texts)], np.float64)
        return {"score": pa.array(sigmoid(sums))}

    return add_columns(docs, compute, "score double", keep)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and verdict of every document, fitted on the labels that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    weights = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, weights, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
