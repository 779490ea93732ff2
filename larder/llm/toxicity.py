"""Toxicity by multiple-instance learning.

Labels exist for documents, not for sentences.  Every sentence gets a probability from
its words, and a document is toxic unless all of its sentences are clean:
``P(doc) = 1 - prod(1 - P(sentence))`` (noisy-or).  The word weights are fitted on
document labels through that formula and then point out the offending sentences.
A word also counts by its first four and five bytes, so that inflected and compound
forms of an insult share what is learned about their stem.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.labelled import SAMPLE_ROWS, add_columns, gather, held_out, labelled_sample, sigmoid
from larder.llm.words import PLAIN_WORDS, hash_spans, text_slices, tokenize

BUCKETS = 1 << 18
#: Documents and sentences from this probability on are toxic.
TOXIC_SCORE = 0.5

_STEMS = (4, 5)

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


def sentence_words(texts: pa.Array):
    """(feature buckets, first feature of each sentence, byte spans, UTF-8 bytes) of each text."""
    width = 1 + len(_STEMS)
    for _, data, offsets in text_slices(texts):
        tokens = tokenize(data, offsets, PLAIN_WORDS)
        features = [tokens.hashes]
        for length in _STEMS:
            stem_ends = np.minimum(tokens.ends, tokens.starts + length)
            features.append(hash_spans(data, tokens.starts, stem_ends) + np.uint64(length))
        buckets = (np.stack(features, axis=1).ravel() & np.uint64(BUCKETS - 1)).astype(np.int32)
        stops = np.cumsum(_STOPS[data], dtype=np.int64)
        sentence = stops[tokens.starts] if len(data) else tokens.starts
        for row, (first, last) in enumerate(zip(tokens.first[:-1], tokens.first[1:])):
            own = sentence[first:last]
            heads = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if last > first else np.zeros(0, np.int64)
            tails = np.append(heads[1:], last - first) - 1 if last > first else heads
            spans = (tokens.starts[first:last][heads] - offsets[row], tokens.ends[first:last][tails] - offsets[row])
            yield buckets[width * first : width * last], width * heads, spans, data[offsets[row] : offsets[row + 1]]


def fit_noisy_or(
    bags: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 12, batch: int = 128, rate: float = 0.3,
    l2: float = 1e-5,
) -> np.ndarray:
    """Word weights and, last, the sentence bias, from (word buckets, sentence starts, label) bags."""
    w, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    w[-1] = -6.0
    bags = [bag for bag in bags if len(bag[0])]
    order = np.random.default_rng(1)
    for _ in range(passes if bags else 0):
        shuffled = order.permutation(len(bags))
        for at in range(0, len(bags), batch):
            part = [bags[i] for i in shuffled[at : at + batch]]
            words = np.concatenate([b[0] for b in part])
            shift = np.cumsum([0] + [len(b[0]) for b in part[:-1]])
            heads = np.concatenate([b[1] + s for b, s in zip(part, shift)])
            docs = np.cumsum([0] + [len(b[1]) for b in part[:-1]])
            y = np.array([b[2] for b in part])
            p = np.clip(sigmoid(np.add.reduceat(w[words], heads) + w[-1]), 1e-12, 1 - 1e-9)
            clean = np.exp(np.add.reduceat(np.log1p(-p), docs))
            pull = np.where(y == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
            per_sentence = p * np.repeat(pull, np.diff(np.append(docs, len(heads))))
            per_word = np.repeat(per_sentence, np.diff(np.append(heads, len(words))))
            gradient = np.bincount(words, per_word, BUCKETS + 1) / len(part)
            gradient[-1] = per_sentence.sum() / len(part)
            gradient[:-1] -= l2 * w[:-1]
            seen += gradient**2
            w += rate * gradient / np.sqrt(seen)
    return w.astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights fitted on at most ``rows`` labelled documents; nothing is toxic without labels."""

    def encode(texts: pa.Array) -> list[bytes]:
        return [
            np.int32(len(heads)).tobytes() + heads.astype(np.int32).tobytes() + words.tobytes()
            for words, heads, _, _ in sentence_words(texts)
        ]

    bags = []
    for packed, y in gather(labelled_sample(docs, labels, "toxic", rows), encode):
        numbers = np.frombuffer(packed, np.int32)
        bags.append((numbers[numbers[0] + 1 :], numbers[1 : numbers[0] + 1].astype(np.int64), y))
    return fit_noisy_or(bags)


def score_toxicity(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``score`` and the ``offending`` sentences of every row, whole texts.

    A null or empty text scores 0.  ``offending`` lists (start in characters, score, text)
    of each sentence that is toxic by itself, in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        w = shared.value
        scores, found = [], []
        for words, heads, (starts, ends), data in sentence_words(texts):
            if not len(words):
                scores.append(0.0)
                found.append([])
                continue
            p = sigmoid(np.add.reduceat(w[words].astype(np.float64), heads) + w[-1])
            scores.append(float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())))
            found.append([
                {
                    "start": len(data[: starts[i]].tobytes().decode("utf-8", "replace")),
                    "score": float(p[i]),
                    "text": data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace"),
                }
                for i in np.flatnonzero(p >= TOXIC_SCORE)
            ])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("score", pa.float64()), ("text", pa.string())]))
        return {"score": pa.array(scores, pa.float64()), "offending": pa.array(found, kind)}

    schema = "score double, offending array<struct<start: bigint, score: double, text: string>>"
    return add_columns(docs, compute, schema, keep)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score, verdict and offending sentences of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    weights = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(docs, weights, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending",
    )
