"""Near-duplicate documents by one-permutation MinHash.

A document is its set of word shingles.  One hash permutation, cut into equal bins,
gives the whole signature; empty bins borrow from full ones in a fixed pseudo-random
order (optimal densification).  Bands of the signature name buckets, and documents
that share a bucket may be alike.  Instead of all pairs of a bucket, each member is
paired with the bucket's smallest member only (a star).  Pairs are confirmed on the
full sets.  Links that the stars can't show are then looked for between members of one
bucket whose documents are still in different components, so none is lost.

With 40 bands of 6 rows, a pair at the threshold of 0.8 misses every common bucket with
a chance of about 5 in a million; more similar pairs with less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.labelled import add_columns
from larder.llm.words import SPACED_WORDS, mix, sequence_hashes, text_slices, tokenize
from larder.session import scratch_path

BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
#: 64-bit words of the parity sketch; with twice as many, the JVM no longer compiles the join condition.
PARITY_WORDS = 16
#: Up to this many shingles the parities tell sets apart well enough.
SHARP_PARITIES = 1_000
#: Similarity is an exact percentage: 100 * shared >= PERCENT * union.
PERCENT = 80

_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_ODD = np.random.default_rng(8).integers(1, 1 << 62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, words: int):
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    for _, data, offsets in text_slices(texts):
        tokens = tokenize(data, offsets, SPACED_WORDS)
        for first, last in zip(tokens.first[:-1], tokens.first[1:]):
            n = min(words, last - first)
            yield np.unique(sequence_hashes(tokens.hashes[first:last], n) + np.uint64(n)) if n else tokens.hashes[:0]


def _node(shingles: np.ndarray) -> bytes:
    """128-bit name of a set, whatever document it comes from."""
    return b"".join(mix(shingles ^ np.uint64(seed)).sum(dtype=np.uint64).tobytes() for seed in (11, 13))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per bin of a non-empty sorted set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    heads = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    values, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[heads]], full[bins[heads]] = shingles[heads], True
    empty = np.flatnonzero(~full)
    if len(empty):
        values[empty] = values[_ORDER[empty, full[_ORDER[empty]].argmax(axis=1)]]
    return mix(values)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit; two sets differ in at least as many shingles as these differ in bits."""
    n = PARITY_WORDS * 64
    flips = np.bincount((shingles & np.uint64(n - 1)).astype(np.int64), minlength=n)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def sketch(shingles: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One bit of each signature value, then the parities."""
    bits = np.packbits(np.append(values & np.uint64(1), np.zeros(256 - BINS, np.uint64)).astype(np.uint8))
    return np.concatenate([bits.view(np.int64), parities(shingles)])


def digests(docs: DataFrame, words: int, keep: list[str]) -> DataFrame:
    """Per row: set size, 128-bit set digest, two sketches (one bit per bin, then parities), and its bucket names."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        sizes, nodes, sketches, buckets = [], [], [], []
        for shingles in shingle_sets(texts, words):
            sizes.append(len(shingles))
            if not len(shingles):
                nodes.append(None), sketches.append(None), buckets.append(None)
                continue
            nodes.append(_node(shingles))
            values = signature(shingles)
            sketches.append(sketch(shingles, values))
            buckets.append(mix((values.reshape(BANDS, ROWS) * _ODD).sum(axis=1, dtype=np.uint64) + _BAND).view(np.int64))
        longs = pa.list_(pa.int64())
        return {
            "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.binary()),
            "sketch": pa.array(sketches, longs), "buckets": pa.array(buckets, longs),
        }

    return add_columns(docs, compute, "n_shingles bigint, node binary, sketch array<bigint>, buckets array<bigint>", keep)


def _may_match(x: str, y: str) -> Column:
    """Whether set sizes and sketches leave room for a similarity at the threshold.

    Sets of n and m shingles that are 80 % alike differ in at most (n + m) / 9 of them, and
    so in no more parities.  This bound loses no pair, and is sharp up to about a thousand
    shingles.  Only longer sets are also told apart by the other sketch: each of its bits
    differs with a chance of at most (1 - 0.8) / 2.  Sets of that length fill nearly all bins
    on their own, and the margin is six standard deviations: a loss of under one in a million.
    """
    nx, ny = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differing = [F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(4 + PARITY_WORDS)]
    apart, flipped = sum(differing[:4]), sum(differing[4:])
    share = (1 - PERCENT / 100) / 2
    margin = 6 * (share * (1 - share) / BINS) ** 0.5
    return (
        (100 * F.least(nx, ny) >= PERCENT * F.greatest(nx, ny))
        & ((100 + PERCENT) * flipped <= (100 - PERCENT) * (nx + ny))
        & ((nx + ny <= 2 * SHARP_PARITIES) | (apart <= BINS * (share + margin)))
    )


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back, with a size the planner knows."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _confirmed(pairs: DataFrame, docs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The (a, b) node pairs whose full shingle sets are similar enough.

    Only texts of documents in a pair are read again, one for each set.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = _stored(docs.select("node", "doc_id", "n_shingles").join(nodes, "node", "left_semi"), "near-candidates")

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        sets = list(shingle_sets(column, words))
        nodes = [_node(s) if len(s) else None for s in sets]
        return {"node": pa.array(nodes, pa.binary()), "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))}

    chosen = texts.join(wanted.select(F.col("doc_id").alias("__id")), F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
    sets = add_columns(chosen, compute, "node binary, shingles array<bigint>", [])
    sets = sets.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])
    of = {x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in ("a", "b")}
    shared = F.size(F.array_intersect("a_set", "b_set"))
    alike = 100 * shared >= PERCENT * (F.size("a_set") + F.size("b_set") - shared)
    return pairs.join(of["b"], "b").join(of["a"], "a").where(alike).select("a", "b")


def near_duplicate_groups(texts: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``texts`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between documents whose
    sets of ``words``-word shingles are at least 80 % alike.  Words are split at white
    space, with A-Z folded to a-z.  A row without words is alone.  Rows without an id take
    part, and repeated rows count as copies.
    """
    texts = texts.select("doc_id", "text")
    rows = _stored(digests(texts, words, ["doc_id"]), "near-digests")
    docs = _stored(
        rows.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"), F.first("buckets").alias("buckets"),
        ), "near-documents",
    )
    members = docs.select(F.explode("buckets").alias("bucket"), "node")
    centres = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("a")).where("n > 1")
    shared = _stored(
        members.join(centres.select("bucket", "a"), "bucket"), "near-buckets"
    )
    facts = docs.select("node", "n_shingles", "sketch")
    stars = shared.where("node != a").select("a", F.col("node").alias("b")).distinct()
    stars = (
        stars.join(facts.withColumnRenamed("node", "b").alias("y"), "b")
        .join(facts.withColumnRenamed("node", "a").alias("x"), "a").where(_may_match("x", "y")).select("a", "b")
    )
    links = _stored(_confirmed(_stored(stars, "near-stars"), docs, texts, words), "near-links")
    groups = connected_components(links)

    placed = _stored(
        shared.select("bucket", "node").join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node")), "near-placed",
    )
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.count("*").alias("k"), F.max_by("component", "n").alias("main")).where("k > 1")
    mixed = _stored(
        placed.join(main.select("bucket", "main"), "bucket").join(docs.select("node", "n_shingles", "sketch", "buckets"), "node"),
        "near-mixed",
    )
    apart = (F.col("x.component") != F.col("y.component")) & (
        (F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    )
    # Two sets that share several buckets meet in each of them; only the first of these names the pair.
    first_meeting = F.array_intersect("x.buckets", "y.buckets")[0] == F.col("x.bucket")
    rest = (
        mixed.where("component != main").alias("x")
        .join(mixed.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & apart & _may_match("x", "y") & first_meeting)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    late = _stored(_confirmed(_stored(rest, "near-rest"), docs, texts, words), "near-late-links")
    if not late.isEmpty():
        groups = connected_components(links.unionByName(late))

    named = docs.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id")
    return rows.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; the smallest id of each is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), words=2)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
