"""Batch cosine-similarity retrieval: for every query vector, its best items.

Exact search scores every (query, item) pair, but never as rows: item
partitions are scored in executor tasks against a broadcast slice of the
normalized query matrix, a bounded block of scores at a time.  A task keeps a
running best ``k`` per query and kind of item, so one scan serves several
kinds, each with its own limit and threshold; a pair below the ``k`` best so
far is dropped at once.  The final ranking is a ``row_number`` per query and
kind over what the tasks kept.

The broadcast slice holds at most ``max_broadcast_bytes`` of query vectors;
more queries are processed as several slices, one scoring pass each.  A task
holds that slice, one Arrow batch of items, a block of ``BLOCK_ITEMS`` times
``BLOCK_QUERIES`` scores, and ``k`` items for each query and kind.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.keys import with_dense_id
from larder.session import ship_package

#: Limit (or None) and least score (or None) for each kind of item.
Wanted = Mapping[str, tuple[int | None, float | None]]

PAIR_SCHEMA = "kind string, question_id bigint, item_id bigint, score double"
#: Items and queries of one matrix product inside a task.
BLOCK_ITEMS, BLOCK_QUERIES = 1024, 256
#: Upper bound on the broadcast query slice (vectors of at most float64 plus ids).  Every Python worker of an
#: executor holds its own copy, and the best items of each of its queries.
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20


def _unit_rows(vectors) -> np.ndarray:
    m = np.asarray(vectors, dtype=np.float64)
    norms = np.linalg.norm(m, axis=1)
    return m / norms[:, None]


class _RunningBest:
    """The best ``k`` items of each query so far, ties to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        #: Score that a further item must reach.
        self.floor = np.full(n_queries, -np.inf)
        self.queries, self.items, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, queries: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        queries, items, scores = (np.concatenate(x) for x in ((self.queries, queries), (self.items, items), (self.scores, scores)))
        order = np.lexsort((items, -scores, queries))
        queries = queries[order]
        place = np.arange(len(queries)) - np.searchsorted(queries, queries)
        kept = order[place < self.k]
        self.floor[queries[place == self.k - 1]] = scores[order[place == self.k - 1]]
        self.queries, self.items, self.scores = queries[place < self.k], items[kept], scores[kept]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows, in their own number type; missing values become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _query_vectors(queries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a slice of queries."""
    rows = queries.select("question_id", "embedding").toArrow()
    return rows["question_id"].to_numpy(), _matrix(rows["embedding"].combine_chunks())


def _pairs(kind: str, qids: np.ndarray, items: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"kind": pa.repeat(kind, len(qids)), "question_id": qids, "item_id": items, "score": scores})


def _scorer(broadcast, wanted: Wanted, probes=None):
    """Score batches of items (item_id, embedding, kind) against the broadcast queries.

    With ``probes`` (a broadcast boolean matrix, queries x clusters), each
    item is scored only against the queries that probe its cluster.  Scores are rounded to
    12 decimals: equal vectors can differ in the last bit between blocks, and must tie.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        qids, vectors = broadcast.value
        blocks = [slice(start, start + BLOCK_QUERIES) for start in range(0, len(qids), BLOCK_QUERIES)]
        best = {kind: [_RunningBest(len(qids[block]), k) for block in blocks] for kind, (k, _) in wanted.items() if k is not None}
        groups = ["kind"] if probes is None else ["kind", "cluster"]
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ITEMS):
                part = batch.slice(start, BLOCK_ITEMS)
                ids, units = part["item_id"].to_numpy(), _unit_rows(_matrix(part["embedding"]))
                places = part.select(groups).to_pandas().groupby(groups).indices
                for n, block in enumerate(blocks):
                    asked = _unit_rows(vectors[block])
                    for key, rows in places.items():
                        kind = key if probes is None else key[0]
                        columns = np.arange(len(asked)) if probes is None else np.flatnonzero(probes.value[block, key[1]])
                        if not columns.size:
                            continue
                        k, threshold = wanted[kind]
                        scores = np.round(units[rows] @ asked[columns].T, 12)
                        least = np.full(len(columns), -np.inf if threshold is None else threshold)
                        if k is not None:
                            least = np.maximum(least, best[kind][n].floor[columns])
                        row, column = np.nonzero(scores >= least)
                        if not row.size:
                            continue
                        found = columns[column], ids[rows[row]], scores[row, column]
                        if k is None:
                            yield _pairs(kind, qids[block][found[0]], *found[1:])
                        else:
                            best[kind][n].add(*found)
        for kind, kept in best.items():
            for block, of in zip(blocks, kept):
                yield _pairs(kind, qids[block][of.queries], of.items, of.scores)

    return run


def _rank(pairs: DataFrame, wanted: Wanted) -> DataFrame:
    w = Window.partitionBy("question_id", "kind").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    limits = {kind: k for kind, (k, _) in wanted.items() if k is not None}
    if len(limits) == len(wanted):
        ranked = ranked.where(F.col("rank") <= max(limits.values()))
    for kind, k in limits.items():
        ranked = ranked.where((F.col("rank") <= k) | (F.col("kind") != kind))
    return ranked.select("question_id", "kind", "item_id", "score", F.col("rank").cast("int"))


def _one_kind(items: DataFrame) -> DataFrame:
    return items.withColumn("kind", F.lit(""))


def cosine_best_by_kind(
    queries: DataFrame,
    items: DataFrame,
    wanted: Wanted,
    dim: int = 1024,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Exact best items per query and kind by cosine similarity, from one scan of the items.

    ``queries``: (question_id, embedding); ``items``: (item_id, embedding, kind);
    both already restricted to usable vectors of length ``dim``.  Items of kinds that are not
    ``wanted`` are left out.  Returns (question_id, kind, item_id, score, rank), rank 1 = best;
    ties go to the smaller item id.
    """
    for k, threshold in wanted.values():
        if k is not None and k <= 0:
            raise ValueError(f"k must be positive, got {k}")
        if k is None and threshold is None:
            raise ValueError("give k, threshold or both")
    spark = queries.sparkSession
    ship_package(spark)
    n_queries = queries.count()
    if n_queries == 0:
        return spark.createDataFrame([], "question_id bigint, kind string, item_id bigint, score double, rank int")
    items = items.where(F.col("kind").isin(*wanted)).select("item_id", "embedding", "kind")
    found = None
    for block in _query_slices(queries, n_queries, dim, max_broadcast_bytes):
        broadcast = spark.sparkContext.broadcast(_query_vectors(block))
        part = items.mapInArrow(_scorer(broadcast, wanted), PAIR_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return _rank(found, wanted)


def cosine_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int | None = 10,
    threshold: float | None = None,
    dim: int = 1024,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Exact top-``k`` items (item_id, embedding) per query, optionally above ``threshold``.

    As ``cosine_best_by_kind``, with all items of one kind and no such column.
    """
    return cosine_best_by_kind(queries, _one_kind(items), {"": (k, threshold)}, dim, max_broadcast_bytes).drop("kind")


def _query_slices(queries: DataFrame, n_queries: int, dim: int, max_broadcast_bytes: int) -> list[DataFrame]:
    slice_size = max(1, max_broadcast_bytes // (dim * 8 + 8))
    if n_queries <= slice_size:
        return [queries]
    numbered = with_dense_id(queries, [F.col("question_id").asc()], "_n")
    return [
        numbered.where((F.col("_n") > lo) & (F.col("_n") <= lo + slice_size)).drop("_n")
        for lo in range(0, n_queries, slice_size)
    ]


def approx_cosine_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    threshold: float | None = None,
    dim: int = 1024,
    clusters: int | None = None,
    candidates_per_k: int = 8,
    guaranteed_score: float = 0.9,
    seed: int = 7,
    refine: bool = True,
    slack: float = 0.0,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Near-best ``k`` items per query with a cluster index (inverted file).

    Items are clustered with Spark ML's k-means under cosine distance.  For a
    query ``q`` and a cluster with unit centroid ``m`` and radius ``r`` (the
    largest angle of a member to ``m``), no member scores above
    ``cos(max(0, angle(q, m) - r))``.  Each query probes clusters in
    decreasing order of that bound until they hold ``candidates_per_k * k``
    items, and also every cluster whose bound reaches ``guaranteed_score``
    (so every pair scoring at least that is found) -- but never a cluster
    whose bound is below ``threshold``.

    With ``refine``, a second round probes every other cluster whose bound is
    at least the query's current k-th score plus ``slack``.  With ``slack`` 0
    no skipped cluster can hold a better item, so the result equals the exact
    search while clusters that cannot contribute are never scored; a positive
    ``slack`` trades recall for less work.  Returned scores are always exact.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    spark = queries.sparkSession
    ship_package(spark)
    n_items = items.count()
    n_queries = queries.count()
    if n_items == 0 or n_queries == 0:
        return spark.createDataFrame([], "question_id bigint, item_id bigint, score double, rank int")
    wanted = {"": (k, threshold)}
    n_clusters = clusters or max(1, round(n_items ** 0.5))
    n_clusters = max(1, min(n_clusters, n_items))
    if n_clusters >= 2:
        unit = F.transform("embedding", lambda x: x.cast("double"))
        with_vec = items.select("item_id", "embedding", array_to_vector(unit).alias("_vec"))
        model = KMeans(k=n_clusters, distanceMeasure="cosine", seed=seed, featuresCol="_vec",
                       predictionCol="cluster", maxIter=20).fit(with_vec)
        centers = _unit_rows(model.clusterCenters())
        assigned = model.transform(with_vec).select("item_id", "embedding", "cluster")
    else:
        # k-means needs two clusters; a tiny corpus is one cluster around its mean direction.
        mean = items.select(F.explode(F.arrays_zip(F.sequence(F.lit(0), F.lit(dim - 1)), "embedding")).alias("p")).groupBy(
            F.col("p.0").alias("i")
        ).agg(F.sum(F.col("p.embedding").cast("double")).alias("v")).orderBy("i").collect()
        centers = _unit_rows([[r.v for r in mean]])
        assigned = items.select("item_id", "embedding", F.lit(0).alias("cluster"))

    assigned = _one_kind(assigned)
    centers_b = spark.sparkContext.broadcast(centers)

    def closeness(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = centers_b.value
        for batch in batches:
            if len(batch) == 0:
                continue
            imat = _unit_rows(np.stack(batch["embedding"].to_numpy()))
            c = batch["cluster"].to_numpy()
            yield pd.DataFrame({"cluster": c, "cos": np.einsum("ij,ij->i", imat, m[c])})

    stats = (
        assigned.mapInPandas(closeness, "cluster int, cos double")
        .groupBy("cluster")
        .agg(F.min("cos").alias("min_cos"), F.count(F.lit(1)).alias("size"))
        .collect()
    )
    radius = np.zeros(len(centers))
    sizes = np.zeros(len(centers), dtype=np.int64)
    for row in stats:
        radius[row.cluster] = np.arccos(np.clip(row.min_cos, -1.0, 1.0))
        sizes[row.cluster] = row.size

    found = None
    for block in _query_slices(queries, n_queries, dim, max_broadcast_bytes):
        qids, vectors = _query_vectors(block)
        angle = np.arccos(np.clip(_unit_rows(vectors) @ centers.T, -1.0, 1.0))
        bound = np.cos(np.maximum(0.0, angle - radius[None, :]))
        bound[:, sizes == 0] = -np.inf
        order = np.argsort(-bound, axis=1)
        covered = np.cumsum(sizes[order], axis=1)
        budget = candidates_per_k * k
        take = np.zeros_like(bound, dtype=bool)
        first_enough = (covered < budget).sum(axis=1)
        for qi in range(len(qids)):
            take[qi, order[qi, : first_enough[qi] + 1]] = True
        take |= bound >= guaranteed_score
        if threshold is not None:
            take &= bound >= threshold
        take[:, sizes == 0] = False
        q_b = spark.sparkContext.broadcast((qids, vectors))
        first = assigned.mapInArrow(
            _scorer(q_b, wanted, spark.sparkContext.broadcast(take)), PAIR_SCHEMA
        ).checkpoint(eager=True)
        part = first
        if refine:
            # Clusters whose bound could still beat a query's current k-th score.
            kth = {r.question_id: r.score for r in _rank(first, wanted).where(F.col("rank") == k).collect()}
            floor = np.array([kth.get(int(qid), -np.inf) for qid in qids]) + slack
            more = (bound >= floor[:, None]) & ~take
            if threshold is not None:
                more &= bound >= threshold
            more[:, sizes == 0] = False
            if more.any():
                second = assigned.mapInArrow(
                    _scorer(q_b, wanted, spark.sparkContext.broadcast(more)), PAIR_SCHEMA
                )
                part = first.unionByName(second)
        found = part if found is None else found.unionByName(part)
    return _rank(found, wanted).drop("kind")
