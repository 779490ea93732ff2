"""Exact top-k search by inner product as a Voronoi join.

Vectors are assigned to the nearest of a few pivots.  Each cell is summarised by its
size and radius, which bounds every score inside it:
``q.p - |q| r <= q.x <= q.p + |q| r``.  The lower bounds of the cells that together hold
k vectors give a score every answer must reach, so a query is sent only to the cells
whose upper bound reaches it.  Cells are cut into blocks of bounded size, each block is
solved by one matrix product, and the blocks' best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import scratch_path, ship_package

#: Vectors a block holds on average, and queries solved against it at once.
BLOCK_ROWS, QUERY_ROWS = 4_096, 4_096
PIVOTS = 64


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of 64-bit numbers, held at 64-bit limits."""
    largest = max(1.0, np.abs(a.astype(np.float64)).max()) * max(1.0, np.abs(b.astype(np.float64)).max()) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if largest < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.T.astype(object), -(2**63), 2**63 - 1).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product.

    Both inputs are (vec_id bigint, v array<bigint>) of one length, without nulls.  Scores are
    exact; those beyond 64 bits are held at that limit, in no set order.  A vector is never matched with its own id.
    Equal scores rank by the smaller id, and fewer than k others give fewer rows.  Repeated rows
    count once; of an id's different vectors the greatest counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = (rows.groupBy("vec_id").agg(F.max("v").alias("v")) for rows in (vectors, queries))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()  # at most `pivots` rows
    if chosen.empty:
        return vectors.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score").limit(0)
    p = np.unique(np.array(chosen.v.tolist(), np.float64), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"))
            far = (x**2).sum(1)[:, None] - 2 * x @ p.T + (p**2).sum(1)
            cell = far.argmin(axis=1)
            away = np.sqrt(((x - p[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(cell, pa.int32()), pa.array(away)],
                ["vec_id", "v", "cell", "away"],
            )

    cells = _stored(
        vectors.mapInArrow(assign, "vec_id bigint, v array<bigint>, cell int, away double"), "cells"
    )
    facts = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("r")).toPandas()  # a row per pivot
    centre, count, radius = p[facts.cell], facts.n.to_numpy(), facts.r.to_numpy()
    blocks = dict(zip(facts.cell.tolist(), np.maximum(1, -(-count // BLOCK_ROWS)).tolist()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _matrix(batch.column("v"))
            if not len(q):
                continue
            middle, reach = q @ centre.T, np.sqrt((q**2).sum(1))[:, None] * radius
            order = np.argsort(reach - middle, axis=1)
            held = np.cumsum(count[order], axis=1)
            enough = np.minimum((held <= k).sum(axis=1), len(count) - 1)  # one more than k: the query itself may be inside
            low = np.take_along_axis(middle - reach, order, axis=1)[np.arange(len(q)), enough]
            low = np.where(held[:, -1] > k, low, -np.inf)
            rounding = 1e-9 * (1 + (np.abs(middle) + reach).max(axis=1, keepdims=True))
            rows, to = np.nonzero(middle + reach >= low[:, None] - rounding)
            names = facts.cell.to_numpy()[to]
            copies = np.array([blocks[c] for c in names.tolist()], np.int64)
            rows, names = np.repeat(rows, copies), np.repeat(names, copies)
            block = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
            sent = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [sent.column("vec_id"), sent.column("v"), pa.array(names, pa.int32()), pa.array(block, pa.int32())],
                ["vec_id", "v", "cell", "block"],
            )

    parts = max(1, -(-queries.count() // QUERY_ROWS))
    sent = queries.mapInArrow(send, "vec_id bigint, v array<bigint>, cell int, block int")
    sent = sent.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    of_cell = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("cell"))
    spread = cells.select(
        "vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id", F.lit(3)), of_cell).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )

    def solve(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(data) and len(asked):
            data = data.sort_values("vec_id")
            ids, x = data.vec_id.to_numpy(), np.stack(data.v.to_list())
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                scores = exact_products(np.stack(part.v.to_list()), x)
                # ~score falls as the score rises and can't overflow; one more than k, as the query itself may be inside.
                best = np.argsort(~scores, axis=1, kind="stable")[:, : k + 1]
                rows = pd.DataFrame({
                    "query_id": np.repeat(part.vec_id.to_numpy(), best.shape[1]), "vec_id": ids[best].ravel(),
                    "score": np.take_along_axis(scores, best, axis=1).ravel(),
                })
                out.append(rows[rows.query_id != rows.vec_id].groupby("query_id").head(k))
        return pd.concat(out)

    key = ["cell", "block", "part"]
    local = spread.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(solve, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding, by scaled integer product.

    Vectors that are null or hold a null, NaN or infinite component take no part.
    """
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("e", lambda x: F.floor(x * 1024))
    vectors = rows.where(F.col("vec_id").isNotNull() & finite & (F.size("e") > 0)).select("vec_id", whole.alias("v"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)
