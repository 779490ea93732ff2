"""Ranked lexical search over a K2-treap of the term-document grid.

Terms are the rows of a grid, documents its columns, and a cell holds what one occurrence
of the term in a query adds to the document's score.  A K2-treap is a quadtree over that
grid, which keeps only non-empty cells, each with the largest value inside.  A query
follows the rows of its terms side by side into ever smaller ranges of documents: the sum
of its cells' maxima bounds every score in a range, so ranges are opened best first until
k documents beat all that is left.  Rows are ordered by weight, so that terms sharing a
cell have similar values.

The grid is cut into ranges of documents.  Each task builds the trees of its own documents,
answers all queries and hands on k documents a query; only those are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.labelled import add_columns
from larder.llm.words import PLAIN_WORDS, text_slices, tokenize
from larder.session import scratch_path

#: About the most cells of one tree; a task builds one after the other.
TREE_CELLS = 1 << 21
#: Most (item, term) pairs answered in one pass over the documents, which bounds what is broadcast.
PASS_TERMS = 1 << 20
#: Document ranges opened at once.
_OPENED = 64
_CHILD_RANK = np.array([[bin(mask & ((1 << child) - 1)).count("1") for child in range(4)] for mask in range(16)])


def term_counts(texts: pa.Array, wanted: np.ndarray | None = None) -> dict[str, pa.Array]:
    """Terms of each text: their number with repeats, and each different one with its occurrences.

    Terms are 64-bit hashes, or their places in ``wanted``, a sorted array that others are dropped from.
    """
    totals, sizes, names, counts = [], [], [], []
    for _, data, offsets in text_slices(texts):
        tokens = tokenize(data, offsets, PLAIN_WORDS)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(tokens.first))
        totals.append(np.diff(tokens.first))
        terms = tokens.hashes
        if wanted is not None:
            at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
            found = wanted[at] == terms
            rows, terms = rows[found], at[found].astype(np.uint64)
        order = np.lexsort((terms, rows))
        rows, terms = rows[order], terms[order]
        heads = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))[: len(rows)])
        sizes.append(np.bincount(rows[heads], minlength=len(offsets) - 1))
        names.append(terms[heads])
        counts.append(np.diff(np.append(heads, len(rows))))
    join = lambda arrays: np.concatenate([np.zeros(0, np.int64), *[a.astype(np.int64) for a in arrays]])
    ends = pa.array(np.append(0, np.cumsum(join(sizes))), pa.int32())
    return {
        "n_terms": pa.array(join(totals)), "terms": pa.ListArray.from_arrays(ends, pa.array(join(names))),
        "counts": pa.ListArray.from_arrays(ends, pa.array(join(counts))),
    }


_COUNTS = "n_terms bigint, terms array<bigint>, counts array<bigint>"


def _spaced(numbers: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit numbers."""
    x = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class K2Treap:
    """Non-empty cells of a grid of positive values, from the whole grid (node 1) to single cells.

    Node 0 stands for every empty cell.  A node has the largest value below it, a bit for each
    non-empty quarter, and the place of its first child; the others follow in order.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        self.depth = max(n_rows - 1, n_columns - 1, 1).bit_length()
        self.columns = n_columns
        codes = _spaced(rows) << np.uint64(1) | _spaced(columns)
        order = np.argsort(codes)
        codes, top = codes[order], values[order]
        levels = [(top, np.zeros(len(top), np.int64), np.zeros(len(top), np.int64))]
        for _ in range(self.depth):
            parents = codes >> np.uint64(2)
            heads = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])[: len(parents)])
            if len(heads):
                quarters = np.bitwise_or.reduceat(1 << (codes & np.uint64(3)).astype(np.int64), heads)
                top = np.maximum.reduceat(top, heads)
                levels.append((top, quarters, heads))
            codes = parents[heads]
        levels = levels[::-1]
        starts = np.cumsum([1] + [len(level[0]) for level in levels])
        self.top = np.concatenate([[0], *[level[0] for level in levels]])
        self.quarters = np.concatenate([[0], *[level[1] for level in levels]])
        self.first = np.concatenate([[0], *[level[2] + start for level, start in zip(levels, starts[1:])]])

    def best(self, rows: np.ndarray, times: np.ndarray, k: int, least: int = 1) -> list[tuple[int, int]]:
        """(score, column) of the k columns with the largest sums of ``times`` the values in ``rows``.

        Highest first, equal scores by column; scores below ``least`` are left out.
        """
        if len(self.top) == 1 or not len(rows):
            return []
        nodes = np.ones(len(rows), np.int64)
        open_ranges = [(-int(self.top[1] * times.sum()), 0, self.depth, nodes)]
        found: list[tuple[int, int]] = []
        while open_ranges and (len(found) < k or open_ranges[0][:2] < found[k - 1]):
            taken = []
            while open_ranges and len(taken) < _OPENED:
                bound, start, level, nodes = heapq.heappop(open_ranges)
                if level:
                    taken.append((start, level, nodes))
                else:
                    found.append((bound, start))
                    if len(found) >= k:
                        break
            found = sorted(found)[:k]
            if not taken:
                continue
            starts, levels = np.array([t[0] for t in taken]), np.array([t[1] - 1 for t in taken])
            nodes = np.stack([t[2] for t in taken])
            quarter = (rows >> levels[:, None] & 1) * 2
            quarter = np.stack([quarter, quarter + 1])
            held = self.quarters[nodes]
            below = np.where(held >> quarter & 1, self.first[nodes] + _CHILD_RANK[held, quarter], 0)
            bounds = self.top[below] @ times
            worst = found[k - 1] if len(found) >= k else (1 - least, -1)
            for side, at in zip(*np.nonzero(bounds >= max(-worst[0], least))):
                start = int(starts[at]) + (int(side) << int(levels[at]))
                heapq.heappush(open_ranges, (-int(bounds[side, at]), start, int(levels[at]), below[side, at]))
        return [(-score, column) for score, column in found]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _search_pass(documents: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Each task's k best documents for every query in ``asked`` (item_id, hash, times), a bounded set."""
    spark, table = documents.sparkSession, asked.toArrow()
    schema = f"item_id {dict(asked.dtypes)['item_id']}, doc_id {dict(documents.dtypes)['doc_id']}, score bigint"
    if not len(table):
        return spark.createDataFrame([], schema)
    hashes = table["hash"].to_numpy().view(np.uint64)
    wanted, term = np.unique(hashes, return_inverse=True)
    known = spark.sparkContext.broadcast(wanted)
    postings = _stored(add_columns(documents, lambda texts: term_counts(texts, known.value), _COUNTS, ["doc_id"]), "search-postings")

    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holds = np.zeros(len(wanted), np.int64)
    holds[holding["term"].to_numpy()] = holding["count"].to_numpy()
    documents_used, length = postings.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).head()
    if not documents_used:
        return spark.createDataFrame([], schema)
    weights = np.array([int(1000 * math.log((2 * documents_used + 2) / (2 * n + 1))) for n in holds.tolist()], np.int64)

    # Rows of the grid in order of weight; each query as its rows and their repeats.
    row_of = np.empty(len(wanted), np.int64)
    row_of[np.argsort(-weights, kind="stable")] = np.arange(len(wanted))
    ids = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    order = np.argsort(ids.indices.to_numpy(), kind="stable")
    cuts = np.searchsorted(ids.indices.to_numpy()[order], np.arange(1, len(ids.dictionary)))
    rows, times = (np.split(x[order], cuts) for x in (row_of[term], table["times"].to_numpy()))
    shared = spark.sparkContext.broadcast((ids.dictionary, rows, times, weights, row_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, times, weights, row_of = shared.value
        seen: list[list[int]] = [[] for _ in rows]
        for batch in batches:
            batch = batch.sort_by("doc_id")
            part = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy()) // TREE_CELLS
            for one in np.unique(part):
                start, stop = np.searchsorted(part, [one, one + 1])
                docs = batch.slice(start, stop - start)
                column = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["terms"]).to_numpy())
                term, count = docs["terms"].flatten().to_numpy(), docs["counts"].flatten().to_numpy()
                size = 75 + 25 * docs["n_terms"].to_numpy() * documents_used // length
                value = weights[term] * (1_000_000_000 * count // (1_000 * count + 12 * size[column]))
                tree = K2Treap(row_of[term[value > 0]], column[value > 0], value[value > 0], len(weights), len(docs))
                found = []
                for i, best in enumerate(seen):
                    # A further document must reach the k-th score of those before.
                    answers = tree.best(rows[i], times[i], k, best[-1] if len(best) == k else 1)
                    found += [(i, column, score) for score, column in answers]
                    seen[i] = heapq.nlargest(k, best + [score for score, _ in answers])
                if found:
                    which, columns, scores = (pa.array(x, pa.int64()) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([names.take(which), docs["doc_id"].take(columns), scores], ["item_id", "doc_id", "score"])

    return postings.mapInArrow(run, schema)


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that match each query (item_id, text) best.

    Scores are sums over the terms of a query, repeats included, of their weight times a
    saturated count, in whole numbers.  Documents without any of the terms are left out, and
    equal scores rank by doc_id.  Terms are runs of letters, digits and non-ASCII characters with
    A-Z folded.  Null and empty texts have none.  Documents without an id are left out; repeated
    rows of one id each count and are ranked.  Queries of one id are read as one text, equal rows
    once; those without an id form one query.  Other columns play no role.
    """
    asked = add_columns(queries.select("item_id", "text").distinct(), term_counts, _COUNTS, ["item_id"])
    asked = _stored(
        asked.select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("x"))
        .groupBy("item_id", F.col("x.terms").alias("hash")).agg(F.sum("x.counts").alias("times")), "search-terms",
    )
    passes, share = 1, lambda n: F.pmod(F.xxhash64("item_id"), F.lit(n))
    crowded = "n > {} AND NOT lowest <=> highest".format(PASS_TERMS)
    facts = F.count("*").alias("n"), F.min("item_id").alias("lowest"), F.max("item_id").alias("highest")
    while not asked.groupBy(share(passes)).agg(*facts).where(crowded).isEmpty():
        passes *= 2
    documents = documents.where("doc_id IS NOT NULL")
    found = reduce(DataFrame.unionByName, [_search_pass(documents, asked.where(share(passes) == i), k) for i in range(passes)])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    return search_documents(read("documents"), read("benchmark"), k=20)
