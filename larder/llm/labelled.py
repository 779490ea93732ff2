"""Shared parts of the text classifiers: the labelled sample and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import ship_package

#: Most labelled documents a classifier is fitted on.
SAMPLE_ROWS = 8_000


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` (text, y) rows whose label may be learned from, picked by a hash of the id.

    Rows without an id or a label are left out; an id labelled twice counts once, with
    its higher label.  Only ids and labels are sorted; the texts are fetched for the
    chosen ids, a set small enough to broadcast by its stated bound.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")


def gather(sample: DataFrame, encode: Callable[[pa.Array], list[bytes]]) -> list[tuple[pa.Buffer, int]]:
    """Encode the texts of a bounded sample in tasks and bring (features, y) to the driver, in sorted order.

    The features stay in the Arrow buffers that they arrive in; no row is copied.
    """
    ship_package(sample.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(encode(batch.column("text")), pa.binary()), batch.column("y")], ["x", "y"]
            )

    rows = sample.mapInArrow(run, "x binary, y int").toArrow()
    order = pc.sort_indices(rows, [("x", "ascending"), ("y", "ascending")])
    return [(rows["x"][i].as_buffer(), rows["y"][i].as_py()) for i in order.to_pylist()]


def add_columns(
    docs: DataFrame, compute: Callable[[pa.Array], dict[str, pa.Array]], schema: str, keep: list[str]
) -> DataFrame:
    """The ``keep`` columns of every row beside what ``compute`` makes of its text."""
    ship_package(docs.sparkSession)
    rows = docs.select(*keep, F.col("text").alias("__text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema] + [schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column("__text"))
            kept = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays(kept + list(made.values()), keep + list(made))

    return rows.mapInArrow(run, ", ".join(fields))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))
