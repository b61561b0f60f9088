"""Embedding vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components of this size or more are no embeddings; they count as non-finite.
LARGEST = float(1 << 20)
# Tasks that add up what all tasks have summed.
SUM_TASKS = 8


def whole_vectors(rows: DataFrame, vector: str, scale: int, shift: int = 0) -> DataFrame:
    """``rows`` with every component c of ``vector`` as the integer floor(scale * c) + shift.

    Rows whose vector is null, empty, or holds a null or non-finite component
    are dropped, and so are vectors of another length than most vectors have.
    """
    usable = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(
        F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))
    lengths = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(vector) == (lengths["length"] if lengths else 0)).withColumn(
        vector, F.transform(vector, lambda c: (F.floor(c.cast("double") * scale) + shift).cast("int")))


def values(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of arrays of equal length as a rows x length array."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of vectors of whole numbers as a rows x dimensions array."""
    return values(batch, column).astype(np.int64)


def summed(rows: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of vectors of ``measure``, which maps a block to a flat array.

    Each task adds up its own blocks, a few tasks add up those arrays, and the
    caller gets the sum of ``SUM_TASKS`` arrays at most. ``kind`` is the SQL type
    of the entries. Without any vectors the result is empty.
    """

    def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(measure(matrix(b, vector)) for b in batches if b.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(row for b in batches if b.num_rows for row in values(b, "total"))

    schema = f"total array<{kind}>"
    parts = rows.select(vector).mapInArrow(run, schema).repartition(SUM_TASKS).mapInArrow(again, schema).toArrow()
    return np.sum([row for b in parts.to_batches() if b.num_rows for row in values(b, "total")] or [[]], axis=0)
