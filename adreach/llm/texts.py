"""Whole texts as Arrow columns: per-text work inside tasks, one value per distinct word.

Texts repeat their words, so anything that depends on a word alone (its token
ids, its score) is worked out once per distinct word of a slice and spread to
all its occurrences with array operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are worked through in slices of about this many bytes, which bounds a
# task's memory; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows, in order, with at most ``max_bytes`` of text or one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def release_memory() -> None:
    """Give memory that finished work left behind back to the system.

    Spark keeps a Python worker for the tasks of later stages, which would otherwise need theirs on top.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)


def with_text_columns(docs: DataFrame, text: str, make: Callable[[], Callable[[pa.Array], list]],
                      columns: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with columns computed from its whole texts.

    ``make`` is called once per task and returns the function that maps an Arrow
    array of texts (null: empty) to one array per added column. ``columns`` is
    the DDL of the added columns; columns of ``docs`` with those names are
    replaced, all others are kept. Rows keep their partition and order.
    """
    added = T.StructType.fromDDL(columns)
    kept = [c for c in docs.columns if c.lower() not in {f.name.lower() for f in added}]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])
    target = to_arrow_schema(schema)

    def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).fill_null("")
            for start, stop in slices(texts, slice_bytes):
                part = batch.slice(start, stop - start)
                new = work(texts.slice(start, stop - start))
                arrays = [*part.columns[:-1], *(pa.array(x) if not isinstance(x, pa.Array) else x for x in new)]
                yield pa.RecordBatch.from_arrays(
                    [a if a.type == f.type else a.cast(f.type) for a, f in zip(arrays, target)], names=target.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from worked(batches)
        release_memory()

    return source.mapInArrow(run, schema)


@dataclass
class SplitTexts:
    """Texts cut into words: text ``i`` is ``codes[starts[i]:starts[i + 1]]``, codes into ``words``."""

    starts: np.ndarray
    codes: np.ndarray
    words: list[str]


def split_texts(texts: pa.Array, separator: str = " ", regex: bool = False) -> SplitTexts:
    """Cut texts at every ``separator``; words between two separators may be empty."""
    parts = (pc.split_pattern_regex if regex else pc.split_pattern)(texts, separator)
    coded = parts.flatten().dictionary_encode()
    starts = parts.offsets.to_numpy().astype(np.int64)
    return SplitTexts(starts - starts[0], coded.indices.to_numpy(), coded.dictionary.to_pylist())


class PerWord:
    """Values of words that stay known from slice to slice, up to ``limit`` words.

    ``compute`` maps a list of new words to their values. When the store is
    full, words unused since it last filled up are forgotten; that bounds
    memory and never changes a value.
    """

    def __init__(self, compute: Callable[[list], list], limit: int = 600_000):
        self.compute, self.half = compute, limit // 2
        self.recent, self.older = {}, {}

    def __call__(self, words: list) -> list:
        if len(self.recent) > self.half:
            self.recent, self.older = {}, self.recent
        recent, older, new = self.recent, self.older, []
        for w in words:
            if w not in recent:
                if w in older:
                    recent[w] = older[w]
                else:
                    new.append(w)
        if new:
            recent.update(zip(new, self.compute(new)))
        return [recent[w] for w in words]


def spread(values: list[bytes], split: SplitTexts, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Join per-word sequences in text order.

    ``values[c]`` holds the items of word ``c`` as bytes of ``dtype``. Returns
    all items and, per text, where its items start (one entry more than texts).
    """
    size = np.dtype(dtype).itemsize
    ends = np.cumsum(np.fromiter(map(len, values), np.int64, len(values)) // size)
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(np.frombuffer(b"".join(values), dtype)))
    taken = lists.take(pa.array(split.codes))
    offsets = taken.offsets.to_numpy().astype(np.int64)
    return taken.flatten().to_numpy(), (offsets - offsets[0])[split.starts]


def value_counts(df: DataFrame, column: str) -> dict:
    """How many rows of ``df`` have each value of ``column``, a label with few values."""
    return {r[0]: r[1] for r in df.groupBy(column).agg(F.count("*")).collect()}


def bounded_sample(df: DataFrame, rows: int, label: str, counts: dict, *key: str) -> DataFrame:
    """About ``rows`` rows of each value of ``label`` (all, if it has no more), chosen by a hash of ``key``.

    ``counts`` holds the number of rows of each value. The same rows are chosen
    in every run; no task ever holds more than its share.
    """
    place = F.pmod(F.xxhash64(*key, F.lit("sample")), F.lit(1 << 52))
    above = [(F.col(label) == value) & (place >= int((1 << 52) * rows / n)) for value, n in counts.items() if n > rows]
    return df.where(~reduce(or_, above)) if above else df
