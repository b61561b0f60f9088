"""Running totals in order, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adreach.session import cut_lineage

PART = "__part"


def laid_out(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` dealt to parts by ranges of ``order``, sorted and stored; a large group spreads over several parts."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(dealt.withColumn(PART, F.spark_partition_id()))


def running(rows: DataFrame, groups: list[str], values: dict[str, Column], combine: np.ufunc = np.add) -> DataFrame:
    """Add each value's total over the rows of its group up to and with each row.

    ``rows`` come from :func:`laid_out` by ``groups`` and the order inside them.
    Groups are whole numbers, and null is a group of its own; values are whole
    numbers, joined by ``combine`` (np.add or np.bitwise_xor). Every part is
    read twice: first for the total it ends with, then with what came before it.
    The caller only sees one row a part.
    """
    source = rows.select(*(c for c in rows.columns if c not in values), *(v.cast("long").alias(n) for n, v in values.items()))
    names = list(values)
    undo = np.subtract if combine is np.add else combine

    def scanned(batches: Iterator[pa.RecordBatch], before: dict) -> Iterator[tuple[pa.RecordBatch, list, tuple, int]]:
        """Per batch its totals, and the group and totals it ends with."""
        group, held = None, [0] * len(names)
        for n, batch in enumerate(b for b in batches if b.num_rows):
            part = batch.column(PART)[0].as_py()
            if n == 0:
                group, held = before.get(part, (group, held))
            keys = [k for g in groups for k in (batch.column(g).fill_null(0).to_numpy(), batch.column(g).is_null().to_numpy(zero_copy_only=False))]
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            for k in keys:
                new[1:] |= k[1:] != k[:-1]
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            first = tuple(int(k[0]) for k in keys) == group
            totals = []
            for name, so_far in zip(names, held):
                total = combine.accumulate(batch.column(name).to_numpy())
                total = np.where(start > 0, undo(total, total[start - 1]), total)
                totals.append(np.where(start == 0, combine(total, np.int64(so_far)), total) if first else total)
            group, held = tuple(int(k[-1]) for k in keys), [int(t[-1]) for t in totals]
            yield batch, totals, group, part

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for _, totals, group, part in scanned(batches, {}):
            last = [[part], [list(group)], [[int(t[-1]) for t in totals]]]
        if last:
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(last, kinds)], ["part", "last", "totals"])

    before, state = {}, (None, [])
    slim = source.select(PART, *groups, *names)
    for r in sorted(slim.mapInArrow(ends, "part long, last array<long>, totals array<long>").collect()):
        before[r["part"]] = state
        group, totals = tuple(r["last"]), r["totals"]
        if group == state[0]:
            totals = [int(combine(np.int64(a), np.int64(b))) for a, b in zip(state[1], totals)]
        state = group, totals
    before = {part: (group, totals) for part, (group, totals) in before.items() if totals}
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in source.schema])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, totals, _, _ in scanned(batches, before):
            kept = batch.columns[:batch.num_columns - len(names)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, totals)], names=target.names)

    return source.mapInArrow(run, schema)
