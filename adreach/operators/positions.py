"""Locate the n-th row of a table in key order without sorting the table.

The span of a key is cut into even ranges and the rows of each range are
counted, so a pass over one column brings back one number per range. The range
that holds position n is cut again until it is a single key value. No rows are
shuffled or sorted, and the passes grow with the logarithm of the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 1 << 16


def _span(key: str) -> list[Column]:
    """Least and greatest value of a key, and how many rows lack one."""
    return [F.min(key).alias("low"), F.max(key).alias("high"), F.count_if(F.col(key).isNull()).alias("without")]


def locate_position(df: DataFrame, n: int, order: tuple[str, ...]) -> DataFrame:
    """The n-th row (1-based) of ``df`` ordered by ``order``, whole-number columns with null first.

    Rows equal in all of ``order`` must be identical copies.
    """
    rows = df
    span = df.agg(*_span(order[0]), F.count(F.lit(1)).alias("rows")).first()
    if not 1 <= n <= span["rows"]:
        return df.limit(0)
    for key, after in zip(order, (*order[1:], order[-1])):
        low, high = span["low"], span["high"]
        if n <= span["without"]:
            rows = rows.where(F.col(key).isNull())
            span = rows.agg(*_span(after)).first()
            continue
        n -= span["without"]
        width = None
        while width != 1:
            width = (high - low) // RANGES + 1
            place = F.floor((F.col(key) - low) / width) if width > 1 else F.col(key) - low
            # Once ranges are single values, their rows' span of the next key comes with the counts.
            counts = rows.where(F.col(key).between(low, high)).groupBy(place.cast("long").alias("place")).agg(
                F.count(F.lit(1)).alias("rows"), *_span(after))
            for span in sorted(counts.collect()):
                if n <= span["rows"]:
                    break
                n -= span["rows"]
            low, high = low + span["place"] * width, min(high, low + (span["place"] + 1) * width - 1)
        rows = rows.where(F.col(key) == low)
    return rows.limit(1)
