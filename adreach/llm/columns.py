"""Column expressions and numbering shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adreach.operators.joins import bounded_broadcast

# Rows that one task numbers at a time, on large tables.
BUCKET_ROWS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def numbered(df: DataFrame, rows: int, name: str, groups: list[str], order: list[str]) -> DataFrame:
    """``df`` with a gapless number from 0 within each group.

    Rows are dealt to buckets by a hash of ``order``; each bucket is numbered by
    itself and shifted by the sizes of the buckets before it, so a group never
    has to fit one task. ``rows`` is the number of rows of ``df``.
    """
    buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // BUCKET_ROWS + 1)
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = dealt.groupBy(*groups, "__bucket").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy(*groups or [F.lit(0)]).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    return (dealt.join(bounded_broadcast(offsets), [*groups, "__bucket"])
            .withColumn(name, F.col("__before") + F.row_number().over(inside) - 1)
            .drop("__bucket", "__before"))
