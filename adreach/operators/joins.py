"""Joins against small sides, with the broadcast decision made on a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; a bigger side is
# joined by shuffle (sort-merge, with AQE skew splitting) instead.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count runs over at most ``max_rows + 1`` rows of the side, which is a
    deduplicated dimension or an aggregate, never the fact table.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise before any job runs when a named column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")


def keep_listed(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows whose ``column`` equals a value of the one-column ``values`` table.

    A left semi join: repeated values never repeat rows, an empty list keeps
    none and a null key never matches.
    """
    require_columns(df, column)
    key = values.columns[0]
    listed = bounded_broadcast(values.select(F.col(key).alias("__listed")).distinct())
    return df.join(listed, df[column] == listed["__listed"], "left_semi")


def drop_listed(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The exact complement of :func:`keep_listed`: null keys are kept."""
    require_columns(df, column)
    key = values.columns[0]
    listed = bounded_broadcast(values.select(F.col(key).alias("__listed")).distinct())
    return df.join(listed, df[column] == listed["__listed"], "left_anti")


def split_listed(rows: DataFrame, hashed: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: rows whose hash is not among ``hashes`` (column ``hash``), and those whose hash may be.

    The hashes are marked in a bitmap that every task gets, 32 bits for each,
    and rows whose bit is set form the second part, so no row is shuffled. A few
    rows share a bit with a listed hash by chance and come along. ``hashes`` is
    read twice.
    """
    size = F.lit(32 * hashes.count() + 1)
    marked = hashes.select(F.pmod("hash", size).alias("place"))
    pages = marked.groupBy(F.bitmap_bucket_number("place").alias("__page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits"))
    placed = rows.withColumn("__place", F.pmod(hashed, size)).join(F.broadcast(pages), F.bitmap_bucket_number("__place") == F.col("__page"), "left")
    bit = F.bitmap_bit_position("__place")
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return placed.where(~found).select(*rows.columns), placed.where(found).select(*rows.columns)
