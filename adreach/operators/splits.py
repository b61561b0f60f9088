"""Split a table into stored pieces, one folder per value of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.functions.dates import month_of
from adreach.functions.metrics import total_sum


def piece_name(value: Column) -> Column:
    """Name of a value's folder: ``null``, or ``is `` and the value."""
    return F.coalesce(F.concat(F.lit("is "), value.cast("string")), F.lit("null"))


def write_split(df: DataFrame, column: str, path: str) -> None:
    """Write ``df`` as Parquet with one folder per value of ``column``.

    Folders are named by ``piece_name``, so null and the empty text have their
    own. Rows are brought together by piece first and large pieces are split
    again, so the number of files follows the data, not tasks times values.
    """
    pieces = df.withColumn("piece", piece_name(F.col(column)))
    pieces.hint("rebalance", "piece").write.mode("errorifexists").partitionBy("piece").parquet(path)


def read_piece(spark: SparkSession, path: str, schema: str, column: str, value: str | None) -> DataFrame:
    """The rows of one piece; the filter prunes every other folder."""
    pieces = spark.read.schema(f"{schema}, piece string").parquet(path)
    return pieces.where(F.col("piece") == piece_name(F.lit(value).cast("string"))).drop("piece")


def with_month(df: DataFrame, date: str = "date") -> DataFrame:
    return df.withColumn("month", month_of(date))


def piece_summary(pieces: DataFrame, column: str, alias: str) -> DataFrame:
    return pieces.groupBy(F.col(column).alias(alias)).agg(
        F.count(F.lit(1)).alias("rows"), total_sum(("impressions",)).alias("impressions")
    )
