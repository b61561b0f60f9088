"""Raw export text files read as numbered lines.

Text sources carry no row index. Each line is tagged, on the scan itself, with
its file, the start of its input split and ``monotonically_increasing_id``
(which restarts per partition and counts up in file order within a split).
Per split, the first id and the line count are aggregated (one row per
split); a running sum of counts per file gives the lines before each split,
and that small table is joined back:
``line_no = id - first_id_of_split + lines_before_split + 1``.
The lines themselves are never shuffled or sorted, gzip files (one split each)
work unchanged. The tagged lines are stored once, so that counts and lines
come from the same splits whatever cores a later scan would find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreach.operators.joins import bounded_broadcast
from adreach.session import cut_lineage


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, line_no, line) for every line of the text files under ``path``.

    Only a line feed ends a line; a carriage return stays in the text.
    """
    tagged = cut_lineage(spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
    ))
    splits = tagged.groupBy("file_path", "__block").agg(
        F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy("file_path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounded_broadcast(splits.select(
        F.col("file_path").alias("__file"),
        F.col("__block").alias("__split"),
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
    ))
    joined = tagged.join(
        offsets, (tagged["file_path"] == offsets["__file"]) & (tagged["__block"] == offsets["__split"])
    )
    line_no = (F.col("__id") - F.col("__first") + F.col("__before") + 1).cast("int")
    return joined.select("file_path", line_no.alias("line_no"), "line")


def export_lines_from_files(spark: SparkSession, path: str, exports: DataFrame) -> DataFrame:
    """Raw export files as (export_id, line_no, line), matching each file to its
    registration by file name. A file without a registration is an error."""
    lines = read_numbered_lines(spark, path)
    registered = bounded_broadcast(
        exports.distinct().select(
            F.element_at(F.split("file_name", "/"), -1).alias("__name"), "export_id"
        )
    )
    # Spark gives file paths in URL form, in which a plus sign stands for itself.
    path_text = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    named = lines.withColumn("__name", F.element_at(F.split(path_text, "/"), -1))
    unknown = [r["__name"] for r in named.select("__name").distinct().join(registered, "__name", "left_anti").limit(5).collect()]
    if unknown:
        raise ValueError(f"files without a registration, such as {unknown}")
    return named.join(registered, "__name").select("export_id", "line_no", "line")


def numbered_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """(export_id, line_no, line) of text files kept in one folder ``export_id=<id>`` per export."""
    export_id = F.regexp_extract("file_path", r"/export_id=(-?\d+)/", 1).cast("bigint")
    return read_numbered_lines(spark, path).select(export_id.alias("export_id"), "line_no", "line")
