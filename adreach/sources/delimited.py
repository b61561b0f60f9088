"""Delimited text in and out: headerless CSV named by a sidecar, prepared
exports, and the tab-separated report.

Report jobs take headerless CSV whose column names sit in a separate one-line
file (a sidecar); these readers and writers keep that layout. The sidecar is kept
outside the data folder so it is never read as data. CSV options are set
explicitly: doubled quotes inside quoted values, an empty unquoted field for
null, and no trimming of edge spaces on either side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreach.functions.text import clean_header_name
from adreach.operators.sampling import sample_rows
from adreach.sources.textfiles import read_numbered_lines

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_headerless_csv(df: DataFrame, data_path: str, sidecar_path: str, compression: str | None = "gzip") -> None:
    """Write ``df`` as headerless CSV parts (gzip by default) and a one-line
    sidecar holding the comma-joined column names."""
    writer = df.write.mode("errorifexists").options(**CSV_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(data_path)
    spark = df.sparkSession
    spark.createDataFrame([(",".join(df.columns),)], "value string").coalesce(1).write.mode("errorifexists").text(
        sidecar_path
    )


def sidecar_names(spark: SparkSession, sidecar_path: str) -> list[str]:
    """Column names from the first line of a sidecar (a trailing CR is ignored)."""
    first = spark.read.text(sidecar_path).first()
    if first is None:
        raise ValueError(f"empty sidecar: {sidecar_path}")
    return [n.strip("\r") for n in first["value"].rstrip("\r\n").split(",")]


def line_ending(spark: SparkSession, path: str) -> str:
    """How the files at ``path`` end their records, by the first record: ``\\r\\n`` or ``\\n``.

    A line end inside quotes belongs to the text and says nothing.
    """
    quotes = 0
    for row in spark.read.text(path, lineSep="\n").limit(1000).toLocalIterator():
        quotes += row["value"].count('"')
        if quotes % 2 == 0:
            return "\r\n" if row["value"].endswith("\r") else "\n"
    return "\n"


# Read marker for a quoted empty field, so that it stays an empty string while an
# unquoted empty field reads as null.
_EMPTY_MARK = "\u0000empty\u0000"


def read_headerless_csv(spark: SparkSession, data_path: str, sidecar_path: str,
                        types: dict[str, str] | None = None, line_breaks_in_text: bool = True) -> DataFrame:
    """Read headerless CSV (a file, folder or glob; plain or gzip) named by its sidecar.

    Quoted text may hold line breaks, so one task reads a file from its start, as it
    does with any gzip file. Large plain files without such text are split
    among tasks if ``line_breaks_in_text`` is false.

    ``types`` maps column names to Spark SQL types; other columns are strings.
    The schema is given, never inferred, so the data is read once. An empty
    unquoted field is null and ``""`` is the empty string.
    """
    names = sidecar_names(spark, sidecar_path)
    types = types or {}
    schema = ", ".join(f"`{n}` {types.get(n, 'string')}" for n in names)
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .options(**({"multiLine": "true", "lineSep": line_ending(spark, data_path)} if line_breaks_in_text else {}))
        .csv(data_path)
    )
    cols = []
    for n in names:
        c = F.col(f"`{n}`")
        if types.get(n, "string") == "string":
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(n))
    return df.select(*cols)


def write_report_tsv(report: DataFrame, path: str, keys: tuple[str, ...] = ("month", "campaign", "publisher", "buy_model")) -> None:
    """Write a report as tab-separated text, rows sorted by ``keys``.

    The sort is a range partitioning, so part files taken in name order are in
    key order; every part starts with the column header.
    """
    (
        report.orderBy(*keys)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("sep", "\t")
        .option("header", "true")
        # Without this, the writer quotes a leading # as if it began a comment.
        .option("comment", "\uffff")
        .csv(path)
    )


def read_report_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_report_tsv` with the given schema."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("sep", "\t")
        .option("header", "true")
        # Names may hold line breaks.
        .options(multiLine="true", lineSep="\n")
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_prepared_exports(lines: DataFrame, out_dir: str, sample_size: int = 750, seed: int = 42) -> DataFrame:
    """The export preparation job over a table of raw export lines.

    Writes ``<out>/run-<unique>/data/export_id=<id>/`` with each export's data lines (envelope
    removed, one trailing carriage return removed) in file order as gzip text without
    a header, ``sidecar/export_id=<id>/`` beside it with the export's cleaned header names on
    one line, and ``<out>/sample`` with a fixed sample of the non-blank data
    lines. A further run writes a folder of its own, and its sample replaces the
    earlier one as the current version. Returns the stored sample.
    """
    from adreach.sources.exports import header_names, strip_envelope
    from adreach.functions.text import strip_carriage_return
    from adreach.sources import versioned

    spark = lines.sparkSession
    body = strip_envelope(lines).withColumn("line", strip_carriage_return(F.col("line")))
    run = f"{out_dir}/run-{uuid.uuid4().hex}"
    ordered = body.repartition("export_id").sortWithinPartitions("export_id", "line_no")
    ordered.select("export_id", "line").write.mode("errorifexists").option("compression", "gzip").partitionBy(
        "export_id"
    ).text(f"{run}/data")
    sidecars = header_names(lines).select("export_id", F.array_join(F.transform("display", clean_header_name), ",").alias("line"))
    sidecars.write.mode("errorifexists").partitionBy("export_id").text(f"{run}/sidecar")
    sample = sample_rows(body.where(F.trim(F.col("line")) != ""), sample_size, seed)
    return spark.read.parquet(versioned.write_version(sample, f"{out_dir}/sample"))


def read_display_header_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Read CSV whose first line holds report display headers, naming the columns
    by the cleaned header names (``Site (DCM)`` becomes ``site_dcm``).

    A column without a display name keeps Spark's positional name. Two headers
    that clean to the same name are an error, raised before the data is read.
    ``types`` maps cleaned names to Spark SQL types (others stay strings).
    """
    from adreach.functions.text import clean_header_name_py

    raw = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path)
    # The header row as written (Spark renames repeated names, hiding collisions).
    header = spark.read.options(**CSV_OPTIONS).csv(path).first()
    display = [header[i] or "" for i in range(len(raw.columns))] if header is not None else raw.columns
    names = [clean_header_name_py(d) if d.strip() else c for d, c in zip(display, raw.columns)]
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    clashes = sorted(n for n, k in seen.items() if k > 1)
    if clashes:
        raise ValueError(f"header names collide after cleaning: {clashes}")
    types = types or {}
    renamed = raw.toDF(*names)
    return renamed.select(
        *[(F.col(f"`{n}`").cast(types[n]) if n in types else F.col(f"`{n}`")).alias(n) for n in names]
    )


def report_records(spark: SparkSession, path: str) -> DataFrame:
    """(position, record): the text of every record of a stored report, headers left out.

    Positions run on through the files in name order. A line belongs to the
    record before it while a quote is open, so names may hold line breaks.
    """
    lines = read_numbered_lines(spark, path).withColumn(
        "__quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))
    in_file = Window.partitionBy("file_path").orderBy("line_no")
    quotes_before = F.coalesce(F.sum("__quotes").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = lines.withColumn("__starts", (quotes_before % 2 == 0).cast("int"))
    numbered = starts.withColumn("__record", F.sum("__starts").over(in_file))
    records = numbered.groupBy("file_path", "__record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__lines")).where("__record > 1")
    # One row per file.
    sizes = records.groupBy(F.col("file_path").alias("__file")).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__file", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    return records.join(offsets, F.col("file_path") == F.col("__file")).select(
        (F.col("__before") + F.col("__record") - 1).alias("position"), F.array_join("__lines.line", "\n").alias("record"))
