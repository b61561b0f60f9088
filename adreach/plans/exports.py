"""Raw export jobs: envelope stripping, header names, parsing, quarantine, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.session import fresh_dir
from adreach.sources import exports, tables
from adreach.sources.textfiles import numbered_export_lines

STRIP_EXPORT_ENVELOPE_SQL = """
SELECT e.export_id, e.line_no, e.line FROM export_lines e
JOIN (SELECT export_id, max(line_no) AS last FROM export_lines GROUP BY 1) m USING (export_id)
WHERE e.line_no > 10 AND e.line_no < m.last
"""

# Header cleaning rules in DuckDB, applied to one display name ``n``.
_CLEAN = """trim(replace(replace(replace(replace(replace(replace(replace(replace(
  translate(CASE WHEN contains(lower(n), ',') THEN replace(replace(lower(n), '.,', '_'), ',', '_') ELSE lower(n) END,
            chr(10) || chr(13) || '()', ''),
  '%', 'percent'), ' - ', '_'), '-', '_'), ' : ', '_'), ': ', ' '), '_:', ' '), '/', '_'), ' ', '_'),
  ' ' || chr(9) || chr(10) || chr(13))"""

_HEADER_FIELDS = """
WITH h AS (
  SELECT export_id, regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM export_lines WHERE line_no = 10),
f AS (
  SELECT export_id, CAST(generate_subscripts(raw, 1) AS INTEGER) AS position, unnest(raw) AS r FROM h),
d AS (
  SELECT export_id, position,
    CASE WHEN length(r) >= 2 AND starts_with(r, '"') AND ends_with(r, '"')
         THEN replace(substr(r, 2, length(r) - 2), '""', '"') ELSE r END AS n
  FROM f),
c AS (SELECT export_id, position, n AS display_name, """ + _CLEAN + """ AS column_name FROM d)
"""

CLEAN_HEADER_NAMES_SQL = _HEADER_FIELDS + """
SELECT export_id, position, display_name, column_name,
  count(*) OVER (PARTITION BY export_id, column_name) > 1 AS collides
FROM c
"""

EXPORT_SCHEMA_CHECK_SQL = _HEADER_FIELDS + """,
g AS (
  SELECT export_id, CAST(count(*) AS INTEGER) AS n_columns, list(column_name) AS names,
    count(DISTINCT column_name) < count(*) AS has_collision
  FROM c GROUP BY 1),
p AS (
  SELECT *, CASE WHEN list_contains(names, 'site_dcm') THEN 'dcm'
                 WHEN list_contains(names, 'site_dfa') THEN 'dfa' END AS publisher_naming
  FROM g),
m AS (
  SELECT *, list_sort(list_filter(
      ['activity_group_lead_signup_click_through_conversions', 'activity_group_lead_signup_view_through_conversions',
       'campaign', 'clicks', 'date', 'designated_market_area_dma', 'impressions',
       'order_confirm_plan_order_am_click_through_conversions', 'order_confirm_plan_order_am_view_through_conversions',
       'order_confirm_plan_order_nc_click_through_conversions', 'order_confirm_plan_order_nc_view_through_conversions',
       'placement_cost_structure']
      || CASE WHEN publisher_naming IS NULL THEN ['site_dcm'] ELSE [] END,
      lambda x: NOT list_contains(names, x))) AS missing
  FROM p)
SELECT export_id, n_columns, publisher_naming, missing, has_collision, len(missing) = 0 AND NOT has_collision AS valid
FROM m
"""

PREPARE_EXPORT_SQL = """
SELECT e.export_id, e.line_no, regexp_replace(e.line, '\\r$', '') AS line FROM export_lines e
JOIN (SELECT export_id, max(line_no) AS last FROM export_lines GROUP BY 1) m USING (export_id)
WHERE e.line_no > 10 AND e.line_no < m.last AND trim(regexp_replace(e.line, '\\r$', '')) <> ''
ORDER BY md5('42:' || e.export_id || ':' || e.line_no) LIMIT 750
"""


def strip_export_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines without each file's ten leading lines and footer."""
    return exports.strip_envelope(tables.export_lines(spark, data_dir))


def clean_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned column name of every display header of every export."""
    return exports.clean_header_names(tables.export_lines(spark, data_dir))


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: header size, publisher naming, missing required names, collisions."""
    return exports.export_schema_check(tables.export_lines(spark, data_dir))


def parse_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines parsed with comma stripping, with a corrupt-line flag."""
    return exports.parse_lines_stripping(tables.export_lines(spark, data_dir))


def corrupt_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot be parsed, with the reason."""
    return exports.corrupt_lines(tables.export_lines(spark, data_dir))


def write_ingest(lines: DataFrame, out_dir: str) -> None:
    """Classify every data line once and store it with its ``outcome``, ``delivery`` or
    ``quarantine`` (quarantined lines keep their reason and text).

    The outcome is a column: a folder for each would have every task sort its lines by it."""
    exports.with_outcome(lines).write.mode("errorifexists").parquet(out_dir)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    stored = spark.read.schema(tables.PARSED_SCHEMA + ", reason string, line string, outcome string").parquet(out_dir)
    return stored.where(F.col("outcome") == "delivery").select(*tables.column_names(tables.PARSED_SCHEMA))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    stored = spark.read.schema(tables.PARSED_SCHEMA + ", reason string, line string, outcome string").parquet(out_dir)
    return stored.where(F.col("outcome") == "quarantine").select("export_id", "line_no", "reason", "line")


def ingest_raw_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest: strip envelopes, parse each export by its own header, store
    good rows as the delivery table and corrupt lines in quarantine; return the
    stored delivery rows."""
    out = out_dir or fresh_dir(spark, "ingest_raw_exports")
    write_ingest(tables.export_lines(spark, data_dir), out)
    return read_ingested(spark, out)


def prepare_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, sample_size: int = 750,
                   seed: int = 42) -> DataFrame:
    """Trim raw exports, write them as gzip text with a cleaned-name sidecar per
    export, and store a fixed sample of the non-blank data lines; return the sample."""
    from adreach.sources.delimited import write_prepared_exports

    out = out_dir or fresh_dir(spark, "prepare_export")
    return write_prepared_exports(tables.export_lines(spark, data_dir), out, sample_size, seed)


def load_display_header_files(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load export files that begin with a display header (folders ``export_id=<id>``) as one table.

    All lines are stored once under ``out_dir``: loaded rows in
    ``outcome=loaded``, lines of the wrong size and files whose cleaned names
    collide, with their reason and text, in ``outcome=set_aside``. Returns the rows.
    """
    out = out_dir or fresh_dir(spark, "load_display_header_files")
    rows = exports.display_header_rows(numbered_export_lines(spark, files_dir))
    bad = F.col("reason").isNotNull()
    # Each folder is written by itself: one write to both would hold and sort all lines of a task.
    rows.where(~bad).withColumn("line", F.lit(None).cast("string")).write.mode("errorifexists").parquet(f"{out}/outcome=loaded")
    rows.where(bad).write.mode("errorifexists").parquet(f"{out}/outcome=set_aside")
    return spark.read.schema(rows.schema.add("outcome", "string")).parquet(out).where("outcome = 'loaded'").select(
        "export_id", *exports.DISPLAY_COLUMNS)
