"""Data-quality, revision and register jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.operators import approx, identity, quality, revisions, sampling, splits
from adreach.plans.analytics import _DAY
from adreach.session import fresh_dir
from adreach.sources import tables

_CELL = "date, campaign_id, site_id, placement_id, designated_market_area_dma"

DUPLICATE_DELIVERY_ROWS_SQL = """
SELECT export_id, line_no, count(*) AS copies, count(DISTINCT d) = 1 AS identical
FROM delivery_report d GROUP BY 1, 2 HAVING count(*) > 1
"""

LATEST_REVISION_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT export_id, exported_at FROM report_exports),
v AS (
  SELECT d.*, row_number() OVER (
           PARTITION BY {_CELL}
           ORDER BY r.exported_at DESC NULLS LAST, d.export_id DESC, d.line_no DESC) AS rn
  FROM delivery_report d LEFT JOIN r USING (export_id))
SELECT * EXCLUDE (rn) FROM v WHERE rn = 1
"""

REVISION_DELTAS_SQL = f"""
WITH r AS (SELECT DISTINCT export_id, exported_at FROM report_exports),
l AS (SELECT DISTINCT ON (export_id, line_no) * FROM delivery_report),
v AS (
  SELECT {_CELL}, l.export_id, l.impressions,
    lag(l.export_id) OVER w AS prev_export_id, lag(l.impressions) OVER w AS prev_impressions,
    row_number() OVER w AS version
  FROM l LEFT JOIN r USING (export_id)
  WINDOW w AS (PARTITION BY {_CELL} ORDER BY r.exported_at ASC NULLS FIRST, l.export_id, l.line_no))
SELECT {_CELL}, export_id, prev_export_id, impressions, prev_impressions, impressions - prev_impressions AS delta
FROM v WHERE version > 1
"""

LATE_DELIVERY_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT export_id, period_start FROM report_exports),
l AS (SELECT DISTINCT export_id, line_no, {_DAY} AS day FROM delivery_report)
SELECT l.export_id, l.line_no, l.day, r.period_start, CAST(r.period_start - l.day AS INTEGER) AS days_late
FROM l JOIN r USING (export_id) WHERE l.day IS NOT NULL AND l.day < r.period_start
"""

EXPORT_ROW_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT export_id, period_start FROM report_exports),
d AS (SELECT export_id, line_no, {_DAY} AS day FROM delivery_report)
SELECT d.export_id, count(*) AS rows, count(DISTINCT d.line_no) AS lines,
  count(*) - count(DISTINCT d.line_no) AS repeated_rows,
  count(DISTINCT CASE WHEN d.day < r.period_start THEN d.line_no END) AS late_lines,
  bool_or(r.export_id IS NOT NULL) AS registered
FROM d LEFT JOIN r USING (export_id) GROUP BY 1
"""

EXPORT_PERIOD_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT export_id, account, period_start, period_end FROM report_exports)
SELECT a.account, a.export_id AS export_a, b.export_id AS export_b,
  CAST(least(a.period_end, b.period_end) - greatest(a.period_start, b.period_start) + 1 AS INTEGER) AS overlap_days
FROM r a JOIN r b ON a.account = b.account AND a.export_id < b.export_id
  AND a.period_start <= b.period_end AND b.period_start <= a.period_end
"""

VALIDATE_DELIVERY_ROWS_SQL = """
WITH g AS (SELECT export_id, line_no, count(*) AS copies, any_value(d) AS r FROM delivery_report d GROUP BY 1, 2),
c AS (
  SELECT export_id, line_no, list_filter([
    CASE WHEN r.date IS NOT NULL AND (NOT regexp_matches(r.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              OR try_strptime(r.date, '%Y-%m-%d') IS NULL) THEN 'bad_date' END,
    CASE WHEN r.clicks > r.impressions THEN 'clicks_over_impressions' END,
    CASE WHEN r.placement_cost_structure IS NULL THEN 'null_buy_model' END,
    CASE WHEN r.date IS NULL THEN 'null_date' END,
    CASE WHEN r.designated_market_area_dma IS NULL THEN 'null_market' END,
    CASE WHEN r.impressions IS NULL OR r.clicks IS NULL OR r.lead_ct IS NULL OR r.lead_vt IS NULL
              OR r.order_am_ct IS NULL OR r.order_am_vt IS NULL OR r.order_nc_ct IS NULL
              OR r.order_nc_vt IS NULL THEN 'null_measure' END,
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN r.designated_market_area_dma IS NOT NULL AND NOT EXISTS
      (SELECT 1 FROM dma_markets m WHERE m.dma = r.designated_market_area_dma) THEN 'unlisted_market' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM g)
SELECT export_id, line_no, reasons FROM c WHERE len(reasons) > 0
"""

APPROX_DISTINCT_MARKETS_EXACT_SQL = """
SELECT campaign_id, count(*) AS rows, count(DISTINCT designated_market_area_dma)::DOUBLE AS approx_markets
FROM delivery_report GROUP BY 1
"""

SAMPLE_DELIVERY_ROWS_SQL = """
SELECT * FROM delivery_report
ORDER BY md5('42:' || export_id || ':' || line_no), export_id, line_no LIMIT 750
"""

SPLIT_BY_BUY_MODEL_SQL = """
SELECT nullif(placement_cost_structure, '') AS buy_model, count(*) AS rows,
  CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
FROM delivery_report GROUP BY 1
"""

SPLIT_BY_MONTH_SQL = """
SELECT nullif(substr(date, 1, 7), '') AS month, count(*) AS rows,
  CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
FROM delivery_report GROUP BY 1
"""



def duplicate_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded more than once, with whether the copies agree."""
    return revisions.duplicate_lines(tables.delivery(spark, data_dir))


def latest_revision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current delivery table: each cell from the latest export that reported it."""
    return revisions.latest_revision_rows(tables.delivery(spark, data_dir), tables.exports(spark, data_dir))


def revision_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each re-reported cell's impressions changed against its previous version."""
    return revisions.revision_deltas(tables.delivery(spark, data_dir), tables.exports(spark, data_dir))


def late_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose day falls before their export's period."""
    return quality.late_delivery_rows(tables.delivery(spark, data_dir), tables.exports(spark, data_dir))


def export_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: rows, lines, repeated rows, late lines and registration."""
    return quality.export_row_counts(tables.delivery(spark, data_dir), tables.exports(spark, data_dir))


def export_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one account's exports whose periods overlap, with the shared days."""
    return quality.export_period_overlaps(tables.exports(spark, data_dir))


def validate_delivery_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every line; write passing lines to ``<out>/lines/status=clean`` and failing lines with
    their reasons to ``<out>/lines/status=quarantine``; return the failures.

    Each folder is written by itself: one write to both would sort all lines by status."""
    out = out_dir or fresh_dir(spark, "validate_delivery_rows")
    checked = quality.check_delivery_rows(tables.delivery(spark, data_dir), tables.markets(spark, data_dir))
    for status, lines in (("clean", checked.where(F.size("reasons") == 0)), ("quarantine", checked.where(F.size("reasons") > 0))):
        lines.write.mode("errorifexists").parquet(f"{out}/lines/status={status}")
    failed = spark.read.parquet(f"{out}/lines/status=quarantine")
    return failed.select("export_id", "line_no", "reasons")


def approx_distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: rows and an approximate count of distinct markets."""
    return approx.approx_distinct_markets(tables.delivery(spark, data_dir))


def approx_ctr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: approximate median, p90 and p99 of row-level CTR."""
    return approx.approx_ctr_percentiles(tables.delivery(spark, data_dir))


def approx_top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: publishers holding at least 1% of the month's impressions."""
    return approx.approx_top_publishers(tables.delivery(spark, data_dir))


def publisher_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site ids and name spellings that refer to the same publisher."""
    return identity.publisher_components(tables.delivery(spark, data_dir))


def sample_delivery_rows(spark: SparkSession, data_dir: str, n: int = 750, seed: int = 42) -> DataFrame:
    """A fixed-size, repeatable sample of delivery rows."""
    return sampling.sample_rows(tables.delivery(spark, data_dir), n, seed)


def split_by_buy_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store delivery rows in one folder per buy model; summarise the stored pieces."""
    out = out_dir or fresh_dir(spark, "split_by_buy_model")
    splits.write_split(tables.delivery(spark, data_dir), "placement_cost_structure", out)
    pieces = spark.read.schema(tables.DELIVERY_SCHEMA).parquet(out)
    return splits.piece_summary(pieces, "placement_cost_structure", "buy_model")


def split_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store delivery rows in one folder per month; summarise the stored pieces."""
    out = out_dir or fresh_dir(spark, "split_by_month")
    splits.write_split(splits.with_month(tables.delivery(spark, data_dir)), "month", out)
    pieces = spark.read.schema(tables.DELIVERY_SCHEMA + ", month string").parquet(out)
    return splits.piece_summary(pieces, "month", "month")


def merge_new_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw exports (quarantining corrupt lines), upsert them into the
    delivery table by cell, and commit the merged table as a new version.

    Each step commits a new folder under ``out_dir``; a run stopped part-way
    leaves uncommitted folders that readers ignore, so rerunning is safe.
    """
    from adreach.plans.exports import read_ingested
    from adreach.sources import exports as raw
    from adreach.sources import versioned

    out = out_dir or fresh_dir(spark, "merge_new_exports")
    # Not stored by outcome, as every task would then sort its lines.
    ingest_path = versioned.write_version(raw.with_outcome(tables.export_lines(spark, data_dir)), f"{out}/ingest")
    source = read_ingested(spark, ingest_path)
    columns = tables.column_names(tables.PARSED_SCHEMA)
    merged = revisions.merge_latest(tables.delivery(spark, data_dir), source, tables.exports(spark, data_dir), columns)
    versioned.write_version(merged, f"{out}/delivery")
    return versioned.read_current(spark, f"{out}/delivery", tables.PARSED_SCHEMA)


def publisher_rows_normalised(spark: SparkSession, data_dir: str, publisher: str = "Belultem Media, Inc") -> DataFrame:
    """One publisher's delivery rows over all its name spellings and site ids."""
    return identity.rows_of_publisher(tables.delivery(spark, data_dir), publisher)
