"""Out-of-market report jobs: the monthly report, the lifetime report,
the whole-table market split and its per-campaign, per-publisher and rollup views."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.config import CELL_KEY, DEFAULT_COLUMNS
from adreach.functions.dates import month_of
from adreach.functions.metrics import conditional_sum, metric_columns, total_sum
from adreach.operators import markets, report, revisions
from adreach.operators.revisions import latest_revision_rows, month_starts
from adreach.plans.exports import read_ingested, write_ingest
from adreach.plans.quality import merge_new_exports
from adreach.session import cut_lineage, fresh_dir
from adreach.sources import tables, versioned
from adreach.sources.delimited import read_headerless_csv, report_records, write_report_tsv

# Serviced markets and the out-of-market flag, shared by the statements below.
_FLAGGED = """
WITH serviced AS (SELECT DISTINCT dma FROM dma_markets WHERE serviced = 'Yes'),
flagged AS (
  SELECT d.*, substr(d.date, 1, 7) AS month,
         (d.designated_market_area_dma IS NULL OR NOT EXISTS
            (SELECT 1 FROM serviced s WHERE s.dma = d.designated_market_area_dma)) AS is_out,
         coalesce(d.impressions, 0) AS m_imps, coalesce(d.clicks, 0) AS m_clks,
         coalesce(d.lead_ct, 0) AS m_cttvlqs, coalesce(d.lead_vt, 0) AS m_vttvlqs,
         coalesce(d.order_am_ct, 0) + coalesce(d.order_nc_ct, 0) AS m_cttvord,
         coalesce(d.order_am_vt, 0) + coalesce(d.order_nc_vt, 0) AS m_vttvord
  FROM delivery_report d)
"""

_TWELVE = """
  CAST(coalesce(sum(m_imps), 0) AS BIGINT) AS total_imps,
  CAST(coalesce(sum(CASE WHEN is_out THEN m_imps ELSE 0 END), 0) AS BIGINT) AS out_imps,
  CAST(coalesce(sum(m_clks), 0) AS BIGINT) AS total_clks,
  CAST(coalesce(sum(CASE WHEN is_out THEN m_clks ELSE 0 END), 0) AS BIGINT) AS out_clks,
  CAST(coalesce(sum(m_cttvlqs), 0) AS BIGINT) AS total_cttvlqs,
  CAST(coalesce(sum(CASE WHEN is_out THEN m_cttvlqs ELSE 0 END), 0) AS BIGINT) AS out_cttvlqs,
  CAST(coalesce(sum(m_vttvlqs), 0) AS BIGINT) AS total_vttvlqs,
  CAST(coalesce(sum(CASE WHEN is_out THEN m_vttvlqs ELSE 0 END), 0) AS BIGINT) AS out_vttvlqs,
  CAST(coalesce(sum(m_cttvord), 0) AS BIGINT) AS total_cttvord,
  CAST(coalesce(sum(CASE WHEN is_out THEN m_cttvord ELSE 0 END), 0) AS BIGINT) AS out_cttvord,
  CAST(coalesce(sum(m_vttvord), 0) AS BIGINT) AS total_vttvord,
  CAST(coalesce(sum(CASE WHEN is_out THEN m_vttvord ELSE 0 END), 0) AS BIGINT) AS out_vttvord
"""

MONTHLY_SNAPSHOT_SQL = _FLAGGED + """
SELECT month, campaign, site_dcm AS publisher, placement_cost_structure AS buy_model,
""" + _TWELVE + """
FROM flagged GROUP BY 1, 2, 3, 4
"""

LIFETIME_SNAPSHOT_SQL = _FLAGGED + """,
lifetime AS (
  SELECT campaign, site_dcm AS publisher, placement_cost_structure AS buy_model,
""" + _TWELVE + """
  FROM flagged GROUP BY 1, 2, 3),
active AS (SELECT DISTINCT month, campaign FROM flagged WHERE month IS NOT NULL)
SELECT a.month, l.* FROM active a JOIN lifetime l ON a.campaign IS NOT DISTINCT FROM l.campaign
"""

MARKET_SPLIT_TOTALS_SQL = _FLAGGED + "SELECT " + _TWELVE + " FROM flagged"

MARKET_SPLIT_RATIOS_SQL = _FLAGGED + """
SELECT
  sum(CASE WHEN NOT is_out THEN coalesce(order_am_ct, 0) ELSE 0 END)::DOUBLE
    / nullif(sum(CASE WHEN is_out THEN coalesce(order_am_ct, 0) ELSE 0 END), 0) AS order_am_ct_ratio,
  sum(CASE WHEN NOT is_out THEN coalesce(order_am_vt, 0) ELSE 0 END)::DOUBLE
    / nullif(sum(CASE WHEN is_out THEN coalesce(order_am_vt, 0) ELSE 0 END), 0) AS order_am_vt_ratio,
  sum(CASE WHEN NOT is_out THEN coalesce(order_nc_ct, 0) ELSE 0 END)::DOUBLE
    / nullif(sum(CASE WHEN is_out THEN coalesce(order_nc_ct, 0) ELSE 0 END), 0) AS order_nc_ct_ratio,
  sum(CASE WHEN NOT is_out THEN coalesce(order_nc_vt, 0) ELSE 0 END)::DOUBLE
    / nullif(sum(CASE WHEN is_out THEN coalesce(order_nc_vt, 0) ELSE 0 END), 0) AS order_nc_vt_ratio
FROM flagged
"""

CAMPAIGN_MARKET_SPLIT_SQL = _FLAGGED + """
SELECT campaign,
  CAST(sum(m_imps) AS BIGINT) AS total_imps,
  CAST(sum(CASE WHEN is_out THEN m_imps ELSE 0 END) AS BIGINT) AS out_imps,
  CAST(sum(m_clks) AS BIGINT) AS total_clks,
  CAST(sum(CASE WHEN is_out THEN m_clks ELSE 0 END) AS BIGINT) AS out_clks,
  sum(CASE WHEN is_out THEN m_imps ELSE 0 END)::DOUBLE / nullif(sum(m_imps), 0) AS out_share
FROM flagged GROUP BY 1
"""

PUBLISHER_OUT_OF_MARKET_SHARE_SQL = _FLAGGED + """
SELECT month, site_dcm,
  CAST(sum(m_imps) AS BIGINT) AS total_imps,
  CAST(sum(CASE WHEN is_out THEN m_imps ELSE 0 END) AS BIGINT) AS out_imps,
  sum(CASE WHEN is_out THEN m_imps ELSE 0 END)::DOUBLE / nullif(sum(m_imps), 0) AS out_share
FROM flagged GROUP BY 1, 2
"""

REPORT_WITH_SUBTOTALS_SQL = _FLAGGED + """
SELECT CAST(CASE grouping(month, campaign, site_dcm) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  month, campaign, site_dcm AS publisher,
  CAST(sum(m_imps) AS BIGINT) AS total_imps,
  CAST(sum(CASE WHEN is_out THEN m_imps ELSE 0 END) AS BIGINT) AS out_imps,
  CAST(sum(m_clks) AS BIGINT) AS total_clks,
  CAST(sum(CASE WHEN is_out THEN m_clks ELSE 0 END) AS BIGINT) AS out_clks
FROM flagged GROUP BY ROLLUP (month, campaign, site_dcm)
"""

DMA_DELIVERY_TOTALS_SQL = _FLAGGED + """
SELECT designated_market_area_dma AS dma, NOT bool_or(is_out) AS serviced, count(*) AS rows,
  CAST(sum(m_imps) AS BIGINT) AS impressions, CAST(sum(m_clks) AS BIGINT) AS clicks,
  CAST(sum(coalesce(lead_ct, 0) + coalesce(lead_vt, 0) + coalesce(order_am_ct, 0) + coalesce(order_am_vt, 0)
           + coalesce(order_nc_ct, 0) + coalesce(order_nc_vt, 0)) AS BIGINT) AS conversions
FROM flagged GROUP BY 1
"""

SERVICED_MARKET_REACH_SQL = _FLAGGED + """
SELECT month, campaign,
  count(DISTINCT CASE WHEN impressions > 0 AND NOT is_out THEN designated_market_area_dma END) AS serviced_markets,
  count(DISTINCT CASE WHEN impressions > 0 AND is_out THEN designated_market_area_dma END) AS other_markets
FROM flagged GROUP BY 1, 2
"""

TOP_OUT_OF_MARKET_PUBLISHERS_SQL = _FLAGGED + """,
per AS (
  SELECT month, site_id, CAST(sum(CASE WHEN is_out THEN m_imps ELSE 0 END) AS BIGINT) AS out_imps,
         CAST(sum(m_imps) AS BIGINT) AS total_imps
  FROM flagged WHERE month IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY out_imps DESC, site_id ASC) AS rank
  FROM per WHERE out_imps > 0)
SELECT month, CAST(rank AS INTEGER) AS rank, site_id, out_imps, total_imps FROM ranked WHERE rank <= 5
"""

# Text of a record's field: null is empty, empty text is two quotes, and quotes protect what would break the record.
_FIELD = """CASE WHEN {0} IS NULL THEN '' WHEN {0} = '' THEN '""'
  WHEN regexp_matches({0}, '[\\t\\n\\r"]') THEN '"' || replace({0}, '"', '""') || '"' ELSE {0} END"""

REPORT_TSV_OUTPUT_SQL = "SELECT row_number() OVER (ORDER BY " + ", ".join(f"{k} NULLS FIRST" for k in report.REPORT_KEYS) + """) AS position,
  """ + " || chr(9) || ".join([_FIELD.format(k) for k in report.REPORT_KEYS] + metric_columns()) + """ AS record
FROM (""" + MONTHLY_SNAPSHOT_SQL + ")"

_LOOSE = "trim(regexp_replace(lower({0}), '[ \\t\\n\\r' || chr(160) || ']+', ' ', 'g'))"

MARKET_NAME_REPAIR_SQL = """
WITH listed AS (SELECT dma, bool_or(coalesce(serviced = 'Yes', false)) AS serviced FROM dma_markets GROUP BY 1),
forms AS (SELECT """ + _LOOSE.format("dma") + """ AS form, bool_or(serviced) AS serviced FROM listed GROUP BY 1 HAVING count(*) = 1),
rows AS (
  SELECT substr(d.date, 1, 7) AS month, d.campaign, coalesce(d.impressions, 0) AS imps,
    coalesce(l.serviced, false) AS exact, CASE WHEN l.dma IS NULL THEN coalesce(f.serviced, false) ELSE l.serviced END AS repaired
  FROM delivery_report d LEFT JOIN listed l ON l.dma = d.designated_market_area_dma
  LEFT JOIN forms f ON f.form = """ + _LOOSE.format("d.designated_market_area_dma") + """)
SELECT month, campaign, CAST(sum(imps) AS BIGINT) AS total_imps,
  CAST(sum(CASE WHEN exact THEN 0 ELSE imps END) AS BIGINT) AS out_imps,
  CAST(sum(CASE WHEN repaired THEN 0 ELSE imps END) AS BIGINT) AS out_imps_repaired
FROM rows GROUP BY 1, 2
"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.delivery(spark, data_dir), tables.markets(spark, data_dir)


def _stored(result: DataFrame, out_dir: str) -> DataFrame:
    """Write the report and return its rows as they were, whatever line breaks their names hold."""
    rows = cut_lineage(result)
    write_report_tsv(rows, out_dir)
    return rows


def monthly_snapshot_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each month's delivery per campaign, publisher and buy model, total and out of market.

    The report is written as tab-separated text sorted by month, campaign,
    publisher and buy model (into ``out_dir``, by default a new folder under
    the shared folder); the rows themselves are returned.
    """
    result = report.snapshot_monthly(*_inputs(spark, data_dir))
    return _stored(result, out_dir or fresh_dir(spark, "monthly_snapshot_report"))


def report_from_csv_files(spark: SparkSession, delivery: tuple[str, str], listings: tuple[str, str], out_dir: str | None = None) -> DataFrame:
    """The monthly report from headerless CSV files, also written as tab-separated text.

    ``delivery`` and ``listings`` (the markets) each name a data path and the sidecar with its column names.
    """
    types = dict(part.strip().split(" ", 1) for part in tables.DELIVERY_SCHEMA.split(","))
    result = report.snapshot_monthly(read_headerless_csv(spark, *delivery, types), read_headerless_csv(spark, *listings))
    return _stored(result, out_dir or fresh_dir(spark, "report_from_csv_files"))


def lifetime_snapshot_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per active month and campaign, the campaign's all-time totals per publisher
    and buy model, also written as tab-separated text."""
    result = report.snapshot_lifetime(*_inputs(spark, data_dir))
    return _stored(result, out_dir or fresh_dir(spark, "lifetime_snapshot_report"))


def market_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve total and out-of-market metrics over the whole delivery table, as one row."""
    return report.market_split_totals(*_inputs(spark, data_dir))


def market_split_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-market over out-of-market sums of the four order conversion measures (null for a zero divisor)."""
    return report.market_split_ratios(*_inputs(spark, data_dir))


def campaign_market_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: all-time impressions and clicks, their out-of-market part and share."""
    return report.campaign_market_split(*_inputs(spark, data_dir))


def publisher_out_of_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and publisher: the share of impressions delivered outside the serviced markets."""
    return report.publisher_out_of_market_share(*_inputs(spark, data_dir))


def report_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly impressions and clicks per campaign and publisher with rollup subtotals and a grand total."""
    return report.report_with_subtotals(*_inputs(spark, data_dir))


def dma_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery per market name with whether the advertiser services that market."""
    return report.dma_delivery_totals(*_inputs(spark, data_dir))


def serviced_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and campaign: how many serviced and other markets received impressions."""
    return report.serviced_market_reach(*_inputs(spark, data_dir))


def top_out_of_market_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: the five publishers with the most out-of-market impressions."""
    return report.top_out_of_market_publishers(*_inputs(spark, data_dir))


def report_tsv_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the monthly report as sorted tab-separated files, a header in each, and return their records.

    Every run writes a folder of its own under ``out_dir`` and makes it the
    current version, which replaces that of an earlier run.
    """
    out = out_dir or fresh_dir(spark, "report_tsv_output")
    path = f"{out}/run-{uuid.uuid4().hex}"
    write_report_tsv(report.snapshot_monthly(*_inputs(spark, data_dir)), path)
    versioned.commit_version(spark, out, path)
    return report_records(spark, path)


def publish_monthly_report(current: DataFrame, listings: DataFrame, folder: str) -> DataFrame:
    """Write the monthly report over ``current`` into a new folder and make it the current version under ``folder``."""
    path = f"{folder}/run-{uuid.uuid4().hex}"
    rows = _stored(report.snapshot_monthly(current, listings), path)
    versioned.commit_version(current.sparkSession, folder, path)
    return rows


def refresh_monthly_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in new raw exports, let them revise earlier numbers, and publish the monthly report anew.

    ``out_dir`` gets the quarantined lines, the merged delivery table and the
    report as tab-separated text; each run commits folders of its own, so a
    stopped run can be repeated.
    """
    out = out_dir or fresh_dir(spark, "refresh_monthly_report")
    current = merge_new_exports(spark, data_dir, f"{out}/merge")
    return publish_monthly_report(current, tables.markets(spark, data_dir), f"{out}/report")


def report_as_of(spark: SparkSession, data_dir: str, as_of: list[date] | None = None) -> DataFrame:
    """The monthly report as it stood at the start of every past month, or of the days ``as_of``.

    Each report counts a delivery cell once, with the latest numbers exported before its date.
    """
    exports = tables.exports(spark, data_dir)
    # Stored once, as the rows are read several times.
    ingest_path = fresh_dir(spark, "report_as_of")
    write_ingest(tables.export_lines(spark, data_dir), ingest_path)
    parsed = read_ingested(spark, ingest_path)
    columns = tables.column_names(tables.PARSED_SCHEMA)
    delivery, listings = _inputs(spark, data_dir)
    rows = delivery.select(*columns).unionByName(parsed.select(*columns))
    return revisions.report_as_of(rows, exports, listings, month_starts(exports) if as_of is None else as_of)


def report_restatements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published report figures that the new raw exports change, with old and new values."""
    delivery, listings = _inputs(spark, data_dir)
    # Versions of a cell are compared by shuffling them, so they hold only what the report reads.
    columns = dict.fromkeys(("export_id", "line_no", *CELL_KEY, *report.report_columns(delivery)))
    old = report.snapshot_monthly(latest_revision_rows(delivery.select(*columns), tables.exports(spark, data_dir)), listings)
    return report.restatements(old, refresh_monthly_report(spark, data_dir, out_dir))


def market_name_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per month and campaign, impressions out of market as delivered and once misspelled market names are repaired.

    The names to correct (as delivered, and the listed name each stands for) are written to ``out_dir``.
    """
    out = out_dir or fresh_dir(spark, "market_name_repair")
    delivery, listings = _inputs(spark, data_dir)
    market = DEFAULT_COLUMNS.market
    # The delivery rows are read once; the rest works on one row per month, campaign and market.
    groups = cut_lineage(delivery.groupBy(month_of(DEFAULT_COLUMNS.date).alias("month"), "campaign", market).agg(
        total_sum(("impressions",)).alias("impressions")))
    markets.repaired_names(groups.select(market), listings).write.mode("errorifexists").parquet(out)
    names = spark.read.parquet(out)
    meant = groups.join(names, groups[market] == names["name"], "left").withColumn("meant", F.coalesce("listed_name", market))
    flagged = markets.flag_out_of_market(markets.flag_out_of_market(meant, listings), listings,
                                         replace(DEFAULT_COLUMNS, market="meant"), flag="still_out")
    return flagged.groupBy("month", "campaign").agg(
        total_sum(("impressions",)).alias("total_imps"),
        conditional_sum(F.col("out_of_market"), ("impressions",)).alias("out_imps"),
        conditional_sum(F.col("still_out"), ("impressions",)).alias("out_imps_repaired"))
