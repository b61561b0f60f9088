"""Jobs around the monthly report: take a faulty export back, claim costs from publishers,
estimate delivery without a market name, and explain what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.config import DEFAULT_COLUMNS
from adreach.functions.dates import month_of
from adreach.operators import analytics, claims, drivers, identity, levels, markets, revisions, splits
from adreach.operators.joins import bounded_broadcast
from adreach.plans.exports import read_ingested
from adreach.plans.quality import merge_new_exports
from adreach.plans.reports import _FLAGGED, _LOOSE, publish_monthly_report
from adreach.session import cut_lineage, fresh_dir
from adreach.sources import tables, versioned

# The listed market that each delivered market text stands for.
_MEANT = """
listed AS (SELECT dma, bool_or(coalesce(serviced = 'Yes', false)) AS serviced FROM dma_markets WHERE dma IS NOT NULL GROUP BY 1),
forms AS (SELECT """ + _LOOSE.format("dma") + """ AS form, min(dma) AS dma FROM listed GROUP BY 1 HAVING count(*) = 1),
texts AS (SELECT DISTINCT designated_market_area_dma AS market FROM delivery_report),
named AS (
  SELECT t.market, coalesce(l.dma, f.dma) AS dma FROM texts t LEFT JOIN listed l ON l.dma = t.market
  LEFT JOIN forms f ON f.form = """ + _LOOSE.format("t.market") + """),
meant AS (SELECT n.market, l.dma, l.serviced FROM named n JOIN listed l USING (dma))
"""

UNKNOWN_MARKET_ALLOCATION_SQL = "WITH " + _MEANT + """,
per AS (
  SELECT substr(d.date, 1, 7) AS month, d.campaign_id, m.dma, m.serviced, sum(d.impressions) AS imps
  FROM delivery_report d LEFT JOIN meant m ON m.market = d.designated_market_area_dma
  WHERE d.impressions >= 0 GROUP BY ALL HAVING sum(d.impressions) > 0),
total AS (
  SELECT *, coalesce(sum(imps) FILTER (dma IS NOT NULL) OVER w, 0) AS located, coalesce(sum(imps) FILTER (dma IS NULL) OVER w, 0) AS lost
  FROM per WINDOW w AS (PARTITION BY month, campaign_id))
SELECT month, campaign_id, dma, serviced, CAST(CASE WHEN dma IS NULL THEN 0 ELSE imps END AS BIGINT) AS located_imps,
  CASE WHEN dma IS NULL THEN imps ELSE imps + imps::DOUBLE * lost / located END::DOUBLE AS estimated_imps
FROM total WHERE dma IS NOT NULL OR located = 0
"""

OUT_OF_MARKET_CLAIMS_SQL = "WITH RECURSIVE " + _MEANT + """,
sites AS (
  SELECT DISTINCT site_id, trim(regexp_replace(lower(replace(replace(site_dcm, ',', ''), '"', '')), ' +', ' ', 'g')) AS name
  FROM delivery_report),
links AS (SELECT DISTINCT a.site_id AS a, b.site_id AS b FROM sites a JOIN sites b USING (name)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
publishers AS (SELECT a AS site_id, min(b) AS publisher_key FROM reached GROUP BY 1),
times AS (SELECT DISTINCT export_id, exported_at FROM report_exports),
ranked AS (
  SELECT d.*, row_number() OVER (
           PARTITION BY date, campaign_id, site_id, placement_id, designated_market_area_dma
           ORDER BY t.exported_at DESC NULLS LAST, d.export_id DESC, d.line_no DESC) AS version
  FROM delivery_report d LEFT JOIN times t USING (export_id))
SELECT p.publisher_key, substr(d.date, 1, 7) AS month, sum(coalesce(media_cost, 0)) AS total_cost,
  sum(CASE WHEN l.serviced THEN 0 ELSE coalesce(media_cost, 0) END) AS out_cost,
  sum(CASE WHEN NOT m.serviced THEN coalesce(media_cost, 0) ELSE 0 END) AS claim_cost
FROM ranked d JOIN publishers p USING (site_id) LEFT JOIN listed l ON l.dma = d.designated_market_area_dma
LEFT JOIN meant m ON m.market = d.designated_market_area_dma
WHERE version = 1 GROUP BY 1, 2
"""

REPORT_CHANGE_DRIVERS_SQL = _FLAGGED + """,
leaves AS (
  SELECT month, CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT) AS no, campaign, site_dcm AS publisher,
    placement_cost_structure AS buy_model, designated_market_area_dma AS market, sum(CASE WHEN is_out THEN m_imps ELSE 0 END) AS imps
  FROM flagged WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY ALL),
months AS (SELECT month, no, sum(imps) AS total FROM leaves GROUP BY ALL),
pairs AS (SELECT m.month, m.no, p.total AS before FROM months m JOIN months p ON p.no = m.no - 1),
sides AS (
  SELECT p.month, p.before, l.* EXCLUDE (month, no), l.no < p.no AS earlier FROM pairs p JOIN leaves l ON l.no IN (p.no, p.no - 1)),
sums AS (
  SELECT month, before, campaign, publisher, buy_model, market, 15 - grouping(market, buy_model, publisher, campaign) AS fixed,
    sum(CASE WHEN earlier THEN imps ELSE 0 END) AS prev, sum(CASE WHEN earlier THEN 0 ELSE imps END) AS now
  FROM sides GROUP BY month, before, CUBE (campaign, publisher, buy_model, market)),
matters AS (SELECT * FROM sums WHERE fixed > 0 AND now <> prev AND abs(now - prev) >= 0.05 * before)
SELECT month, concat_ws(',', CASE WHEN fixed & 1 > 0 THEN 'campaign' END, CASE WHEN fixed & 2 > 0 THEN 'publisher' END,
    CASE WHEN fixed & 4 > 0 THEN 'buy_model' END, CASE WHEN fixed & 8 > 0 THEN 'market' END) AS keys,
  campaign, publisher, buy_model, market, CAST(prev AS BIGINT) AS prev_out_imps, CAST(now AS BIGINT) AS out_imps,
  CAST(now - prev AS BIGINT) AS change
FROM matters g WHERE NOT EXISTS (
  SELECT 1 FROM matters n WHERE n.month = g.month AND n.fixed <> g.fixed AND n.fixed & g.fixed = g.fixed
    AND (g.fixed & 1 = 0 OR n.campaign IS NOT DISTINCT FROM g.campaign)
    AND (g.fixed & 2 = 0 OR n.publisher IS NOT DISTINCT FROM g.publisher)
    AND (g.fixed & 4 = 0 OR n.buy_model IS NOT DISTINCT FROM g.buy_model)
    AND (g.fixed & 8 = 0 OR n.market IS NOT DISTINCT FROM g.market))
"""


def largest_export(lines: DataFrame) -> int | None:
    """The export with the most raw lines, the smallest id among equals; None without lines."""
    row = lines.groupBy("export_id").count().orderBy(F.desc("count"), "export_id").first()
    return None if row is None else row["export_id"]


def withdraw_export(spark: SparkSession, data_dir: str, export_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Take a faulty export back out of the stored delivery table and publish the monthly report anew.

    Every cell that held the export's numbers returns to the latest ones of the
    other exports, or leaves the table if there are none; these cells are
    returned with both. The default is the largest raw export. ``out_dir`` gets
    the merged table, its version without the export, and the report.
    """
    out = out_dir or fresh_dir(spark, "withdraw_export")
    lines, delivery, exports = tables.export_lines(spark, data_dir), tables.delivery(spark, data_dir), tables.exports(spark, data_dir)
    faulty = largest_export(lines) if export_id is None else export_id
    current = merge_new_exports(spark, data_dir, out)
    parsed = read_ingested(spark, versioned.current_version(spark, f"{out}/ingest"))
    cells = cut_lineage(revisions.withdrawn_cells(current, delivery.select(*current.columns).unionByName(parsed), exports, faulty))
    kept = current.where(~F.col("export_id").eqNullSafe(F.lit(faulty)))
    versioned.write_version(kept.unionByName(cells.where("now is not null").select("now.*")), f"{out}/delivery")
    publish_monthly_report(versioned.read_current(spark, f"{out}/delivery", tables.PARSED_SCHEMA), tables.markets(spark, data_dir), f"{out}/report")
    return cells.select(
        *(F.col(f"before.{k}").alias(k) for k in revisions.CELL_KEY), F.col("now.export_id").alias("restored_export_id"),
        *(F.col(f"{side}.{m}").alias(f"{name}_{m}") for m in ("impressions", "clicks") for side, name in (("before", "old"), ("now", "new"))))


def out_of_market_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per publisher and month: cost, its part outside the serviced markets, and the part to claim back.

    Only the latest numbers of a cell count. The claimed delivery rows are
    written to ``out_dir`` as evidence, in one folder per publisher
    (``splits.read_piece`` reads one).
    """
    out = out_dir or fresh_dir(spark, "out_of_market_claims")
    delivery, listings = tables.delivery(spark, data_dir), tables.markets(spark, data_dir)
    publishers = bounded_broadcast(cut_lineage(identity.publisher_components(delivery).select("site_id", "publisher_key")))
    latest = revisions.latest_revision_rows(delivery, tables.exports(spark, data_dir))
    flagged = claims.flag_claims(latest.join(publishers, "site_id", "left"), listings)
    splits.write_split(flagged.where("claimed").drop("out_of_market", "claimed"), "publisher_key", out)
    return claims.claim_totals(flagged)


def unknown_market_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, campaign and market: known impressions, and an estimate that includes those without a usable market name."""
    groups = tables.delivery(spark, data_dir).where("impressions >= 0").groupBy(
        month_of(DEFAULT_COLUMNS.date).alias("month"), "campaign_id", DEFAULT_COLUMNS.market).agg(F.sum("impressions").alias("impressions"))
    return markets.allocate_unknown_markets(cut_lineage(groups), tables.markets(spark, data_dir))


def report_change_drivers(spark: SparkSession, data_dir: str, share: str = "0.05") -> DataFrame:
    """The groups behind each month's change in out-of-market impressions against the month before."""
    return drivers.change_drivers(tables.delivery(spark, data_dir), tables.markets(spark, data_dir), share)


def delivery_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of days on which each campaign's delivery kept its level."""
    return levels.level_shifts(analytics.daily_campaign_delivery(tables.delivery(spark, data_dir)))
