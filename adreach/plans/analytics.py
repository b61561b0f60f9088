"""Delivery analyses: daily and monthly trends, rates, rankings, mixes and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreach.operators import analytics as ops
from adreach.sources import tables

# Day of a delivery row in DuckDB: YYYY-MM-DD or MM/DD/YYYY calendar dates only.
_DAY = """coalesce(
  CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d') END,
  CASE WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y') END)::DATE"""

DAILY_CAMPAIGN_DELIVERY_SQL = f"""
WITH d AS (SELECT *, {_DAY} AS day FROM delivery_report)
SELECT campaign_id, day, count(*) AS rows,
  CAST(coalesce(sum(coalesce(impressions, 0)), 0) AS BIGINT) AS impressions,
  CAST(coalesce(sum(coalesce(clicks, 0)), 0) AS BIGINT) AS clicks,
  CAST(sum(coalesce(lead_ct, 0) + coalesce(lead_vt, 0) + coalesce(order_am_ct, 0) + coalesce(order_am_vt, 0)
           + coalesce(order_nc_ct, 0) + coalesce(order_nc_vt, 0)) AS BIGINT) AS conversions
FROM d WHERE day IS NOT NULL GROUP BY 1, 2
"""

CAMPAIGN_CTR_BY_PUBLISHER_SQL = """
SELECT campaign_id, site_id, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
  CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
  sum(coalesce(clicks, 0))::DOUBLE / nullif(sum(coalesce(impressions, 0)), 0) AS ctr
FROM delivery_report GROUP BY 1, 2
"""

CONVERSION_RATES_BY_BUY_MODEL_SQL = """
WITH g AS (
  SELECT substr(date, 1, 7) AS month, placement_cost_structure AS buy_model,
    CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
    CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
    CAST(sum(coalesce(lead_ct, 0) + coalesce(order_am_ct, 0) + coalesce(order_nc_ct, 0)) AS BIGINT) AS ct_conv,
    CAST(sum(coalesce(lead_vt, 0) + coalesce(order_am_vt, 0) + coalesce(order_nc_vt, 0)) AS BIGINT) AS vt_conv
  FROM delivery_report GROUP BY 1, 2)
SELECT *, ct_conv::DOUBLE / nullif(clicks, 0) AS ct_rate, (vt_conv * 1000)::DOUBLE / nullif(impressions, 0) AS vt_rate
FROM g
"""

TOP_CAMPAIGNS_BY_MONTH_SQL = """
WITH per AS (
  SELECT substr(date, 1, 7) AS month, campaign_id, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
  FROM delivery_report WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY impressions DESC, campaign_id ASC) AS rank FROM per)
SELECT month, CAST(rank AS INTEGER) AS rank, campaign_id, impressions FROM r WHERE rank <= 10
"""

MONTH_OVER_MONTH_CHANGE_SQL = """
WITH m AS (
  SELECT campaign_id, substr(date, 1, 7) AS month, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
  FROM delivery_report WHERE regexp_matches(substr(date, 1, 7), '^[0-9]{4}-(0[1-9]|1[0-2])$') GROUP BY 1, 2)
SELECT a.campaign_id, a.month, a.impressions, coalesce(b.impressions, 0) AS prev_impressions,
  a.impressions - coalesce(b.impressions, 0) AS change,
  (a.impressions - coalesce(b.impressions, 0))::DOUBLE / nullif(coalesce(b.impressions, 0), 0) AS change_ratio
FROM m a LEFT JOIN m b ON a.campaign_id = b.campaign_id
  AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

CUMULATIVE_CAMPAIGN_DELIVERY_SQL = f"""
WITH d AS (
  SELECT campaign_id, {_DAY} AS day, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
  FROM delivery_report GROUP BY 1, 2)
SELECT campaign_id, day, impressions,
  CAST(sum(impressions) OVER (PARTITION BY campaign_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_impressions
FROM d WHERE day IS NOT NULL
"""

PUBLISHER_RANK_IN_CAMPAIGN_SQL = """
WITH p AS (
  SELECT campaign_id, site_id, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
  FROM delivery_report GROUP BY 1, 2)
SELECT campaign_id, site_id, impressions,
  CAST(dense_rank() OVER (PARTITION BY campaign_id ORDER BY impressions DESC) AS INTEGER) AS rank,
  impressions::DOUBLE / nullif(sum(impressions) OVER (PARTITION BY campaign_id), 0) AS share
FROM p
"""

BUY_MODEL_MIX_SQL = """
WITH p AS (
  SELECT campaign_id, placement_cost_structure AS buy_model,
    CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
    sum(coalesce(media_cost, 0.0)) AS media_cost
  FROM delivery_report GROUP BY 1, 2)
SELECT *, impressions::DOUBLE / nullif(sum(impressions) OVER (PARTITION BY campaign_id), 0) AS imps_share,
  media_cost / nullif(sum(media_cost) OVER (PARTITION BY campaign_id), 0) AS cost_share
FROM p
"""

BUY_MODEL_PIVOT_SQL = """
SELECT substr(date, 1, 7) AS month, campaign,
  CAST(sum(CASE WHEN placement_cost_structure = 'CPM' THEN coalesce(impressions, 0) ELSE 0 END) AS BIGINT) AS imps_cpm,
  CAST(sum(CASE WHEN placement_cost_structure = 'CPC' THEN coalesce(impressions, 0) ELSE 0 END) AS BIGINT) AS imps_cpc,
  CAST(sum(CASE WHEN placement_cost_structure = 'Flat Rate' THEN coalesce(impressions, 0) ELSE 0 END) AS BIGINT) AS imps_flat_rate,
  CAST(sum(CASE WHEN placement_cost_structure = 'CPA' THEN coalesce(impressions, 0) ELSE 0 END) AS BIGINT) AS imps_cpa,
  CAST(sum(CASE WHEN placement_cost_structure = 'dCPM' THEN coalesce(impressions, 0) ELSE 0 END) AS BIGINT) AS imps_dcpm,
  CAST(sum(CASE WHEN placement_cost_structure IS NULL
                  OR placement_cost_structure NOT IN ('CPM', 'CPC', 'Flat Rate', 'CPA', 'dCPM')
                THEN coalesce(impressions, 0) ELSE 0 END) AS BIGINT) AS imps_other
FROM delivery_report GROUP BY 1, 2
"""

REGION_DELIVERY_ROLLUP_SQL = """
WITH r AS (SELECT DISTINCT dma, region FROM dma_markets)
SELECT r.region, substr(d.date, 1, 7) AS month,
  CAST(sum(coalesce(d.impressions, 0)) AS BIGINT) AS impressions,
  CAST(sum(coalesce(d.clicks, 0)) AS BIGINT) AS clicks, count(*) AS rows
FROM delivery_report d LEFT JOIN r ON r.dma = d.designated_market_area_dma
GROUP BY 1, 2
"""

IDLE_PLACEMENTS_BY_MONTH_SQL = """
WITH d AS (SELECT substr(date, 1, 7) AS month, campaign_id, placement_id, impressions FROM delivery_report),
active AS (SELECT DISTINCT month, campaign_id FROM d WHERE month IS NOT NULL),
pl AS (SELECT DISTINCT campaign_id, placement_id FROM d),
life AS (SELECT placement_id, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS lifetime_impressions FROM d GROUP BY 1),
delivered AS (SELECT DISTINCT month, placement_id FROM d WHERE month IS NOT NULL AND impressions > 0)
SELECT a.month, a.campaign_id, pl.placement_id, life.lifetime_impressions
FROM active a JOIN pl ON a.campaign_id = pl.campaign_id JOIN life ON life.placement_id = pl.placement_id
WHERE NOT EXISTS (SELECT 1 FROM delivered x WHERE x.month = a.month AND x.placement_id = pl.placement_id)
"""

PLACEMENT_DELIVERY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT placement_id, {_DAY} AS day FROM delivery_report WHERE impressions > 0),
l AS (SELECT placement_id, day, lag(day) OVER (PARTITION BY placement_id ORDER BY day) AS prev FROM d WHERE day IS NOT NULL)
SELECT placement_id, (prev + 1)::DATE AS gap_start, (day - 1)::DATE AS gap_end, CAST(day - prev - 1 AS INTEGER) AS days
FROM l WHERE day - prev > 1
"""

DELIVERY_ANOMALIES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (export_id, line_no) * FROM delivery_report),
daily AS (
  SELECT placement_id, {_DAY} AS day, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
  FROM lines GROUP BY 1, 2),
med AS (SELECT placement_id, median(impressions)::DOUBLE AS median_daily FROM daily WHERE day IS NOT NULL GROUP BY 1)
SELECT d.placement_id, d.day, d.impressions, m.median_daily
FROM daily d JOIN med m USING (placement_id)
WHERE d.day IS NOT NULL AND d.impressions >= 100000 AND d.impressions > 20 * m.median_daily
"""


def daily_campaign_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, impressions, clicks and conversions per campaign."""
    return ops.daily_campaign_delivery(tables.delivery(spark, data_dir))


def campaign_ctr_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate of each campaign on each publisher."""
    return ops.campaign_ctr_by_publisher(tables.delivery(spark, data_dir))


def conversion_rates_by_buy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly click-through and view-through conversion rates per buy model."""
    return ops.conversion_rates_by_buy_model(tables.delivery(spark, data_dir))


def top_campaigns_by_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten campaigns with the most impressions in each month."""
    return ops.top_campaigns_by_month(tables.delivery(spark, data_dir), top)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's monthly impressions beside the previous calendar month's."""
    return ops.month_over_month_change(tables.delivery(spark, data_dir))


def cumulative_campaign_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each campaign's impressions by day."""
    return ops.cumulative_campaign_delivery(tables.delivery(spark, data_dir))


def publisher_rank_in_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank and share of each publisher inside each campaign by impressions."""
    return ops.publisher_rank_in_campaign(tables.delivery(spark, data_dir))


def buy_model_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each campaign's impressions and spend by buy model."""
    return ops.buy_model_mix(tables.delivery(spark, data_dir))


def buy_model_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per month and campaign, one column per buy model plus the rest."""
    return ops.buy_model_pivot(tables.delivery(spark, data_dir))


def region_delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly impressions, clicks and rows per market region (unlisted markets under null)."""
    return ops.region_delivery_rollup(tables.delivery(spark, data_dir), tables.markets(spark, data_dir))


def idle_placements_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements of campaigns active in a month that delivered nothing that month."""
    return ops.idle_placements_by_month(tables.delivery(spark, data_dir))


def placement_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without delivery inside each placement's flight."""
    return ops.placement_delivery_gaps(tables.delivery(spark, data_dir))


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement days whose impressions jump far above the placement's median day."""
    return ops.delivery_anomalies(tables.delivery(spark, data_dir))
