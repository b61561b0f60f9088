"""Lookups, filters and totals over the delivery table and the markets dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreach.operators import delivery as ops
from adreach.operators import filters, markets
from adreach.sources import tables

DEFAULT_CAMPAIGN = "Evergreen Brand Awareness - Always On (HOT001)"
DEFAULT_MONTH = "2024-03"
DEFAULT_BUY_MODEL = "CPM"
DEFAULT_PUBLISHER = "Naltas Radio"
DEFAULT_ROW = 42

_DELIVERY_COLUMNS = (
    "export_id, line_no, date, campaign, campaign_id, site_dcm, site_id, placement, placement_id, "
    "placement_cost_structure, designated_market_area_dma, impressions, clicks, lead_ct, lead_vt, "
    "order_am_ct, order_am_vt, order_nc_ct, order_nc_vt, media_cost, viewable_impressions"
)

DISTINCT_COLUMN_VALUES_SQL = "SELECT DISTINCT CAST(site_dcm AS VARCHAR) AS value FROM delivery_report"
MARKET_GEO_VALUES_SQL = "SELECT DISTINCT dma AS value FROM dma_markets"
ACTIVE_MONTHS_SQL = "SELECT DISTINCT substr(date, 1, 7) AS month FROM delivery_report"
CAMPAIGNS_BY_MONTH_SQL = """
SELECT DISTINCT substr(date, 1, 7) AS month, campaign FROM delivery_report
WHERE date IS NOT NULL ORDER BY 1, 2
"""
COLUMN_TOTAL_SQL = "SELECT CAST(coalesce(sum(impressions), 0) AS BIGINT) AS total FROM delivery_report"
SERVICED_MARKETS_SQL = "SELECT DISTINCT dma FROM dma_markets WHERE serviced = 'Yes'"
UNMATCHED_MARKETS_SQL = """
SELECT designated_market_area_dma AS dma, count(*) AS rows,
       CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
       min(date) AS first_date, max(date) AS last_date
FROM delivery_report d
WHERE designated_market_area_dma IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dma_markets m WHERE m.dma = d.designated_market_area_dma)
GROUP BY 1
"""
MARKET_FLAG_CONFLICTS_SQL = """
SELECT dma, count(*) AS listings,
       coalesce(list_sort(list_distinct(list(serviced) FILTER (WHERE serviced IS NOT NULL))), []::VARCHAR[]) AS flags,
       bool_or(serviced IS NULL) AS has_null_flag,
       coalesce(bool_or(serviced = 'Yes'), false) AS serviced,
       coalesce(bool_or(serviced = 'Yes'), false) AND bool_or(serviced IS DISTINCT FROM 'Yes') AS conflicting
FROM dma_markets GROUP BY dma
HAVING count(*) > 1 OR bool_or(serviced IS NULL OR serviced NOT IN ('Yes', 'No'))
"""
PLACEMENT_FLIGHT_DATES_SQL = """
WITH d AS (
  SELECT placement_id, impressions,
         coalesce(CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d') END,
                  CASE WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y') END)::DATE AS day
  FROM delivery_report)
SELECT placement_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT CASE WHEN impressions > 0 THEN day END) AS active_days,
       CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
FROM d WHERE day IS NOT NULL GROUP BY 1
"""
FILTER_BY_COLUMN_SQL = f"""
SELECT {_DELIVERY_COLUMNS} FROM delivery_report
WHERE campaign = 'Evergreen Brand Awareness - Always On (HOT001)'
"""
PUBLISHER_ROWS_SQL = f"SELECT {_DELIVERY_COLUMNS} FROM delivery_report WHERE site_dcm = 'Naltas Radio'"
BUY_MODEL_ROWS_SQL = f"SELECT {_DELIVERY_COLUMNS} FROM delivery_report WHERE placement_cost_structure = 'CPM'"
MONTH_ROWS_SQL = f"SELECT {_DELIVERY_COLUMNS} FROM delivery_report WHERE starts_with(date, '2024-03')"
IN_MARKET_ROWS_SQL = f"""
SELECT {_DELIVERY_COLUMNS} FROM delivery_report d
WHERE EXISTS (SELECT 1 FROM dma_markets m WHERE m.serviced = 'Yes' AND m.dma = d.designated_market_area_dma)
"""
OUT_OF_MARKET_ROWS_SQL = f"""
SELECT {_DELIVERY_COLUMNS} FROM delivery_report d
WHERE NOT EXISTS (SELECT 1 FROM dma_markets m WHERE m.serviced = 'Yes' AND m.dma = d.designated_market_area_dma)
"""
ROW_AT_SQL = f"SELECT {_DELIVERY_COLUMNS} FROM delivery_report ORDER BY export_id, line_no LIMIT 1 OFFSET 41"
PUBLISHER_MONTH_CLICKS_SQL = """
SELECT CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks FROM delivery_report
WHERE site_dcm = 'Naltas Radio' AND starts_with(date, '2024-03')
"""


def distinct_column_values(spark: SparkSession, data_dir: str, column: str = "site_dcm") -> DataFrame:
    """Distinct values of one delivery column, as text (an unknown column fails before reading)."""
    return ops.distinct_values(tables.delivery(spark, data_dir), column)


def market_geo_values(spark: SparkSession, data_dir: str, level: str = "dma") -> DataFrame:
    """Distinct values of one geography level (region, state, sub_area, dma) over all listings."""
    return markets.geo_values(tables.markets(spark, data_dir), level)


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct month prefixes of the delivery dates."""
    return ops.active_months(tables.delivery(spark, data_dir))


def campaigns_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns active in each month, ordered by month and campaign."""
    return ops.campaigns_by_month(tables.delivery(spark, data_dir))


def column_total(spark: SparkSession, data_dir: str, column: str = "impressions") -> DataFrame:
    """64-bit total of one count column over all delivery rows."""
    return ops.column_total(tables.delivery(spark, data_dir), column)


def serviced_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets with at least one listing flagged exactly 'Yes'."""
    return markets.serviced_markets(tables.markets(spark, data_dir))


def unmatched_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market names in delivery rows that no listing matches, with their rows, impressions and dates."""
    return ops.unmatched_markets(tables.delivery(spark, data_dir), tables.markets(spark, data_dir))


def market_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets listed more than once or with a flag other than exactly Yes or No."""
    return markets.market_flag_conflicts(tables.markets(spark, data_dir))


def placement_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last delivery day, active days and impressions of each placement."""
    return ops.placement_flight_dates(tables.delivery(spark, data_dir))


def filter_by_column(spark: SparkSession, data_dir: str, column: str = "campaign",
                     value: str = DEFAULT_CAMPAIGN) -> DataFrame:
    """Delivery rows whose named column equals a value exactly."""
    return filters.filter_equals(tables.delivery(spark, data_dir), column, value)


def publisher_rows(spark: SparkSession, data_dir: str, publisher: str = DEFAULT_PUBLISHER,
                   column: str = "site_dcm") -> DataFrame:
    """One publisher's delivery rows (exact spelling)."""
    return filters.filter_publisher(tables.delivery(spark, data_dir), publisher, column)


def buy_model_rows(spark: SparkSession, data_dir: str, model: str = DEFAULT_BUY_MODEL) -> DataFrame:
    """Delivery rows of one buy model (exact text)."""
    return filters.filter_buy_model(tables.delivery(spark, data_dir), model)


def month_rows(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Delivery rows of one YYYY-MM month (pushed into the Parquet scan)."""
    return filters.filter_month(tables.delivery(spark, data_dir), month)


def in_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows in a serviced market."""
    return markets.in_market_rows(tables.delivery(spark, data_dir), tables.markets(spark, data_dir))


def out_of_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows outside the serviced markets, null and unlisted markets included."""
    return markets.out_of_market_rows(tables.delivery(spark, data_dir), tables.markets(spark, data_dir))


def row_at(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROW) -> DataFrame:
    """The n-th delivery row in (export, line) order."""
    return filters.row_at(tables.delivery(spark, data_dir), n)


def publisher_month_clicks(spark: SparkSession, data_dir: str, publisher: str = DEFAULT_PUBLISHER,
                           month: str = DEFAULT_MONTH) -> DataFrame:
    """Total clicks of one publisher in one month."""
    return ops.publisher_month_clicks(tables.delivery(spark, data_dir), publisher, month)
