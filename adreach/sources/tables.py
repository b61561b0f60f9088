"""Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: ``delivery_report``
(parsed delivery rows), ``export_lines`` (raw export text, one row per line),
``report_exports`` (the export register) and ``dma_markets`` (the markets
dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DELIVERY_SCHEMA = (
    "export_id bigint, line_no int, date string, campaign string, campaign_id bigint, "
    "site_dcm string, site_id bigint, placement string, placement_id bigint, "
    "placement_cost_structure string, designated_market_area_dma string, "
    "impressions bigint, clicks bigint, lead_ct bigint, lead_vt bigint, "
    "order_am_ct bigint, order_am_vt bigint, order_nc_ct bigint, order_nc_vt bigint, "
    "media_cost double, viewable_impressions bigint"
)

PARSED_SCHEMA = (
    "export_id bigint, line_no int, date string, campaign string, campaign_id bigint, "
    "site_dcm string, site_id bigint, placement string, placement_id bigint, "
    "placement_cost_structure string, designated_market_area_dma string, "
    "impressions bigint, clicks bigint, lead_ct bigint, lead_vt bigint, "
    "order_am_ct bigint, order_am_vt bigint, order_nc_ct bigint, order_nc_vt bigint"
)

MARKETS_SCHEMA = (
    "market_id string, region string, state string, sub_area string, dma string, "
    "dma_code string, time_zone string, serviced string"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_report")


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dma_markets")


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_exports")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def column_names(schema_ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema_ddl.split(",")]
