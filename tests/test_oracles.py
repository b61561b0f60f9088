"""Every job that has a SQL statement of its result, against DuckDB over the same tables."""

import os

import pytest

from adreach.plans import analytics, delivery, exports, quality, reports, review
from tests.oracle import assert_same

CASES = {
    "monthly_snapshot_report": (reports.monthly_snapshot_report, reports.MONTHLY_SNAPSHOT_SQL),
    "lifetime_snapshot_report": (reports.lifetime_snapshot_report, reports.LIFETIME_SNAPSHOT_SQL),
    "report_tsv_output": (reports.report_tsv_output, reports.REPORT_TSV_OUTPUT_SQL),
    "market_name_repair": (reports.market_name_repair, reports.MARKET_NAME_REPAIR_SQL),
    "market_split_totals": (reports.market_split_totals, reports.MARKET_SPLIT_TOTALS_SQL),
    "market_split_ratios": (reports.market_split_ratios, reports.MARKET_SPLIT_RATIOS_SQL),
    "campaign_market_split": (reports.campaign_market_split, reports.CAMPAIGN_MARKET_SPLIT_SQL),
    "publisher_out_of_market_share": (reports.publisher_out_of_market_share, reports.PUBLISHER_OUT_OF_MARKET_SHARE_SQL),
    "report_with_subtotals": (reports.report_with_subtotals, reports.REPORT_WITH_SUBTOTALS_SQL),
    "dma_delivery_totals": (reports.dma_delivery_totals, reports.DMA_DELIVERY_TOTALS_SQL),
    "serviced_market_reach": (reports.serviced_market_reach, reports.SERVICED_MARKET_REACH_SQL),
    "top_out_of_market_publishers": (reports.top_out_of_market_publishers, reports.TOP_OUT_OF_MARKET_PUBLISHERS_SQL),
    "distinct_column_values": (delivery.distinct_column_values, delivery.DISTINCT_COLUMN_VALUES_SQL),
    "market_geo_values": (delivery.market_geo_values, delivery.MARKET_GEO_VALUES_SQL),
    "active_months": (delivery.active_months, delivery.ACTIVE_MONTHS_SQL),
    "campaigns_by_month": (delivery.campaigns_by_month, delivery.CAMPAIGNS_BY_MONTH_SQL),
    "column_total": (delivery.column_total, delivery.COLUMN_TOTAL_SQL),
    "serviced_markets": (delivery.serviced_markets, delivery.SERVICED_MARKETS_SQL),
    "unmatched_markets": (delivery.unmatched_markets, delivery.UNMATCHED_MARKETS_SQL),
    "market_flag_conflicts": (delivery.market_flag_conflicts, delivery.MARKET_FLAG_CONFLICTS_SQL),
    "placement_flight_dates": (delivery.placement_flight_dates, delivery.PLACEMENT_FLIGHT_DATES_SQL),
    "filter_by_column": (delivery.filter_by_column, delivery.FILTER_BY_COLUMN_SQL),
    "publisher_rows": (delivery.publisher_rows, delivery.PUBLISHER_ROWS_SQL),
    "buy_model_rows": (delivery.buy_model_rows, delivery.BUY_MODEL_ROWS_SQL),
    "month_rows": (delivery.month_rows, delivery.MONTH_ROWS_SQL),
    "in_market_rows": (delivery.in_market_rows, delivery.IN_MARKET_ROWS_SQL),
    "out_of_market_rows": (delivery.out_of_market_rows, delivery.OUT_OF_MARKET_ROWS_SQL),
    "row_at": (delivery.row_at, delivery.ROW_AT_SQL),
    "publisher_month_clicks": (delivery.publisher_month_clicks, delivery.PUBLISHER_MONTH_CLICKS_SQL),
    "daily_campaign_delivery": (analytics.daily_campaign_delivery, analytics.DAILY_CAMPAIGN_DELIVERY_SQL),
    "campaign_ctr_by_publisher": (analytics.campaign_ctr_by_publisher, analytics.CAMPAIGN_CTR_BY_PUBLISHER_SQL),
    "conversion_rates_by_buy_model": (analytics.conversion_rates_by_buy_model, analytics.CONVERSION_RATES_BY_BUY_MODEL_SQL),
    "top_campaigns_by_month": (analytics.top_campaigns_by_month, analytics.TOP_CAMPAIGNS_BY_MONTH_SQL),
    "month_over_month_change": (analytics.month_over_month_change, analytics.MONTH_OVER_MONTH_CHANGE_SQL),
    "cumulative_campaign_delivery": (analytics.cumulative_campaign_delivery, analytics.CUMULATIVE_CAMPAIGN_DELIVERY_SQL),
    "publisher_rank_in_campaign": (analytics.publisher_rank_in_campaign, analytics.PUBLISHER_RANK_IN_CAMPAIGN_SQL),
    "buy_model_mix": (analytics.buy_model_mix, analytics.BUY_MODEL_MIX_SQL),
    "buy_model_pivot": (analytics.buy_model_pivot, analytics.BUY_MODEL_PIVOT_SQL),
    "region_delivery_rollup": (analytics.region_delivery_rollup, analytics.REGION_DELIVERY_ROLLUP_SQL),
    "idle_placements_by_month": (analytics.idle_placements_by_month, analytics.IDLE_PLACEMENTS_BY_MONTH_SQL),
    "placement_delivery_gaps": (analytics.placement_delivery_gaps, analytics.PLACEMENT_DELIVERY_GAPS_SQL),
    "delivery_anomalies": (analytics.delivery_anomalies, analytics.DELIVERY_ANOMALIES_SQL),
    "duplicate_delivery_rows": (quality.duplicate_delivery_rows, quality.DUPLICATE_DELIVERY_ROWS_SQL),
    "latest_revision_rows": (quality.latest_revision_rows, quality.LATEST_REVISION_ROWS_SQL),
    "revision_deltas": (quality.revision_deltas, quality.REVISION_DELTAS_SQL),
    "late_delivery_rows": (quality.late_delivery_rows, quality.LATE_DELIVERY_ROWS_SQL),
    "export_row_counts": (quality.export_row_counts, quality.EXPORT_ROW_COUNTS_SQL),
    "export_period_overlaps": (quality.export_period_overlaps, quality.EXPORT_PERIOD_OVERLAPS_SQL),
    "validate_delivery_rows": (quality.validate_delivery_rows, quality.VALIDATE_DELIVERY_ROWS_SQL),
    "sample_delivery_rows": (quality.sample_delivery_rows, quality.SAMPLE_DELIVERY_ROWS_SQL),
    "split_by_buy_model": (quality.split_by_buy_model, quality.SPLIT_BY_BUY_MODEL_SQL),
    "split_by_month": (quality.split_by_month, quality.SPLIT_BY_MONTH_SQL),
    "strip_export_envelope": (exports.strip_export_envelope, exports.STRIP_EXPORT_ENVELOPE_SQL),
    "clean_header_names": (exports.clean_header_names, exports.CLEAN_HEADER_NAMES_SQL),
    "export_schema_check": (exports.export_schema_check, exports.EXPORT_SCHEMA_CHECK_SQL),
    "prepare_export": (exports.prepare_export, exports.PREPARE_EXPORT_SQL),
    "unknown_market_allocation": (review.unknown_market_allocation, review.UNKNOWN_MARKET_ALLOCATION_SQL),
    "out_of_market_claims": (review.out_of_market_claims, review.OUT_OF_MARKET_CLAIMS_SQL),
    "report_change_drivers": (review.report_change_drivers, review.REPORT_CHANGE_DRIVERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)
