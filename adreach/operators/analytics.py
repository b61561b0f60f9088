"""Delivery analyses by day, month, campaign, publisher, placement and buy model.

Windows in this module only ever run over rows that are already aggregated to
one row per (group, day) or (group, publisher), never over raw delivery rows,
so a hot campaign never puts its raw rows on one task. Top-k filters on
``row_number`` let Spark insert a partial per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.config import CONVERSION_COLUMNS, DEFAULT_COLUMNS, DEFAULT_MARKETS, DeliveryColumns, MarketColumns
from adreach.functions.dates import month_of, parse_day, valid_month
from adreach.functions.metrics import conditional_sum, safe_ratio, total_sum
from adreach.operators.joins import bounded_broadcast
from adreach.session import cut_lineage

BUY_MODELS: tuple[tuple[str, str], ...] = (
    ("cpm", "CPM"),
    ("cpc", "CPC"),
    ("flat_rate", "Flat Rate"),
    ("cpa", "CPA"),
    ("dcpm", "dCPM"),
)


def _dated(df: DataFrame, cols: DeliveryColumns, *keep: str) -> DataFrame:
    return df.select(*keep, parse_day(cols.date).alias("day")).where(F.col("day").isNotNull())


def daily_campaign_delivery(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    rows = _dated(df, cols, "campaign_id", "impressions", "clicks", *CONVERSION_COLUMNS)
    return rows.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        total_sum(("impressions",)).alias("impressions"),
        total_sum(("clicks",)).alias("clicks"),
        total_sum(CONVERSION_COLUMNS).alias("conversions"),
    )


def campaign_ctr_by_publisher(df: DataFrame) -> DataFrame:
    agg = df.groupBy("campaign_id", "site_id").agg(
        total_sum(("impressions",)).alias("impressions"), total_sum(("clicks",)).alias("clicks")
    )
    return agg.withColumn("ctr", safe_ratio(F.col("clicks"), F.col("impressions")))


def conversion_rates_by_buy_model(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    agg = df.groupBy(month_of(cols.date).alias("month"), F.col(cols.buy_model).alias("buy_model")).agg(
        total_sum(("impressions",)).alias("impressions"),
        total_sum(("clicks",)).alias("clicks"),
        total_sum(("lead_ct", "order_am_ct", "order_nc_ct")).alias("ct_conv"),
        total_sum(("lead_vt", "order_am_vt", "order_nc_vt")).alias("vt_conv"),
    )
    return agg.withColumn("ct_rate", safe_ratio(F.col("ct_conv"), F.col("clicks"))).withColumn(
        "vt_rate", safe_ratio(F.col("vt_conv") * 1000, F.col("impressions"))
    )


def top_campaigns_by_month(df: DataFrame, top: int = 10, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    per = (
        df.select(month_of(cols.date).alias("month"), "campaign_id", "impressions")
        .where(F.col("month").isNotNull())
        .groupBy("month", "campaign_id")
        .agg(total_sum(("impressions",)).alias("impressions"))
    )
    w = Window.partitionBy("month").orderBy(F.col("impressions").desc(), F.col("campaign_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "campaign_id", "impressions")


def month_over_month_change(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Monthly impressions per campaign beside the previous calendar month's.

    The previous month is found by an equi-join on (campaign, month) against
    the same monthly sums shifted one month later, so a month without rows
    reads as 0 rather than as the last month that had rows.
    """
    month = month_of(cols.date)
    monthly = (
        df.select("campaign_id", month.alias("month"), "impressions")
        .where(valid_month(F.col("month")))
        .groupBy("campaign_id", "month")
        .agg(total_sum(("impressions",)).alias("impressions"))
    )
    following = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM")
    shifted = monthly.select(
        F.col("campaign_id").alias("p_campaign_id"), following.alias("p_month"), F.col("impressions").alias("p_imps")
    )
    joined = monthly.join(
        shifted,
        (monthly["campaign_id"] == shifted["p_campaign_id"]) & (monthly["month"] == shifted["p_month"]),
        "left",
    )
    prev = F.coalesce(F.col("p_imps"), F.lit(0).cast("bigint"))
    return joined.select(
        "campaign_id",
        "month",
        "impressions",
        prev.alias("prev_impressions"),
        (F.col("impressions") - prev).alias("change"),
        safe_ratio(F.col("impressions") - prev, prev).alias("change_ratio"),
    )


def cumulative_campaign_delivery(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    daily = (
        _dated(df, cols, "campaign_id", "impressions")
        .groupBy("campaign_id", "day")
        .agg(total_sum(("impressions",)).alias("impressions"))
    )
    w = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_impressions", F.sum("impressions").over(w))


def publisher_rank_in_campaign(df: DataFrame) -> DataFrame:
    per = df.groupBy("campaign_id", "site_id").agg(total_sum(("impressions",)).alias("impressions"))
    by_campaign = Window.partitionBy("campaign_id")
    ranked = per.withColumn(
        "rank", F.dense_rank().over(by_campaign.orderBy(F.col("impressions").desc())).cast("int")
    ).withColumn("share", safe_ratio(F.col("impressions"), F.sum("impressions").over(by_campaign)))
    return ranked


def buy_model_mix(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    per = df.groupBy("campaign_id", F.col(cols.buy_model).alias("buy_model")).agg(
        total_sum(("impressions",)).alias("impressions"),
        F.coalesce(F.sum(F.coalesce(F.col("media_cost"), F.lit(0.0))), F.lit(0.0)).alias("media_cost"),
    )
    by_campaign = Window.partitionBy("campaign_id")
    return per.withColumn("imps_share", safe_ratio(F.col("impressions"), F.sum("impressions").over(by_campaign))).withColumn(
        "cost_share", safe_ratio(F.col("media_cost"), F.sum("media_cost").over(by_campaign))
    )


def buy_model_pivot(df: DataFrame, models=BUY_MODELS, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Impressions per month and campaign, one column per buy model plus the rest.

    Written as conditional sums in one aggregate (what ``pivot`` with fixed
    values compiles to), so the table is read once and no value list is
    collected first.
    """
    model = F.col(cols.buy_model)
    known = [value for _, value in models]
    sums = [conditional_sum(model == F.lit(value), ("impressions",)).alias(f"imps_{name}") for name, value in models]
    other = conditional_sum(model.isNull() | ~model.isin(*known), ("impressions",)).alias("imps_other")
    return df.groupBy(month_of(cols.date).alias("month"), F.col(cols.campaign).alias("campaign")).agg(*sums, other)


def region_delivery_rollup(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS,
                           market_cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """Monthly delivery per market region; rows of unlisted markets under a null region.

    A row whose market is listed in several regions counts once in each.
    """
    regions = bounded_broadcast(
        markets.select(F.col(market_cols.market).alias("__dma"), F.col("region")).distinct()
    )
    slim = delivery.select(month_of(cols.date).alias("month"), cols.market, "impressions", "clicks")
    joined = slim.join(regions, slim[cols.market] == regions["__dma"], "left")
    return joined.groupBy("region", "month").agg(
        total_sum(("impressions",)).alias("impressions"),
        total_sum(("clicks",)).alias("clicks"),
        F.count(F.lit(1)).alias("rows"),
    )


def idle_placements_by_month(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Placements of campaigns active in a month that delivered nothing that month.

    These are the rows the lifetime report lists for months in which the
    placement was idle.
    """
    # One pass over the facts; everything else works on a row per month, campaign and placement.
    cells = cut_lineage(
        df.select(month_of(cols.date).alias("month"), "campaign_id", "placement_id", "impressions")
        .groupBy("month", "campaign_id", "placement_id")
        .agg(total_sum(("impressions",)).alias("impressions"), F.max(F.coalesce(F.col("impressions") > 0, F.lit(False))).alias("delivered"))
    )
    active = cells.where(F.col("month").isNotNull()).select("month", "campaign_id").distinct()
    placements = cells.select("campaign_id", "placement_id").distinct()
    lifetime = cells.groupBy("placement_id").agg(F.sum("impressions").alias("lifetime_impressions"))
    delivered = cells.where(F.col("month").isNotNull() & F.col("delivered")).select("month", "placement_id").distinct()
    candidates = placements.join(active, "campaign_id")
    idle = candidates.join(delivered, ["month", "placement_id"], "left_anti")
    return idle.join(lifetime, "placement_id").select("month", "campaign_id", "placement_id", "lifetime_impressions")


def placement_delivery_gaps(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Maximal runs of days without delivery between a placement's first and last delivered day."""
    days = _dated(df, cols, "placement_id", "impressions").where(F.col("impressions") > 0).select(
        "placement_id", "day"
    ).distinct()
    w = Window.partitionBy("placement_id").orderBy("day")
    with_prev = days.withColumn("prev_day", F.lag("day").over(w))
    gaps = with_prev.where(F.datediff("day", "prev_day") > 1)
    return gaps.select(
        "placement_id",
        F.date_add("prev_day", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev_day") - 1).cast("int").alias("days"),
    )


def delivery_anomalies(df: DataFrame, min_impressions: int = 100_000, factor: float = 20.0,
                       cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Placement days far above the placement's median daily impressions.

    Repeated copies of a line count once. The median runs per placement over
    its daily sums (at most one value per calendar day).
    """
    lines = df.select("export_id", "line_no", "placement_id", cols.date, "impressions").distinct()
    daily = (
        _dated(lines, cols, "placement_id", "impressions")
        .groupBy("placement_id", "day")
        .agg(total_sum(("impressions",)).alias("impressions"))
    )
    medians = daily.groupBy(F.col("placement_id").alias("m_placement_id")).agg(
        F.percentile(F.col("impressions"), F.lit(0.5)).alias("median_daily")
    )
    joined = daily.join(medians, daily["placement_id"] == medians["m_placement_id"])
    return joined.where(
        (F.col("impressions") >= min_impressions) & (F.col("impressions") > F.col("median_daily") * factor)
    ).select("placement_id", "day", "impressions", "median_daily")
