"""Column values, months, totals and flights of the delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.config import COUNT_COLUMNS, DEFAULT_COLUMNS, DEFAULT_MARKETS, DeliveryColumns, MarketColumns
from adreach.functions.dates import check_month, month_of, parse_day
from adreach.functions.metrics import total_sum
from adreach.operators.joins import bounded_broadcast, require_columns


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column as text (ids as decimal text), null once if present."""
    require_columns(df, column)
    return df.select(F.col(column).cast("string").alias("value")).distinct()


def active_months(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Distinct 7-character month prefixes of the date text."""
    require_columns(df, cols.date)
    return df.select(month_of(cols.date).alias("month")).distinct()


def campaigns_by_month(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Distinct (month, campaign) with a month, ordered by month then campaign."""
    require_columns(df, cols.date, cols.campaign)
    pairs = (
        df.select(month_of(cols.date).alias("month"), F.col(cols.campaign).alias("campaign"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    return pairs.orderBy("month", "campaign")


def column_total(df: DataFrame, column: str = "impressions") -> DataFrame:
    """64-bit sum of one count column; nulls add 0 and an empty table gives 0."""
    if column not in COUNT_COLUMNS:
        raise ValueError(f"column must be one of {COUNT_COLUMNS}, got {column!r}")
    require_columns(df, column)
    return df.agg(total_sum((column,)).alias("total"))


def publisher_month_clicks(df: DataFrame, publisher: str, month: str,
                           cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Total clicks of one publisher (exact text) in one month."""
    check_month(month)
    column = cols.publisher_in(df.columns)
    rows = df.where((F.col(column) == F.lit(publisher)) & F.col(cols.date).startswith(month))
    return rows.agg(total_sum(("clicks",)).alias("clicks"))


def unmatched_markets(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS,
                      market_cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """Market names of delivery rows that match no listing, with their delivery.

    The anti join runs against the deduplicated listing names (broadcast after
    a size check) before anything is aggregated.
    """
    require_columns(delivery, cols.market, cols.date, "impressions")
    listed = bounded_broadcast(markets.select(F.col(market_cols.market).alias("__listed")).distinct())
    slim = delivery.select(cols.market, cols.date, "impressions").where(F.col(cols.market).isNotNull())
    unmatched = slim.join(listed, slim[cols.market] == listed["__listed"], "left_anti")
    return unmatched.groupBy(F.col(cols.market).alias("dma")).agg(
        F.count(F.lit(1)).alias("rows"),
        total_sum(("impressions",)).alias("impressions"),
        F.min(cols.date).alias("first_date"),
        F.max(cols.date).alias("last_date"),
    )


def placement_flight_dates(df: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """First and last delivery day, active days and impressions per placement."""
    day = parse_day(cols.date)
    rows = df.select("placement_id", day.alias("day"), "impressions").where(F.col("day").isNotNull())
    return rows.groupBy("placement_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct(F.when(F.col("impressions") > 0, F.col("day"))).alias("active_days"),
        total_sum(("impressions",)).alias("impressions"),
    )
