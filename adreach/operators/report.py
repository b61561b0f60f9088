"""The out-of-market report and the market-split aggregates around it.

Every aggregate here runs as one scan of the delivery rows, a broadcast join to
the (deduplicated, size-checked) serviced markets, a partial aggregate on each
task and one shuffle of partial results. Partial aggregation keeps a hot
campaign from landing whole on one task: each task ships at most one row per
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.config import CONVERSION_COLUMNS, DEFAULT_COLUMNS, DeliveryColumns
from adreach.functions.dates import month_of
from adreach.functions.metrics import conditional_sum, metric_columns, safe_ratio, split_metrics, total_sum
from adreach.operators.joins import require_columns
from adreach.operators.markets import flag_out_of_market

REPORT_KEYS = ("month", "campaign", "publisher", "buy_model")
REPORT_SCHEMA = (
    "month string, campaign string, publisher string, buy_model string, "
    + ", ".join(f"{c} bigint" for c in metric_columns())
)


def _source_columns(cols: DeliveryColumns) -> list[str]:
    names: list[str] = []
    for _, sources in cols.metrics:
        names += [s for s in sources if s not in names]
    return names


def market_split_totals(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The twelve total and out-of-market metrics over all rows, as one row.

    An empty table gives zeros.
    """
    require_columns(delivery, cols.market, *_source_columns(cols))
    flagged = flag_out_of_market(delivery.select(cols.market, *_source_columns(cols)), markets, cols)
    return flagged.agg(*split_metrics(metrics=cols.metrics))


def market_split_ratios(
    delivery: DataFrame,
    markets: DataFrame,
    measures: tuple[str, ...] = ("order_am_ct", "order_am_vt", "order_nc_ct", "order_nc_vt"),
    cols: DeliveryColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """In-market sum divided by out-of-market sum per measure; null for a zero divisor."""
    require_columns(delivery, cols.market, *measures)
    flagged = flag_out_of_market(delivery.select(cols.market, *measures), markets, cols)
    sums = []
    for m in measures:
        sums.append(conditional_sum(~F.col("out_of_market"), (m,)).alias(f"in_{m}"))
        sums.append(conditional_sum(F.col("out_of_market"), (m,)).alias(f"out_{m}"))
    agg = flagged.agg(*sums)
    return agg.select(*[safe_ratio(F.col(f"in_{m}"), F.col(f"out_{m}")).alias(f"{m}_ratio") for m in measures])


def report_columns(delivery: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> list[str]:
    """The delivery columns that the monthly report is made of."""
    return [cols.date, cols.campaign, cols.publisher_in(delivery.columns), cols.buy_model, cols.market, *_source_columns(cols)]


def _report_frame(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns, *kept: str) -> DataFrame:
    publisher = cols.publisher_in(delivery.columns)
    require_columns(delivery, cols.date, cols.campaign, cols.buy_model, cols.market, *_source_columns(cols))
    slim = delivery.select(
        month_of(cols.date).alias("month"),
        F.col(cols.campaign).alias("campaign"),
        F.col(publisher).alias("publisher"),
        F.col(cols.buy_model).alias("buy_model"),
        cols.market,
        *_source_columns(cols),
        *kept,
    )
    return flag_out_of_market(slim, markets, cols)


def snapshot_monthly(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Each month's own metrics per campaign, publisher and buy model.

    A null key is its own group; every row counts, repeated rows included.
    """
    flagged = _report_frame(delivery, markets, cols)
    return flagged.groupBy(*REPORT_KEYS).agg(*split_metrics(metrics=cols.metrics))


def report_changes(rows: DataFrame, markets: DataFrame, by: tuple[str, ...] = (), cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """What ``rows`` add to each group of the monthly report or take from it.

    Column ``sign`` is 1 for a row that enters the report and -1 for one that
    leaves it. Besides the metrics, ``cells`` counts rows, so that a group whose
    changes add up to no cells has no current row left. ``by`` names further group columns.
    """
    signed = rows.withColumns({m: F.col(m) * F.col("sign") for m in _source_columns(cols)})
    flagged = _report_frame(signed, markets, cols, "sign", *by)
    return flagged.groupBy(*by, *REPORT_KEYS).agg(*split_metrics(metrics=cols.metrics), F.sum("sign").alias("cells"))


def snapshot_lifetime(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The lifetime form of the report.

    For each month and each campaign active in that month, the campaign's
    all-time metrics for every (publisher, buy model) pair it ever ran, whatever
    the month. Both sides are aggregated before they meet, so the join moves
    groups, not delivery rows; the join on campaign is null-safe.
    """
    flagged = _report_frame(delivery, markets, cols)
    lifetime = flagged.groupBy("campaign", "publisher", "buy_model").agg(*split_metrics(metrics=cols.metrics))
    active = (
        delivery.select(month_of(cols.date).alias("month"), F.col(cols.campaign).alias("active_campaign"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    # The active (month, campaign) side is an aggregate of the facts: adaptive
    # execution measures it after its shuffle and broadcasts it when small, so
    # no extra pass over the facts is spent on sizing it.
    joined = lifetime.join(active, active["active_campaign"].eqNullSafe(lifetime["campaign"]), "inner")
    return joined.select(*REPORT_KEYS, *metric_columns(cols.metrics))


def campaign_market_split(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """All-time impressions and clicks per campaign, their out-of-market part and share."""
    flagged = flag_out_of_market(delivery.select(cols.campaign, cols.market, "impressions", "clicks"), markets, cols)
    agg = flagged.groupBy(F.col(cols.campaign).alias("campaign")).agg(
        total_sum(("impressions",)).alias("total_imps"),
        conditional_sum(F.col("out_of_market"), ("impressions",)).alias("out_imps"),
        total_sum(("clicks",)).alias("total_clks"),
        conditional_sum(F.col("out_of_market"), ("clicks",)).alias("out_clks"),
    )
    return agg.withColumn("out_share", safe_ratio(F.col("out_imps"), F.col("total_imps")))


def publisher_out_of_market_share(
    delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Per month and publisher, the share of impressions outside the serviced markets."""
    publisher = cols.publisher_in(delivery.columns)
    slim = delivery.select(month_of(cols.date).alias("month"), publisher, cols.market, "impressions")
    flagged = flag_out_of_market(slim, markets, cols)
    agg = flagged.groupBy("month", publisher).agg(
        total_sum(("impressions",)).alias("total_imps"),
        conditional_sum(F.col("out_of_market"), ("impressions",)).alias("out_imps"),
    )
    return agg.withColumn("out_share", safe_ratio(F.col("out_imps"), F.col("total_imps")))


def report_with_subtotals(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Leaf rows per (month, campaign, publisher) with rollup subtotals and a grand total.

    ``level`` counts the rolled-up keys (0 leaf, 3 grand total), so a null key
    value of a leaf row never reads as a subtotal.
    """
    publisher = cols.publisher_in(delivery.columns)
    slim = delivery.select(
        month_of(cols.date).alias("month"),
        F.col(cols.campaign).alias("campaign"),
        F.col(publisher).alias("publisher"),
        cols.market,
        "impressions",
        "clicks",
    )
    flagged = flag_out_of_market(slim, markets, cols)
    # The rollup repeats its input once per level, so it gets one row per group, not the facts.
    leaves = flagged.groupBy("month", "campaign", "publisher").agg(
        total_sum(("impressions",)).alias("total_imps"),
        conditional_sum(F.col("out_of_market"), ("impressions",)).alias("out_imps"),
        total_sum(("clicks",)).alias("total_clks"),
        conditional_sum(F.col("out_of_market"), ("clicks",)).alias("out_clks"),
    )
    sums = ("total_imps", "out_imps", "total_clks", "out_clks")
    rolled = leaves.rollup("month", "campaign", "publisher").agg(
        F.grouping_id().alias("__gid"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("level"), "month", "campaign", "publisher", "total_imps", "out_imps", "total_clks", "out_clks"
    )


def dma_delivery_totals(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Delivery per market name with whether the market is serviced."""
    slim = delivery.select(cols.market, "impressions", "clicks", *CONVERSION_COLUMNS)
    flagged = flag_out_of_market(slim, markets, cols)
    return flagged.groupBy(F.col(cols.market).alias("dma")).agg(
        (~F.max("out_of_market")).alias("serviced"),
        F.count(F.lit(1)).alias("rows"),
        total_sum(("impressions",)).alias("impressions"),
        total_sum(("clicks",)).alias("clicks"),
        total_sum(CONVERSION_COLUMNS).alias("conversions"),
    )


def serviced_market_reach(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Distinct serviced and other markets with impressions, per month and campaign."""
    slim = delivery.select(
        month_of(cols.date).alias("month"), F.col(cols.campaign).alias("campaign"), cols.market, "impressions"
    )
    flagged = flag_out_of_market(slim, markets, cols)
    # One row per (month, campaign, market) first, then per (month, campaign):
    # two hash aggregates instead of two distinct counts, which would duplicate
    # every delivery row.
    per_market = flagged.groupBy("month", "campaign", cols.market).agg(
        F.max((F.col("impressions") > 0).cast("int")).alias("__delivered"),
        F.max(F.col("out_of_market").cast("int")).alias("__out"),
    )
    reached = F.col(cols.market).isNotNull() & (F.col("__delivered") == 1)
    return per_market.groupBy("month", "campaign").agg(
        F.count(F.when(reached & (F.col("__out") == 0), F.lit(1))).alias("serviced_markets"),
        F.count(F.when(reached & (F.col("__out") == 1), F.lit(1))).alias("other_markets"),
    )


def top_out_of_market_publishers(
    delivery: DataFrame, markets: DataFrame, top: int = 5, cols: DeliveryColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Per month, the ``top`` publishers (site_id) by out-of-market impressions."""
    slim = delivery.select(month_of(cols.date).alias("month"), "site_id", cols.market, "impressions").where(
        F.col("month").isNotNull()
    )
    flagged = flag_out_of_market(slim, markets, cols)
    per = flagged.groupBy("month", "site_id").agg(
        conditional_sum(F.col("out_of_market"), ("impressions",)).alias("out_imps"),
        total_sum(("impressions",)).alias("total_imps"),
    ).where(F.col("out_imps") > 0)
    w = Window.partitionBy("month").orderBy(F.col("out_imps").desc(), F.col("site_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "month", F.col("rank").cast("int").alias("rank"), "site_id", "out_imps", "total_imps"
    )


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures that differ between two monthly reports, one row per group and metric.

    A group found in only one report gives a row for every metric, null on the
    missing side. The reports are stacked and grouped, so null keys match.
    """
    metrics = metric_columns()
    both = old.withColumn("__new", F.lit(False)).unionByName(new.withColumn("__new", F.lit(True)))
    sides = both.groupBy(*REPORT_KEYS).agg(*[
        F.struct(F.lit(m).alias("metric"), F.max(F.when(~F.col("__new"), F.col(m))).alias("old_value"),
                 F.max(F.when(F.col("__new"), F.col(m))).alias("new_value")).alias(m) for m in metrics])
    changes = sides.select(*REPORT_KEYS, F.explode(F.array(*metrics)).alias("__c")).select(*REPORT_KEYS, "__c.*")
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
