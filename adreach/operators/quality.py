"""Data-quality checks on delivery rows and the export register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.config import COUNT_COLUMNS, DEFAULT_COLUMNS, DEFAULT_MARKETS, DeliveryColumns, MarketColumns
from adreach.functions.dates import parse_day, parse_iso_day
from adreach.operators.joins import bounded_broadcast
from adreach.operators.revisions import registrations, split_single


def _periods(exports: DataFrame) -> DataFrame:
    return bounded_broadcast(
        registrations(exports).select(F.col("export_id").alias("__eid"), F.col("period_start").alias("period_start"))
    )


def late_delivery_rows(delivery: DataFrame, exports: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Lines whose day falls before the period of the export that delivered them."""
    lines = delivery.select("export_id", "line_no", parse_day(cols.date).alias("day")).where(F.col("day").isNotNull())
    periods = _periods(exports)
    joined = lines.join(periods, lines["export_id"] == periods["__eid"], "inner")
    late = joined.where(F.col("day") < F.col("period_start"))
    return late.select(
        "export_id", "line_no", "day", "period_start", F.datediff("period_start", "day").cast("int").alias("days_late")
    ).distinct()


def export_row_counts(delivery: DataFrame, exports: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per export: rows, distinct lines, repeated rows, late lines, registration."""
    periods = _periods(exports).withColumn("__registered", F.lit(True))
    lines = delivery.select("export_id", "line_no", parse_day(cols.date).alias("day"))
    joined = lines.join(periods, lines["export_id"] == periods["__eid"], "left")
    late = F.coalesce(F.col("day") < F.col("period_start"), F.lit(False))
    # Per line first (copies counted), then per export: two hash aggregates
    # instead of distinct counts, which would duplicate every row.
    per_line = joined.groupBy("export_id", "line_no").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.max(late.cast("int")).alias("__late"),
        F.max(F.col("__registered").isNotNull().cast("int")).alias("__reg"),
    )
    agg = per_line.groupBy("export_id").agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("__late").cast("bigint").alias("late_lines"),
        (F.max("__reg") == 1).alias("registered"),
    )
    return agg.select(
        "export_id", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated_rows"), "late_lines", "registered"
    )


def check_delivery_rows(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS,
                        market_cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """One row per distinct line with ``reasons``, the sorted codes of failed checks.

    Copies of a line are identical, so one hash aggregate over all columns
    collapses them and counts them (the ``repeated`` check); lines without copies
    are left out of it. Checks: null_date, bad_date, null_market,
    unlisted_market, null_buy_model, null_measure, clicks_over_impressions,
    repeated.
    """
    single, several = split_single(delivery, ("export_id", "line_no"))
    lines = single.withColumn("__copies", F.lit(1).cast("bigint")).unionByName(
        several.groupBy(*delivery.columns).agg(F.count(F.lit(1)).alias("__copies")))
    listed = bounded_broadcast(
        markets.select(F.col(market_cols.market).alias("__listed_dma")).distinct().withColumn("__listed", F.lit(True))
    )
    joined = lines.join(listed, lines[cols.market] == listed["__listed_dma"], "left")
    date = F.col(cols.date)
    market = F.col(cols.market)
    checks = [
        ("bad_date", date.isNotNull() & parse_iso_day(date).isNull()),
        ("clicks_over_impressions", F.coalesce(F.col("clicks") > F.col("impressions"), F.lit(False))),
        ("null_buy_model", F.col(cols.buy_model).isNull()),
        ("null_date", date.isNull()),
        ("null_market", market.isNull()),
        ("null_measure", F.greatest(*[F.col(c).isNull() for c in COUNT_COLUMNS])),
        ("repeated", F.col("__copies") > 1),
        ("unlisted_market", market.isNotNull() & F.col("__listed").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda r: r.isNotNull()
    )
    return joined.withColumn("reasons", reasons).select(*delivery.columns, "reasons")


def export_period_overlaps(exports: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Pairs of exports of one account whose inclusive periods overlap.

    A range join by buckets: each registration is listed in every
    ``bucket_days``-long bucket its period touches, pairs meet on (account,
    bucket), and a pair is emitted only from the bucket where the overlap
    starts, so it appears once. Only exports that share a bucket ever meet.
    """
    regs = registrations(exports).select("account", "export_id", "period_start", "period_end")
    epoch = F.lit("1970-01-01").cast("date")
    first_b = F.floor(F.datediff("period_start", epoch) / bucket_days)
    last_b = F.floor(F.datediff("period_end", epoch) / bucket_days)
    bucketed = regs.withColumn("bucket", F.explode(F.sequence(first_b, last_b)))
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    pairs = a.join(
        b,
        (F.col("a.account") == F.col("b.account"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.export_id") < F.col("b.export_id")),
    )
    start = F.greatest(F.col("a.period_start"), F.col("b.period_start"))
    end = F.least(F.col("a.period_end"), F.col("b.period_end"))
    overlap = pairs.where(start <= end).where(
        F.col("a.bucket") == F.floor(F.datediff(start, epoch) / bucket_days)
    )
    return overlap.select(
        F.col("a.account").alias("account"),
        F.col("a.export_id").alias("export_a"),
        F.col("b.export_id").alias("export_b"),
        (F.datediff(end, start) + 1).cast("int").alias("overlap_days"),
    )
