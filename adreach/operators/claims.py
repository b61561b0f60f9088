"""What delivery outside the serviced markets cost, and which of it can be claimed back from its publisher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.config import DEFAULT_COLUMNS, DeliveryColumns
from adreach.functions.dates import month_of
from adreach.operators.joins import bounded_broadcast
from adreach.operators.markets import flag_out_of_market, market_meanings


def flag_claims(rows: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Add ``out_of_market`` and ``claimed``: whether the row's market is known, and known not to be serviced.

    A missing, unlisted or ambiguous market proves nothing, so such rows are out of market but not claimed.
    """
    meanings = bounded_broadcast(market_meanings(rows.select(cols.market), markets).select(
        F.col("name").alias("__name"), (~F.col("serviced")).alias("claimed")))
    flagged = flag_out_of_market(rows, markets, cols).join(meanings, F.col(cols.market) == F.col("__name"), "left")
    return flagged.drop("__name").withColumn("claimed", F.coalesce("claimed", F.lit(False)))


def claim_totals(flagged: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Cost per publisher and month: all of it, out of market, and claimed. Missing costs add 0."""
    def cost(condition: Column) -> Column:
        return F.sum(F.when(condition, F.coalesce("media_cost", F.lit(0.0))).otherwise(0.0))

    return flagged.groupBy("publisher_key", month_of(cols.date).alias("month")).agg(
        cost(F.lit(True)).alias("total_cost"), cost(F.col("out_of_market")).alias("out_cost"),
        cost(F.col("claimed")).alias("claim_cost"))
