"""The markets dimension: serviced markets, geography values, out-of-market flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.config import DEFAULT_COLUMNS, DEFAULT_MARKETS, DeliveryColumns, MarketColumns
from adreach.functions.text import csv_fields, unquote_stripping
from adreach.operators.joins import bounded_broadcast, drop_listed, keep_listed, require_columns


def serviced_markets(markets: DataFrame, cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """Distinct market names with at least one listing flagged exactly ``Yes``.

    Another listing of the same market with a different flag does not remove it.
    """
    require_columns(markets, cols.market, cols.flag)
    return (
        markets.where(F.col(cols.flag) == F.lit(cols.serviced_value))
        .select(F.col(cols.market).alias("dma"))
        .distinct()
    )


def geo_values(markets: DataFrame, level: str = "dma", cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """Distinct values of one geography level over all listings, serviced or not."""
    if level not in cols.geo_levels:
        raise ValueError(f"level must be one of {cols.geo_levels}, got {level!r}")
    require_columns(markets, level)
    return markets.select(F.col(level).alias("value")).distinct()


def positional_geo_values(market_lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Market names of raw, headerless market lines read by position.

    Fields are split by CSV rules with commas and quotes inside quoted values
    deleted, and empty fields dropped; an 8-field line then holds the name in
    its fifth field and a shorter line in its fourth.
    """
    return _positional_listings(market_lines, line_col).select(F.col("name").alias("value")).distinct()


def _positional_listings(market_lines: DataFrame, line_col: str) -> DataFrame:
    """(name, flag) of each raw market line; the flag is the last field that is not empty."""
    fields = F.filter(F.transform(csv_fields(F.col(line_col)), unquote_stripping), lambda t: t != "")
    return market_lines.select(fields.alias("f")).select(
        F.when(F.size("f") == 8, F.get("f", F.lit(4))).otherwise(F.get("f", F.lit(3))).alias("name"),
        F.element_at("f", -1).alias("flag"))


def positional_market_names(market_lines: DataFrame, line_col: str = "value", serviced_value: str = "Yes") -> DataFrame:
    """Market names of raw market lines, read by position, and whether any of their lines is serviced.

    Lines with fewer than four fields give no name.
    """
    listings = _positional_listings(market_lines.where(F.col(line_col) != ""), line_col).where(F.col("name").isNotNull())
    return listings.groupBy("name").agg(F.max(F.col("flag") == serviced_value).alias("serviced"))


def flag_out_of_market(
    delivery: DataFrame,
    markets: DataFrame,
    cols: DeliveryColumns = DEFAULT_COLUMNS,
    market_cols: MarketColumns = DEFAULT_MARKETS,
    flag: str = "out_of_market",
) -> DataFrame:
    """Add a boolean ``flag`` column: market null or not exactly a serviced market.

    The serviced list is deduplicated before the join, so a market listed twice
    never repeats a row; it is broadcast after its size is checked, so the
    delivery rows are never shuffled for this step.
    """
    require_columns(delivery, cols.market)
    serviced = bounded_broadcast(
        serviced_markets(markets, market_cols).select(
            F.col("dma").alias("__serviced_dma"), F.lit(True).alias("__in_market")
        )
    )
    joined = delivery.join(serviced, delivery[cols.market] == serviced["__serviced_dma"], "left")
    return joined.withColumn(flag, F.col("__in_market").isNull()).drop("__serviced_dma", "__in_market")


def in_market_rows(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Delivery rows whose market is exactly a serviced market (a semi join)."""
    return keep_listed(delivery, cols.market, serviced_markets(markets))


def out_of_market_rows(delivery: DataFrame, markets: DataFrame, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every other delivery row, null and unlisted markets included (an anti join)."""
    return drop_listed(delivery, cols.market, serviced_markets(markets))


def market_flag_conflicts(markets: DataFrame, cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """Markets listed more than once or carrying a flag that is not exactly Yes or No."""
    flag = F.col(cols.flag)
    exact = flag.isin("Yes", "No")
    grouped = markets.groupBy(F.col(cols.market).alias("dma")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set(flag)).alias("flags"),
        F.max(flag.isNull()).alias("has_null_flag"),
        F.max(flag == "Yes").alias("__any_yes"),
        F.max(F.coalesce(flag != "Yes", F.lit(True))).alias("__any_not_yes"),
        F.max(~F.coalesce(exact, F.lit(False))).alias("__odd_flag"),
    )
    return grouped.where((F.col("listings") > 1) | F.col("__odd_flag")).select(
        "dma",
        "listings",
        "flags",
        "has_null_flag",
        F.coalesce(F.col("__any_yes"), F.lit(False)).alias("serviced"),
        (F.coalesce(F.col("__any_yes"), F.lit(False)) & F.col("__any_not_yes")).alias("conflicting"),
    )


def loose_name(name: Column) -> Column:
    """A market name for matching spellings: lower case, trimmed, inner white space as one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\n\r\u00a0]+", " "))


def repaired_names(names: DataFrame, markets: DataFrame, cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """(name, listed_name): unlisted market names of a one-column table that differ from exactly
    one listed name by case and white space alone."""
    listed = markets.select(F.col(cols.market).alias("listed_name")).distinct()
    forms = listed.groupBy(loose_name(F.col("listed_name")).alias("__form")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("listed_name").alias("listed_name")).where("__n = 1")
    unlisted = drop_listed(names.toDF("name").where("name is not null").distinct(), "name", listed)
    return unlisted.join(bounded_broadcast(forms), loose_name(F.col("name")) == F.col("__form")).select("name", "listed_name")


def market_meanings(names: DataFrame, markets: DataFrame, cols: MarketColumns = DEFAULT_MARKETS) -> DataFrame:
    """(name, listed_name, serviced): the listed market that a market text stands for.

    Every listed name stands for itself; the texts of the one-column table
    ``names`` are added where ``repaired_names`` finds a market for them. Texts
    that stand for no market are missing. A market is serviced when any of its
    listings says so.
    """
    listed = markets.where(F.col(cols.market).isNotNull()).groupBy(F.col(cols.market).alias("listed_name")).agg(
        F.max(F.coalesce(F.col(cols.flag) == cols.serviced_value, F.lit(False))).alias("serviced"))
    repaired = repaired_names(names, markets, cols).join(listed, "listed_name")
    return listed.withColumn("name", F.col("listed_name")).unionByName(repaired).select("name", "listed_name", "serviced")


def allocate_unknown_markets(groups: DataFrame, markets: DataFrame, market: str = DEFAULT_COLUMNS.market) -> DataFrame:
    """Each campaign's impressions per month and market, those without a usable market name spread over the others.

    ``groups`` has impressions per month, campaign_id and market text. What no
    market can be found for is spread in proportion to the impressions of the
    campaign's known markets in that month. Without any known market, one row
    with a null market holds it.
    """
    meant = groups.join(bounded_broadcast(market_meanings(groups.select(market), markets)), F.col(market) == F.col("name"), "left")
    per_market = meant.groupBy("month", "campaign_id", F.col("listed_name").alias("dma")).agg(
        F.max("serviced").alias("serviced"), F.sum("impressions").alias("imps")).where("imps > 0")
    campaign = Window.partitionBy("month", "campaign_id")
    known = F.col("dma").isNotNull()
    shared = per_market.withColumns({
        "located": F.sum(F.when(known, F.col("imps")).otherwise(0)).over(campaign),
        "unlocated": F.sum(F.when(known, 0).otherwise(F.col("imps"))).over(campaign)})
    share = F.when(known, F.col("imps").cast("double") * F.col("unlocated") / F.col("located")).otherwise(0.0)
    return shared.where(known | (F.col("located") == 0)).select(
        "month", "campaign_id", "dma", "serviced", F.when(known, F.col("imps")).otherwise(0).alias("located_imps"),
        (F.col("imps") + share).alias("estimated_imps"))
