"""Which campaigns, publishers, buy models and markets explain a month's change in out-of-market impressions.

A group fixes one to four of these keys. There are far too many groups to sum
up each of them, but most cannot matter: a group's change is never larger than
the impressions behind it, and these are never more than those of any single
value it fixes. Values with too few impressions are therefore set aside first,
and only groups of the remaining ones are built.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.config import DEFAULT_COLUMNS, DeliveryColumns
from adreach.functions.dates import month_of, valid_month
from adreach.functions.metrics import conditional_sum
from adreach.operators.joins import bounded_broadcast
from adreach.operators.markets import flag_out_of_market
from adreach.session import cut_lineage

DRIVER_KEYS = ("campaign", "publisher", "buy_model", "market")


def _bit(key: str) -> int:
    return 1 << DRIVER_KEYS.index(key)


def _fixed(key: str) -> Column:
    """Whether the group of a row fixes ``key``; column ``fixed`` has one bit per key."""
    return F.col("fixed").bitwiseAND(_bit(key)) != 0


def _key_sets(condition) -> Column:
    """Every set of one to four keys, as bits, for which ``condition`` holds."""
    return F.filter(F.sequence(F.lit(1), F.lit((1 << len(DRIVER_KEYS)) - 1)), condition)


def _month_pairs(leaves: DataFrame, share: str) -> DataFrame:
    """The months whose month before has delivery too, with the least change that matters in each.

    Months are numbered from year 0.
    """
    months = leaves.groupBy("month_no", "month").agg(F.sum("imps").alias("total"))
    earlier = months.select((F.col("month_no") + 1).alias("month_no"), (F.lit(Decimal(share)) * F.col("total")).alias("least"))
    return months.join(earlier, "month_no").select("month_no", "month", "least")


def _without_small_values(changes: DataFrame) -> DataFrame:
    """``changes`` with the values that no group that matters can fix set to null and marked in column ``small``."""
    values = changes.select("month_no", "least", "weight", F.explode(F.array(*(
        F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in DRIVER_KEYS))).alias("v"))
    large = cut_lineage(values.groupBy("month_no", "least", "v.key", "v.value").agg(F.sum("weight").alias("weight"))
                        .where((F.col("weight") > 0) & (F.col("weight") >= F.col("least"))))
    small = F.lit(0)
    for k in DRIVER_KEYS:
        kept = bounded_broadcast(large.where(F.col("key") == k).select(
            F.col("month_no").alias("__no"), F.col("value").alias("__value"), F.lit(True).alias(f"{k}_kept")))
        changes = changes.join(kept, (F.col("month_no") == F.col("__no")) & F.col(k).eqNullSafe(F.col("__value")), "left").drop("__no", "__value")
        changes = changes.withColumn(k, F.when(F.col(f"{k}_kept"), F.col(k)))
        small = small + F.when(F.col(f"{k}_kept"), 0).otherwise(_bit(k))
    return changes.withColumn("small", small).groupBy("month_no", "least", "small", *DRIVER_KEYS).agg(
        F.sum("prev").alias("prev"), F.sum("now").alias("now"))


def change_drivers(delivery: DataFrame, markets: DataFrame, share: str = "0.05", cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The narrowest groups whose out-of-market impressions changed by at least ``share`` of the month before's total.

    Each month is compared with the calendar month before, if both have rows. A
    null key is a value of its own. A group is left out when a narrower one,
    with the same values and further keys, matters too. ``share`` is a decimal
    number as text, so that a change of exactly that share counts.
    """
    rows = delivery.select(month_of(cols.date).alias("month"), cols.campaign, cols.publisher_in(delivery.columns), cols.buy_model,
                           cols.market, "impressions").where(valid_month(F.col("month")))
    keys = (cols.campaign, cols.publisher_in(delivery.columns), cols.buy_model, cols.market)
    month_no = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    leaves = cut_lineage(flag_out_of_market(rows, markets, cols).groupBy(
        month_no.alias("month_no"), "month", *(F.col(c).alias(k) for c, k in zip(keys, DRIVER_KEYS))).agg(
        conditional_sum(F.col("out_of_market"), ("impressions",)).alias("imps")))
    pairs = _month_pairs(leaves, share)

    sides = F.array(F.struct(F.col("month_no").alias("no"), F.lit(0).cast("long").alias("prev"), F.col("imps").alias("now")),
                    F.struct((F.col("month_no") + 1).alias("no"), F.col("imps").alias("prev"), F.lit(0).cast("long").alias("now")))
    changes = leaves.where("imps <> 0").select(F.explode(sides).alias("s"), *DRIVER_KEYS).select(
        F.col("s.no").alias("month_no"), "s.prev", "s.now", (F.abs("s.prev") + F.abs("s.now")).alias("weight"), *DRIVER_KEYS)
    large = _without_small_values(changes.join(F.broadcast(pairs.drop("month")), "month_no"))

    group = ("month_no", "fixed", *DRIVER_KEYS)
    chosen = large.withColumn("fixed", F.explode(_key_sets(lambda s: s.bitwiseAND(F.col("small")) == 0)))
    groups = chosen.withColumns({k: F.when(_fixed(k), F.col(k)) for k in DRIVER_KEYS}).groupBy("least", *group).agg(
        F.sum("prev").alias("prev"), F.sum("now").alias("now"))
    matters = groups.where((F.col("now") != F.col("prev")) & (F.abs(F.col("now") - F.col("prev")) >= F.col("least")))

    # Every group that matters also names the wider groups around it, which it replaces.
    named = matters.withColumnRenamed("fixed", "own").withColumn(
        "fixed", F.explode(_key_sets(lambda s: s.bitwiseAND(F.col("own")) == s)))
    itself = F.col("own") == F.col("fixed")
    narrowest = named.withColumns({k: F.when(_fixed(k), F.col(k)) for k in DRIVER_KEYS}).groupBy(*group).agg(
        F.min(itself).alias("narrowest"), F.max(F.when(itself, F.col("prev"))).alias("prev_out_imps"),
        F.max(F.when(itself, F.col("now"))).alias("out_imps")).where("narrowest")
    return narrowest.join(F.broadcast(pairs), "month_no").select(
        "month", F.concat_ws(",", *(F.when(_fixed(k), F.lit(k)) for k in DRIVER_KEYS)).alias("keys"), *DRIVER_KEYS,
        "prev_out_imps", "out_imps", (F.col("out_imps") - F.col("prev_out_imps")).alias("change"))
