"""Days on which a campaign's daily delivery moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

SHORTEST_DAYS = 7


def stretch_starts(y: np.ndarray, shortest: int = SHORTEST_DAYS) -> list[int]:
    """Where the stretches of the cheapest cut of ``y`` begin, the first at 0.

    A cut costs the squared differences from the mean of each stretch, and per
    stretch twice the noise between successive values times the logarithm of the
    length. Of equally cheap cuts the one with the fewest stretches counts, then
    the one that cuts earlier.

    ``best[i]`` is the least cost from position i on, found from the end
    backwards. An end that is no better than i itself can never be the next
    cut of an earlier start again and is dropped, which keeps the ends to try few.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0]
    fee = np.mean(np.diff(y) ** 2) * np.log(n)
    centred = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    same = 1e-10 * (1 + squares[n])  # costs this close are equal but for rounding
    best, stretches, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    ends, beaten = np.array([n]), {}
    for i in range(n - shortest, -1, -1):
        end = i + shortest
        if end <= n - shortest:
            ends = np.append(np.setdiff1d(ends, beaten.pop(end), assume_unique=True), end)
        costs = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + best[ends]
        cheapest = np.flatnonzero(costs <= costs.min() + same)
        pick = cheapest[np.lexsort((ends[cheapest], stretches[ends[cheapest]]))[0]]
        best[i], stretches[i], following[i] = costs[pick] + fee, stretches[ends[pick]] + 1, ends[pick]
        worse = (costs > best[i] + same) | ((costs >= best[i] - same) & (stretches[ends] >= stretches[i]))
        beaten[i] = ends[worse]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


@F.pandas_udf(ArrayType(StructType().add("first", IntegerType()).add("last", IntegerType()).add("mean", DoubleType())))
def _stretches(offsets: pd.Series, impressions: pd.Series) -> pd.Series:
    """The stretches of each series, whose values are given by day number; other days have 0."""
    def cut(days: np.ndarray, values: np.ndarray) -> list[dict]:
        daily = np.zeros(days[-1] + 1, np.int64)
        daily[days] = np.maximum(values, 0)
        starts = stretch_starts(np.log1p(daily))
        return [{"first": a, "last": b - 1, "mean": float(daily[a:b].mean())} for a, b in zip(starts, [*starts[1:], len(daily)])]

    return pd.Series([cut(d, v) for d, v in zip(offsets, impressions)])


def level_shifts(daily: DataFrame) -> DataFrame:
    """One row per stretch of days on which a campaign's delivery kept its level.

    ``daily`` has one row per campaign_id and day with the day's impressions.
    Levels are compared on a logarithmic scale. Days without a row between a
    campaign's first and last count as 0, and so do negative sums. A series has
    one value per day, so it fits one task however many rows were delivered.
    """
    series = daily.groupBy("campaign_id").agg(F.array_sort(F.collect_list(F.struct("day", "impressions"))).alias("days"))
    first = F.col("days")[0]["day"]
    offsets = F.transform("days", lambda d: F.date_diff(d["day"], first))
    cut = series.select("campaign_id", first.alias("first_day"), F.explode(_stretches(offsets, F.col("days.impressions"))).alias("s"))
    return cut.select("campaign_id", F.date_add("first_day", F.col("s.first")).alias("start_day"),
                      F.date_add("first_day", F.col("s.last")).alias("end_day"), F.col("s.mean").alias("mean_impressions"))
