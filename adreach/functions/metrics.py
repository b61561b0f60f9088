"""Sum expressions of the out-of-market report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adreach.config import REPORT_METRICS


def measure(columns: tuple[str, ...] | list[str]) -> Column:
    """Row value of a metric: its source columns added, a null adding 0."""
    value = None
    for name in columns:
        c = F.coalesce(F.col(name), F.lit(0).cast("bigint"))
        value = c if value is None else value + c
    return value


def total_sum(columns) -> Column:
    return F.coalesce(F.sum(measure(columns)), F.lit(0).cast("bigint"))


def conditional_sum(condition: Column, columns) -> Column:
    return F.coalesce(
        F.sum(F.when(condition, measure(columns)).otherwise(F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"),
    )


def split_metrics(out_flag: str = "out_of_market", metrics=REPORT_METRICS) -> list[Column]:
    """The ``total_x`` and ``out_x`` aggregate columns, in report order."""
    flag = F.col(out_flag)
    cols: list[Column] = []
    for name, sources in metrics:
        cols.append(total_sum(sources).alias(f"total_{name}"))
        cols.append(conditional_sum(flag, sources).alias(f"out_{name}"))
    return cols


def metric_columns(metrics=REPORT_METRICS) -> list[str]:
    names: list[str] = []
    for name, _ in metrics:
        names += [f"total_{name}", f"out_{name}"]
    return names


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
