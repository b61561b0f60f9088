"""Row filters on the delivery table. Each keeps whole rows, unchanged.

Comparisons are exact: case, spaces and accents matter and null never matches.
Every filter is a plain predicate, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.config import DEFAULT_COLUMNS, DeliveryColumns
from adreach.functions.dates import check_month
from adreach.operators.joins import require_columns
from adreach.operators.positions import locate_position


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (compared as text)."""
    require_columns(df, column)
    c = F.col(column)
    if dict(df.dtypes)[column] != "string":
        c = c.cast("string")
    return df.where(c == F.lit(value))


def filter_publisher(df: DataFrame, publisher: str, column: str | None = None,
                     cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    return filter_equals(df, column or cols.publisher_in(df.columns), publisher)


def filter_buy_model(df: DataFrame, model: str, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    return filter_equals(df, cols.buy_model, model)


def filter_month(df: DataFrame, month: str, cols: DeliveryColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows whose date text begins with ``month`` (``YYYY-MM``).

    ``startswith`` reaches the Parquet reader as a pushed ``StringStartsWith``
    filter, so row groups of other months are skipped.
    """
    check_month(month)
    require_columns(df, cols.date)
    return df.where(F.col(cols.date).startswith(month))


def row_at(df: DataFrame, n: int, order: tuple[str, ...] = ("export_id", "line_no")) -> DataFrame:
    """The n-th row (1-based) in ``order``; empty when n < 1 or past the end.

    Identical repeated rows take consecutive positions. The position is located
    from per-key counts, so no task ever holds n rows.
    """
    require_columns(df, *order)
    if n < 1:
        return df.limit(0)
    return locate_position(df, n, order)
