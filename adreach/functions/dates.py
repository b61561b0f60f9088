"""Month and day columns from the delivery ``date`` text.

Delivery dates are text, normally ``YYYY-MM-DD`` and sometimes ``MM/DD/YYYY``.
Month-level jobs use the first seven characters as they stand; day-level jobs
accept only real calendar dates in either form.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


def month_of(date: Column | str) -> Column:
    """The first 7 characters of the date text (null for a null date)."""
    return F.substring(F.col(date) if isinstance(date, str) else date, 1, 7)


def valid_month(month: Column) -> Column:
    """True when a month text is a real ``YYYY-MM`` month."""
    return month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def parse_day(date: Column | str) -> Column:
    """The calendar date of ``YYYY-MM-DD`` or ``MM/DD/YYYY`` text, else null.

    Impossible dates such as 2023-02-29 give null.
    """
    c = F.col(date) if isinstance(date, str) else date
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def parse_iso_day(date: Column | str) -> Column:
    """The calendar date of ``YYYY-MM-DD`` text only, else null."""
    c = F.col(date) if isinstance(date, str) else date
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def check_month(month: str) -> str:
    """Validate a ``YYYY-MM`` month parameter before any data is read."""
    if not isinstance(month, str) or not MONTH_PATTERN.match(month):
        raise ValueError(f"month must look like YYYY-MM, got {month!r}")
    return month
