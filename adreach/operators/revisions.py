"""Repeated lines, revised cells and the current delivery table.

A delivery cell (day, campaign, publisher, placement, market) can be reported
by several exports; the export registered with the latest ``exported_at``
holds its current numbers. Picking the latest version is
``max_by(row, (export time, export id, line number))``, which Spark aggregates
partially on every task; no window has to hold a whole key group. Over a whole
table, only rows of cells with several versions take part; the others are kept
where they are (``split_single``).
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.config import CELL_KEY
from adreach.functions.metrics import metric_columns
from adreach.operators.joins import bounded_broadcast, split_listed
from adreach.operators.report import REPORT_KEYS, report_changes
from adreach.session import cut_lineage

ORDER_FIELDS = ("__exported_at", "export_id", "line_no")


def registrations(exports: DataFrame) -> DataFrame:
    """One registration per export id. The register may repeat a row, always
    identically, so a hash ``distinct`` collapses the copies."""
    return exports.distinct()


def with_export_time(delivery: DataFrame, exports: DataFrame) -> DataFrame:
    """Delivery rows with ``__exported_at`` of their export (null if unregistered)."""
    times = bounded_broadcast(
        registrations(exports).select(F.col("export_id").alias("__eid"), F.col("exported_at").alias("__exported_at"))
    )
    return delivery.join(times, delivery["export_id"] == times["__eid"], "left").drop("__eid")


def latest_versions(rows: DataFrame, key: tuple[str, ...] = CELL_KEY) -> DataFrame:
    """One row per ``key`` (nulls equal): the version latest by export time, export
    id, then line number. Input rows carry ``__exported_at``; output rows keep
    the input's other columns unchanged."""
    value_cols = [c for c in rows.columns if c not in key and c != "__exported_at"]
    order = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("__best"))
    out_cols = [c for c in rows.columns if c != "__exported_at"]
    return best.select(
        *[F.col(c) if c in key else F.col(f"__best.{c}").alias(c) for c in out_cols]
    )


def split_single(rows: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: rows that are alone with their ``key`` (nulls equal), and those that may not be.

    Only a hash of each key is shuffled to find the keys of several rows. A few
    single rows count as such by chance (``split_listed``). All rows of one key
    are in the same part.
    """
    # 40 bits tell the keys of a large table apart, and less is shuffled than with 64.
    hashed = F.shiftrightunsigned(F.xxhash64(*key), 24)
    repeated = cut_lineage(rows.groupBy(hashed.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    return split_listed(rows, hashed, repeated)


def current_versions(rows: DataFrame, key: tuple[str, ...] = CELL_KEY) -> DataFrame:
    """What ``latest_versions`` returns, for a whole table in which most cells have one version."""
    single, several = split_single(rows, key)
    return single.drop("__exported_at").unionByName(latest_versions(several, key))


def latest_revision_rows(delivery: DataFrame, exports: DataFrame) -> DataFrame:
    return current_versions(with_export_time(delivery, exports)).select(*delivery.columns)


def duplicate_lines(delivery: DataFrame) -> DataFrame:
    """(export_id, line_no) pairs loaded more than once, and whether the copies agree."""
    line = ["export_id", "line_no"]
    repeated = delivery.groupBy(*line).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(*line)
    # Only rows of repeated lines are compared as a whole.
    variants = delivery.join(repeated, line, "left_semi").groupBy(*delivery.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        variants.groupBy("export_id", "line_no")
        .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("__variants"))
        .where(F.col("copies") > 1)
        .select("export_id", "line_no", "copies", (F.col("__variants") == 1).alias("identical"))
    )


def revision_deltas(delivery: DataFrame, exports: DataFrame, key: tuple[str, ...] = CELL_KEY) -> DataFrame:
    """Change in impressions of each re-reported cell against its previous version.

    Copies of a line count once. The window runs per cell, whose versions are
    the handful of exports that reported it.
    """
    lines = delivery.select("export_id", "line_no", *key, "impressions").distinct()
    timed = with_export_time(lines, exports)
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*[F.col(c).asc() for c in ORDER_FIELDS])
    versions = timed.withColumn("prev_export_id", F.lag("export_id").over(w)).withColumn(
        "prev_impressions", F.lag("impressions").over(w)
    ).withColumn("__version", F.row_number().over(w))
    return versions.where(F.col("__version") > 1).select(
        *key,
        "export_id",
        "prev_export_id",
        "impressions",
        "prev_impressions",
        (F.col("impressions") - F.col("prev_impressions")).alias("delta"),
    )


def merge_latest(target: DataFrame, source: DataFrame, exports: DataFrame, columns: list[str],
                 key: tuple[str, ...] = CELL_KEY) -> DataFrame:
    """Upsert ``source`` into ``target``: one row per cell over both, its latest version.

    Merging the same source twice, or the source in any order, gives the same
    table, because the latest version is a maximum.
    """
    both = target.select(*columns).unionByName(source.select(*columns))
    return current_versions(with_export_time(both, exports), key).select(*columns)


def replaced_versions(new: DataFrame, earlier: DataFrame, key: tuple[str, ...] = CELL_KEY) -> DataFrame:
    """The rows that ``new`` versions bring into the current table (``sign`` 1) and push out of it (``sign`` -1).

    Both tables have the same columns, ``exported_at`` among them, and ``new``
    has one row per cell. ``earlier`` may hold many versions of a cell; only
    cells that ``new`` reports are looked at. A version that is not later than
    the one before changes nothing.
    """
    same = lambda a, b: reduce(and_, (a[k].eqNullSafe(b[f"__{k}"]) for k in key))
    columns = new.columns
    asked = bounded_broadcast(new.select(*(F.col(k).alias(f"__{k}") for k in key)))
    touched = earlier.select(*columns).join(asked, same(earlier, asked), "left_semi")
    before = latest_versions(touched.withColumn("__exported_at", F.col("exported_at")), key).select(
        *(F.col(k).alias(f"__{k}") for k in key), F.struct(*columns).alias("before"))
    pairs = new.select(*key, F.struct(*columns).alias("now")).join(before, same(new, before), "left")
    order = lambda row: F.struct(*(F.col(f"{row}.{c.removeprefix('__')}") for c in ORDER_FIELDS))
    later = pairs.where(F.col("before").isNull() | (order("now") > order("before")))
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))
    return later.select(F.explode(both).alias("__c")).where("__c.row is not null").select("__c.row.*", "__c.sign")


def withdrawn_cells(current: DataFrame, versions: DataFrame, exports: DataFrame, export_id: int | None,
                    key: tuple[str, ...] = CELL_KEY) -> DataFrame:
    """The cells of the ``current`` table that hold a version of one export, and what they hold without it.

    ``before`` is the row to take out, ``now`` the latest of the other
    ``versions`` of the cell, null if no other export reported it. Only
    versions of those cells are compared.
    """
    same = lambda a, b: reduce(and_, (a[k].eqNullSafe(b[f"__{k}"]) for k in key))
    before = current.where(F.col("export_id") == F.lit(export_id)).select(
        *(F.col(k).alias(f"__{k}") for k in key), F.struct(*current.columns).alias("before"))
    asked = bounded_broadcast(before.drop("before"))
    others = versions.select(*current.columns).where(F.col("export_id") != F.lit(export_id))
    touched = others.join(asked, same(others, asked), "left_semi")
    latest = latest_versions(with_export_time(touched, exports), key)
    found = latest.select(*key, F.struct(*current.columns).alias("now"))
    return before.join(found, same(found, before), "left").select("before", "now")


def month_starts(exports: DataFrame) -> list[date]:
    """Every first day of a month after the earliest export time, up to the first one after the latest."""
    micros = F.unix_micros("exported_at")
    first, last = exports.agg(F.min(micros), F.max(micros)).first()
    found: list[date] = []
    if first is not None:
        day = datetime.fromtimestamp(first // 1_000_000, timezone.utc).date().replace(day=1)
        while not found or _midnight(found[-1]) <= last:
            day = date(day.year + day.month // 12, day.month % 12 + 1, 1)
            found.append(day)
    return found


def _midnight(day: date) -> int:
    """Microseconds from 1970 to the start of a day in UTC."""
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp()) * 1_000_000


def report_as_of(rows: DataFrame, exports: DataFrame, markets: DataFrame, dates: list[date]) -> DataFrame:
    """The monthly report as it stood at the start of each of ``dates`` (UTC), from the exports known by then.

    A cell's version enters the report at the first date after its export and
    leaves it at the first date that knows a later one. Those changes are summed
    up once per group and date; running totals over the dates give all reports, so
    no row is read or counted once for every date. Exports without a
    registration are known at every date and count as oldest.
    """
    dates = sorted(set(dates))
    days = F.array(*map(F.lit, dates)).cast("array<date>")
    starts = F.array(*(F.lit(_midnight(d)) for d in dates)).cast("array<bigint>")
    timed = with_export_time(rows, exports)
    known = F.size(F.filter(starts, lambda d: d <= F.coalesce(F.unix_micros("__exported_at"), F.lit(-(1 << 62)))))
    single, several = split_single(timed.withColumn("at", known).where(F.col("at") < len(dates)), CELL_KEY)
    # At most one version per cell and date is left before versions meet in a window.
    versions = latest_versions(several, (*CELL_KEY, "at"))
    until = F.lead("at").over(Window.partitionBy(*CELL_KEY).orderBy("at"))
    events = F.array(F.struct("at", F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    lasting = single.drop("__exported_at").withColumn("until", F.lit(None).cast("int"))
    signed = lasting.unionByName(versions.withColumn("until", until)).withColumn("event", F.explode(events)).where("event.at is not null")
    changes = report_changes(signed.withColumns({"at": F.col("event.at"), "sign": F.col("event.sign")}), markets, ("at",))
    group = Window.partitionBy(*REPORT_KEYS).orderBy("at")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    metrics = metric_columns()
    totals = changes.select("at", F.lead("at", 1, len(dates)).over(group).alias("next"), *REPORT_KEYS,
                            *(F.sum(c).over(so_far).alias(c) for c in (*metrics, "cells")))
    return totals.where("cells > 0").select(
        F.explode(F.slice(days, F.col("at") + 1, F.col("next") - F.col("at"))).alias("as_of"), *REPORT_KEYS, *metrics)
