"""The report at earlier dates, and what a revision changes in it. The delivery rows are made up for the tests."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from adreach.operators import revisions
from adreach.operators.report import REPORT_KEYS, report_changes, snapshot_monthly
from adreach.plans import reports
from adreach.sources import tables
from tests.oracle import rows_of_spark

MARKETS = [("m1", "r", "s", None, "Town", "1", "z", "Yes")]


def cells(spark, rows):
    """Delivery rows from (export, line, day, publisher, market, impressions); one campaign and placement."""
    full = [(e, line, day, "c", 1, pub, 1, "p", 1, "CPM", market, imps, *[None] * 7) for e, line, day, pub, market, imps in rows]
    return spark.createDataFrame(full, tables.PARSED_SCHEMA)


def register(spark, times):
    rows = [(e, "a", None, None, None, t, "f") for e, t in times.items()]
    schema = "export_id long, account string, report_name string, period_start date, period_end date, exported_at timestamp, file_name string"
    return spark.createDataFrame(rows, schema)


def test_reports_follow_revisions_from_date_to_date(spark):
    exports = register(spark, {1: datetime(2024, 1, 10), 2: datetime(2024, 2, 1), 3: datetime(2024, 2, 1, 0, 0, 1), 4: datetime(2024, 4, 2)})
    rows = cells(spark, [
        (1, 1, "2024-01-05", "old name", "Town", 10), (3, 1, "2024-01-05", "new name", "Town", 7),
        (1, 2, "2024-01-06", "old name", None, 5), (2, 9, "2024-01-06", "old name", None, None),
        (9, 1, "2024-01-05", "never registered", "Town", 99), (9, 2, None, "other", "Town", 3), (4, 1, None, "other", "Town", 4),
    ]).unionByName(cells(spark, [(1, 1, "2024-01-05", "old name", "Town", 10)]))
    markets = spark.createDataFrame(MARKETS, tables.MARKETS_SCHEMA)
    dates = [date(2024, m, 1) for m in (1, 2, 3, 4, 5)]
    assert revisions.month_starts(exports) == dates[1:]
    got = {(str(r["as_of"])[5:7], r["publisher"], r["total_imps"], r["out_imps"])
           for r in revisions.report_as_of(rows, exports, markets, dates).collect()}
    assert got == {
        ("01", "never registered", 99, 0), ("01", "other", 3, 0),
        ("02", "old name", 15, 5), ("02", "other", 3, 0),
        ("03", "new name", 7, 0), ("03", "old name", 0, 0), ("03", "other", 3, 0),
        ("04", "new name", 7, 0), ("04", "old name", 0, 0), ("04", "other", 3, 0),
        ("05", "new name", 7, 0), ("05", "old name", 0, 0), ("05", "other", 4, 0),
    }


def test_every_date_equals_a_report_over_the_exports_known_by_then(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    exports, markets = tables.exports(spark, folder), tables.markets(spark, folder)
    got = reports.report_as_of(spark, folder).cache()
    days = revisions.month_starts(exports)
    assert rows_of_spark(got.where(F.col("as_of") == days[-1]).drop("as_of")) == rows_of_spark(
        reports.refresh_monthly_report(spark, folder, scratch_dir))
    day = days[len(days) // 2]
    delivery = tables.delivery(spark, folder)
    late = exports.where(F.col("exported_at") >= F.lit(day).cast("timestamp")).select("export_id").distinct()
    known = revisions.latest_revision_rows(delivery.join(late, "export_id", "left_anti").select(delivery.columns), exports)
    assert rows_of_spark(got.where(F.col("as_of") == day).drop("as_of")) == rows_of_spark(snapshot_monthly(known, markets))


@pytest.mark.parametrize("dates", [[], [date(2020, 1, 1)]])
def test_no_report_before_the_first_export(spark, dates):
    rows = cells(spark, [(1, 1, "2024-01-05", "p", "Town", 1)])
    markets = spark.createDataFrame(MARKETS, tables.MARKETS_SCHEMA)
    assert revisions.report_as_of(rows, register(spark, {1: datetime(2024, 1, 10)}), markets, dates).count() == 0
    assert revisions.month_starts(register(spark, {})) == []


def test_later_versions_replace_earlier_ones_in_their_group(spark):
    at = lambda df: df.withColumn("exported_at", F.make_timestamp(F.lit(2024), F.lit(1), F.col("export_id"), F.lit(0), F.lit(0), F.lit(0)))
    earlier = at(cells(spark, [(1, 1, "2024-01-05", "a", None, 1), (3, 1, "2024-01-05", "b", None, 2), (5, 1, "2024-01-06", "a", "Town", 4),
                               (1, 7, "2024-01-09", "untouched", "Town", 8)]))
    new = at(cells(spark, [(4, 1, "2024-01-05", "c", None, 16), (4, 2, "2024-01-06", "a", "Town", 32), (4, 3, None, "a", "Town", 64)]))
    changed = revisions.replaced_versions(new, earlier)
    assert {(r["sign"], r["export_id"], r["line_no"]) for r in changed.collect()} == {(1, 4, 1), (-1, 3, 1), (1, 4, 3)}
    markets = spark.createDataFrame(MARKETS, tables.MARKETS_SCHEMA)
    report = {(r["month"], r["publisher"]): (r["total_imps"], r["out_imps"], r["cells"]) for r in report_changes(changed, markets).collect()}
    assert report == {("2024-01", "c"): (16, 16, 1), ("2024-01", "b"): (-2, -2, -1), (None, "a"): (64, 0, 1)}
    assert revisions.replaced_versions(new, at(new.drop("exported_at"))).count() == 0
