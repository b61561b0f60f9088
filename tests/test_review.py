"""Withdrawn exports, claims, change drivers and level shifts. All delivery rows are made up for the tests."""

import math
import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from adreach.operators import splits
from adreach.operators.drivers import change_drivers
from adreach.operators.levels import level_shifts, stretch_starts
from adreach.operators.markets import allocate_unknown_markets
from adreach.plans import quality, review
from adreach.sources import tables, versioned
from tests.fixtures import delivery_rows, market_rows
from tests.oracle import rows_of_spark

LISTINGS = [{"dma": "Town", "serviced": "Yes"}, {"dma": "Town", "serviced": "No"}, {"dma": "Port", "serviced": "No"}, {"dma": None, "serviced": "Yes"}]


def test_withdrawn_export_leaves_no_trace(spark, data_root, scratch_dir):
    folder, without = os.path.join(data_root, "odd"), os.path.join(scratch_dir, "without")
    faulty = review.largest_export(tables.export_lines(spark, folder))
    for name in ("delivery_report", "export_lines"):
        rest = tables.read_table(spark, folder, name).where(F.col("export_id") != faulty)
        rest.write.parquet(f"{without}/{name}.parquet")
    for name in ("report_exports", "dma_markets"):
        tables.read_table(spark, folder, name).write.parquet(f"{without}/{name}.parquet")
    out = os.path.join(scratch_dir, "out")
    cells = review.withdraw_export(spark, folder, out_dir=out)
    table = versioned.read_current(spark, f"{out}/delivery", tables.PARSED_SCHEMA)
    assert rows_of_spark(table) == rows_of_spark(quality.merge_new_exports(spark, without))
    before = quality.merge_new_exports(spark, folder)
    assert cells.count() == before.where(F.col("export_id") == faulty).count() > 0
    assert cells.where("restored_export_id is null").count() == before.count() - table.count()
    assert rows_of_spark(review.withdraw_export(spark, without, faulty)) == []
    assert rows_of_spark(review.withdraw_export(spark, folder, out_dir=out)) == rows_of_spark(cells)


def test_claims_keep_their_rows_as_evidence(spark, data_root, scratch_dir):
    totals = review.out_of_market_claims(spark, os.path.join(data_root, "odd"), f"{scratch_dir}/claims")
    key, claimed = totals.groupBy("publisher_key").agg(F.sum("claim_cost").alias("c")).orderBy(F.desc("c")).first()
    rows = splits.read_piece(spark, f"{scratch_dir}/claims", tables.DELIVERY_SCHEMA, "publisher_key", key)
    assert math.isclose(rows.agg(F.sum("media_cost")).first()[0], claimed) and claimed > 0
    assert totals.where("claim_cost > out_cost + 1e-6 or out_cost > total_cost + 1e-6").count() == 0


def test_unknown_markets_are_spread_in_proportion(spark):
    groups = spark.createDataFrame(
        [("2024-01", 1, "Town", 30), ("2024-01", 1, " town", 30), ("2024-01", 1, "Port", 20), ("2024-01", 1, None, 8),
         ("2024-01", 1, "Nowhere", 32), ("2024-01", 2, None, 5), (None, 2, "Port", 0), (None, 2, None, 0)],
        "month string, campaign_id long, designated_market_area_dma string, impressions long")
    assert rows_of_spark(allocate_unknown_markets(groups, market_rows(spark, LISTINGS))) == sorted([
        ("2024-01", 1, "Port", False, 20, 30.0), ("2024-01", 1, "Town", True, 60, 90.0), ("2024-01", 2, None, None, 0, 5.0)], key=str)


def drivers_of(spark, rows, **kwargs):
    full = [dict(zip(("date", "campaign", "site_dcm", "placement_cost_structure", "designated_market_area_dma", "impressions"), r)) for r in rows]
    return {tuple(r) for r in change_drivers(delivery_rows(spark, full), market_rows(spark, LISTINGS), **kwargs).collect()}


def test_only_the_narrowest_groups_explain_a_change(spark):
    rows = [
        ("2023-12-05", "a", "p", "CPM", "Port", 100), ("2024-01-05", "a", "p", "CPM", "Port", 95),  # exactly 5%
        ("2024-01-06", "b", None, "CPM", None, 4), ("2024-01-06", "b", None, "CPC", None, 4),  # only together
        ("2024-01-07", "c", "p", "CPM", "Town", 500), ("2024-03-01", "a", "p", "CPM", "Port", 900), ("01/02/2024", "a", "p", "CPM", "Port", 900)]
    assert drivers_of(spark, rows) == {
        ("2024-01", "campaign,publisher,buy_model,market", "a", "p", "CPM", "Port", 100, 95, -5),
        ("2024-01", "campaign,publisher,market", "b", None, None, None, 0, 8, 8)}
    doubled = drivers_of(spark, [(*r[:5], 2 * r[5]) for r in rows])
    assert {r[:6] for r in doubled} == {r[:6] for r in drivers_of(spark, rows)}
    assert drivers_of(spark, []) == set()


def cheapest_cut(y, shortest):
    """Every cut, compared one by one."""
    n = len(y)
    fee = np.mean(np.diff(y) ** 2) * math.log(n)

    def cuts(start):
        yield [start]
        for nxt in range(start + shortest, n - shortest + 1):
            yield from ([start, *rest] for rest in cuts(nxt))

    def cost(starts):
        parts = [y[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return round(sum(((p - p.mean()) ** 2).sum() + fee for p in parts), 8)

    return min(cuts(0), key=lambda starts: (cost(starts), len(starts), starts))


@pytest.mark.parametrize("seed", range(40))
def test_stretches_equal_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.choice([0, 20, 400, 9000], 6), rng.integers(1, 7, 6))
    y = np.log1p(levels + (rng.integers(0, 3, len(levels)) if seed % 2 else 0))
    assert stretch_starts(y, 3) == (cheapest_cut(y, 3) if len(y) >= 6 else [0])


def test_level_shifts_fill_missing_days(spark):
    rows = [(1, date(2024, 1, d), 100) for d in range(1, 11)] + [(1, date(2024, 1, 30), 100), (1, date(2024, 1, 20), -7), (2, date(2024, 2, 29), 3)]
    got = level_shifts(spark.createDataFrame(rows, "campaign_id long, day date, impressions long"))
    assert rows_of_spark(got) == [
        (1, date(2024, 1, 1), date(2024, 1, 10), 100.0), (1, date(2024, 1, 11), date(2024, 1, 30), 5.0), (2, date(2024, 2, 29), date(2024, 2, 29), 3.0)]
