"""The five-line golden fixture, with results computed by hand."""

from adreach.operators import report
from adreach.operators.markets import serviced_markets

from tests.fixtures import (
    GOLDEN_LIFETIME,
    GOLDEN_MONTHLY,
    GOLDEN_RATIOS,
    GOLDEN_TOTALS,
    golden_frames,
)


def test_serviced_markets(spark):
    _, markets = golden_frames(spark)
    got = sorted(r["dma"] for r in serviced_markets(markets).collect())
    assert got == ["Boston", "Washington DC"]


def test_market_split_totals(spark):
    delivery, markets = golden_frames(spark)
    row = report.market_split_totals(delivery, markets).first()
    assert tuple(row) == GOLDEN_TOTALS


def test_market_split_ratios(spark):
    delivery, markets = golden_frames(spark)
    row = report.market_split_ratios(delivery, markets).first()
    assert tuple(row) == GOLDEN_RATIOS


def test_monthly_snapshot(spark):
    delivery, markets = golden_frames(spark)
    got = sorted(tuple(r) for r in report.snapshot_monthly(delivery, markets).collect())
    assert got == GOLDEN_MONTHLY


def test_lifetime_snapshot_repeats_all_time_totals(spark):
    delivery, markets = golden_frames(spark)
    got = sorted(tuple(r) for r in report.snapshot_lifetime(delivery, markets).collect())
    assert got == GOLDEN_LIFETIME


def test_monthly_rows_add_up_to_totals(spark):
    delivery, markets = golden_frames(spark)
    rows = report.snapshot_monthly(delivery, markets).collect()
    sums = tuple(sum(r[i] for r in rows) for i in range(4, 16))
    assert sums == GOLDEN_TOTALS


def test_lifetime_equals_monthly_on_one_month(spark):
    delivery, markets = golden_frames(spark)
    january = delivery.where("date LIKE '2015-01%'")
    a = sorted(tuple(r) for r in report.snapshot_monthly(january, markets).collect())
    b = sorted(tuple(r) for r in report.snapshot_lifetime(january, markets).collect())
    assert a == b


def test_listing_a_market_twice_changes_nothing(spark):
    delivery, markets = golden_frames(spark)
    once = sorted(tuple(r) for r in report.snapshot_monthly(delivery, markets).collect())
    twice = sorted(tuple(r) for r in report.snapshot_monthly(delivery, markets.unionByName(markets)).collect())
    assert once == twice


def test_empty_input_gives_zeros(spark):
    delivery, markets = golden_frames(spark)
    row = report.market_split_totals(delivery.limit(0), markets).first()
    assert tuple(row) == (0,) * 12
