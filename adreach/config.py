"""Column roles of a delivery table and the metrics of the out-of-market report."""

from __future__ import annotations

from dataclasses import dataclass, field

# Report metrics in output order: suffix of the total_/out_ column pair and the
# delivery columns added up into it.
REPORT_METRICS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("imps", ("impressions",)),
    ("clks", ("clicks",)),
    ("cttvlqs", ("lead_ct",)),
    ("vttvlqs", ("lead_vt",)),
    ("cttvord", ("order_am_ct", "order_nc_ct")),
    ("vttvord", ("order_am_vt", "order_nc_vt")),
)

COUNT_COLUMNS: tuple[str, ...] = (
    "impressions",
    "clicks",
    "lead_ct",
    "lead_vt",
    "order_am_ct",
    "order_am_vt",
    "order_nc_ct",
    "order_nc_vt",
)

CONVERSION_COLUMNS: tuple[str, ...] = COUNT_COLUMNS[2:]

# Natural key of a delivery cell: one day of one placement in one market.
CELL_KEY: tuple[str, ...] = (
    "date",
    "campaign_id",
    "site_id",
    "placement_id",
    "designated_market_area_dma",
)


@dataclass(frozen=True)
class DeliveryColumns:
    """Names of the columns that play a role in the reports.

    Exports name the publisher column either ``site_dcm`` or ``site_dfa``; the
    report uses ``publisher`` and falls back to ``fallback_publisher`` when the
    table does not carry the first name.
    """

    date: str = "date"
    campaign: str = "campaign"
    publisher: str = "site_dcm"
    fallback_publisher: str = "site_dfa"
    buy_model: str = "placement_cost_structure"
    market: str = "designated_market_area_dma"
    metrics: tuple[tuple[str, tuple[str, ...]], ...] = field(default=REPORT_METRICS)

    def publisher_in(self, columns: list[str]) -> str:
        if self.publisher in columns:
            return self.publisher
        if self.fallback_publisher in columns:
            return self.fallback_publisher
        raise ValueError(
            f"no publisher column: neither {self.publisher!r} nor {self.fallback_publisher!r}"
        )


DEFAULT_COLUMNS = DeliveryColumns()


@dataclass(frozen=True)
class MarketColumns:
    """Column roles of the markets dimension."""

    market: str = "dma"
    flag: str = "serviced"
    serviced_value: str = "Yes"
    geo_levels: tuple[str, ...] = ("region", "state", "sub_area", "dma")


DEFAULT_MARKETS = MarketColumns()
