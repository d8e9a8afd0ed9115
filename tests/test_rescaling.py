"""Test that a rescaled backfill leaves no price discontinuity where restated vendor data begins."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.data import append_landing_file
from tickerloom.jobs.loads import backfill_history
from tickerloom.plans.quality import rescaled_daily_history
from tickerloom.schemas import ASSETS, DAILY_BARS, UNIVERSE, VENDOR_BARS

DAYS = [date(2024, 10, 1) + timedelta(days=offset) for offset in range(182)]


def make_vendor_bars(symbol, fetched_on, close, days):
    base_row = {
        "symbol": symbol,
        "bar_interval": "1d",
        "fetched_at": datetime(2025, *fetched_on),
    }
    return [base_row | {"bar_time": f"{day}T00:00:00Z", "close": close} for day in days]


def test_backfill_adjusts_for_stock_split_and_is_idempotent(spark, warehouse):
    # The split-adjusted price is always 50. Bars stored or fetched before the split show 100.
    stored_closes = {"SPLIT": 100, "TWICE": 100, "STEADY": 50}
    days_with_gap = DAYS[60:120] + DAYS[121:]
    bars = make_vendor_bars("SPLIT", (3, 31), 50.0, days_with_gap) + make_vendor_bars(
        "STEADY", (3, 31), 50.0, DAYS[60:]
    )
    bars += make_vendor_bars("TWICE", (3, 10), 100.0, DAYS[:160]) + make_vendor_bars(
        "TWICE", (3, 31), 50.0, DAYS[60:]
    )
    append_landing_file(
        warehouse,
        VENDOR_BARS,
        [bar | {"bar_id": bar_id} for bar_id, bar in enumerate(bars)],
    )
    for dataset in (ASSETS, UNIVERSE):
        append_landing_file(
            warehouse, dataset, [{"symbol": symbol} for symbol in stored_closes]
        )
    for symbol, close in stored_closes.items():
        bar = {"symbol": symbol, "close": Decimal(close), "volume": 7}
        append_landing_file(
            warehouse, DAILY_BARS, [bar | {"trade_date": day} for day in DAYS[:150]]
        )

    rescaled_rows = rescaled_daily_history(spark, warehouse.root).collect()
    assert {(row.symbol, row.factor) for row in rescaled_rows} == {
        ("SPLIT", 0.5),
        ("TWICE", 0.5),
    }
    results = []
    for _ in range(2):
        backfill_history(
            warehouse, *map(warehouse.read, (VENDOR_BARS, UNIVERSE)), rescale=True
        )
        results.append(set(warehouse.read(DAILY_BARS).collect()))
    assert results[0] == results[1] and len(results[0]) == 3 * len(DAYS)
    assert {row.close for row in results[0]} == {50}
    assert {row.volume for row in results[0] if row.trade_date == DAYS[0]} == {7}
