"""Tests for daily measures on series small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import plain_market
from tests.support.data import assert_same_rows, create_df, collect_rows
from tickerloom.market.measures import (
    DEFAULT_WINDOW_LENGTHS,
    WindowLengths,
    daily_measures,
)
from tickerloom.schemas import BEARISH, BULLISH, DAILY_BARS

MAX_PRICE = Decimal("9999999999.9999")


def make_bars(closes, volumes=None):
    return [
        {
            "symbol": "AAA",
            "trade_date": date(2024, 1, 1) + timedelta(days=3 * i),
            "close": None if close is None else Decimal(close),
            "volume": volume,
        }
        for i, (close, volume) in enumerate(
            zip(closes, volumes or [None] * len(closes))
        )
    ]


def collect_measures(spark, bars, window_lengths=DEFAULT_WINDOW_LENGTHS):
    result = daily_measures(create_df(spark, DAILY_BARS, bars), window_lengths)
    return plain_market.order_by(collect_rows(result), "trade_date")


def get_float_values(rows, column):
    return [None if row[column] is None else float(row[column]) for row in rows]


def test_measures_match_hand_computed_values(spark):
    rows = collect_measures(spark, make_bars([100, 110, 99, 99], [1, 2, 2, 10]))
    assert get_float_values(rows, "log_return") == [None, 0.09531018, -0.10536052, 0]
    assert get_float_values(rows, "volatility_30") == [
        None,
        None,
        0.14189561,
        0.10037729,
    ]
    assert (
        get_float_values(rows, "sma_20")
        == get_float_values(rows, "sma_50")
        == [100, 105, 103, 102]
    )
    assert get_float_values(rows, "volume_ma_20") == [1, 1, 1, 3]
    assert {row["trend"] for row in rows} == {BEARISH}


def test_window_frames_count_rows_not_calendar_days(spark):
    rows = collect_measures(spark, make_bars(range(1, 61), range(1, 61)))
    boundary_rows = [rows[row_number - 1] for row_number in (20, 21, 51, 60)]
    assert get_float_values(boundary_rows, "sma_20") == [10.5, 11.5, 41.5, 50.5]
    assert get_float_values(boundary_rows, "sma_50") == [10.5, 11, 26.5, 35.5]
    assert get_float_values(boundary_rows, "volume_ma_20") == [10, 11, 41, 50]
    assert [row["trend"] for row in boundary_rows] == [
        BEARISH,
        BULLISH,
        BULLISH,
        BULLISH,
    ]


def test_log_return_is_null_for_zero_or_null_closes(spark):
    rows = collect_measures(spark, make_bars([10, 0, 5, None, 5]))
    assert get_float_values(rows, "log_return") == [None] * 5
    assert rows[-1]["sma_20"] == 5


def test_sma_rounds_half_away_from_zero_and_trend_uses_unrounded_means(spark):
    closes = ["0.0001", "0.0002", "-0.0001", "-0.0002", None]
    rows = collect_measures(spark, make_bars(closes), WindowLengths(short=1, long=2))
    assert get_float_values(rows, "sma_20") == [0.0001, 0.0002, -0.0001, -0.0002, None]
    assert get_float_values(rows, "sma_50") == [
        0.0001,
        0.0002,
        0.0001,
        -0.0002,
        -0.0002,
    ]
    assert [row["trend"] for row in rows] == [
        BEARISH,
        BULLISH,
        BEARISH,
        BEARISH,
        BEARISH,
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    closes=st.lists(
        st.none() | st.decimals(-MAX_PRICE, MAX_PRICE, places=4),
        min_size=55,
        max_size=70,
    ),
    volume=st.integers(-(2**63), 2**63 - 1),
)
def test_measures_are_exact_for_extreme_values_and_have_no_lookahead(
    spark, closes, volume
):
    bars = make_bars([*closes, *[MAX_PRICE] * 50], [volume] * 200)
    rows = collect_measures(spark, bars)
    assert_same_rows(rows[: len(closes)], plain_market.measures(bars[: len(closes)]))
    assert rows[-1]["sma_50"] == MAX_PRICE


def test_zero_window_length_is_rejected():
    with pytest.raises(ValueError, match="at least one bar"):
        WindowLengths(short=0)
