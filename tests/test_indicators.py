"""Test indicators against hand-calculated values and check indicator history for look-ahead bias."""

import math

import pytest

from tests.support import (
    START,
    assert_matches_reference_sql,
    at,
    candle,
    diff_tables,
    frame,
    collect_rows,
)
from tickloom.candles.reads import get_latest_trusted_candles, get_trusted_bars
from tickloom.features import indicators
from tickloom.features.history import compute_indicator_history, macd
from tickloom.features.live import build_feature_rows, compute_latest_indicators
from tickloom.market import OFFICIAL
from tickloom.sources.tables import read_table
from tickloom.trading.strategies import STRATEGIES

# The worked example that is commonly published with Wilder's RSI.
TEXTBOOK_CLOSES = [
    44.34,
    44.09,
    44.15,
    43.61,
    44.33,
    44.83,
    45.10,
    45.42,
    45.84,
    46.08,
    45.89,
    46.03,
    45.61,
    46.28,
    46.28,
]


def series(symbol, closes, **overrides):
    return [
        candle(minute, float(close), symbol=symbol, **overrides)
        for minute, close in enumerate(closes)
    ]


@pytest.fixture(scope="module")
def features(session):
    candles = [
        *series("RISING", [100.5 + step for step in range(30)]),
        *series("FALLING", range(30, 0, -1)),
        *series("FLAT", [42] * 21),
        *series("TEXTBOOK", TEXTBOOK_CLOSES),
        *series("ONE_MORE", [*TEXTBOOK_CLOSES, 46.50]),
        *series("SHORT", TEXTBOOK_CLOSES[:14]),
        *series("SURGE", [10] * 20, volume=100.0),
        candle(20, symbol="SURGE", volume=300.0),
        candle(0, 9.0, symbol="PAIR", high=10.0, low=8.0, volume=100.0),
        candle(1, 11.0, symbol="PAIR", high=12.0, low=10.0, volume=300.0),
        *series("UNTRADED", [5, 0], volume=0.0),
        *series("LONE", [5]),
        *series("LONE", [1, 2, 3], source=OFFICIAL),
        *series("SPY", [100, 101], source=OFFICIAL),
        *series("QQQ", [0, 5]),
    ]
    features_by_symbol = {}
    latest_df = compute_latest_indicators(
        get_latest_trusted_candles(
            frame(session, "market_candles", candles), indicators.HISTORY_BARS
        )
    )
    for row in collect_rows(build_feature_rows(latest_df, latest_df, START)):
        features_by_symbol.setdefault(row["symbol"], {})[row["feature_name"]] = row[
            "feature_value"
        ]
    return features_by_symbol


@pytest.mark.parametrize(
    ("symbol", "name", "expected"),
    [
        ("RISING", "rsi_14", 100),
        ("RISING", "atr_14", 2),
        ("RISING", "relative_volume", 1),
        ("RISING", "candle_body", 0.5),
        ("RISING", "upper_wick", 0.5),
        ("RISING", "lower_wick", 1),
        ("RISING", "ema_9", 129.5 - 4 * (1 - 0.8**29)),
        ("FALLING", "rsi_14", 0),
        ("FLAT", "rsi_14", 100),
        ("FLAT", "ema_21", 42),
        ("TEXTBOOK", "rsi_14", 70.464135),
        ("ONE_MORE", "rsi_14", 71.87017),
        ("SHORT", "rsi_14", None),
        ("SHORT", "atr_14", None),
        ("SURGE", "relative_volume", 3),
        ("PAIR", "vwap", 10.5),
        ("PAIR", "ema_9", None),
        ("PAIR", "rolling_std_10", 0),
        ("UNTRADED", "vwap", None),
        ("UNTRADED", "relative_volume", None),
        ("UNTRADED", "log_return_1", -math.inf),
        ("QQQ", "return_1", 0),
        ("PAIR", "context_spy_return_1", 0.01),
        ("PAIR", "context_qqq_return_1", None),
    ],
)
def test_known_values(features, symbol, name, expected):
    assert features[symbol].get(name) == pytest.approx(expected)


def test_single_reconciled_candle_disables_official_fallback(features):
    assert "LONE" not in features


def test_history_matches_reference_at_minimum_chunk_size(spark, awkward_dir):
    bars = get_trusted_bars(read_table(spark, awkward_dir, "market_candles"))
    for query_name, feature_fn, feature_names in (
        (
            "momentum_feature_history",
            indicators.momentum_features,
            indicators.MOMENTUM_FEATURES,
        ),
        (
            "volatility_feature_history",
            indicators.volatility_features,
            indicators.VOLATILITY_FEATURES,
        ),
        (
            "volume_feature_history",
            indicators.volume_features,
            indicators.VOLUME_FEATURES,
        ),
    ):
        assert_matches_reference_sql(
            compute_indicator_history(bars, feature_fn, feature_names, chunk_rows=49),
            query_name,
            awkward_dir,
        )


def all_features(bars):
    return compute_indicator_history(
        bars, indicators.own_features, indicators.SYMBOL_FEATURES
    )


@pytest.mark.parametrize("compute", [all_features, macd, *STRATEGIES.values()])
def test_no_look_ahead_bias(spark, compute):
    closes = [100 + 9 * math.sin(minute / 5) + minute / 3 for minute in range(150)]
    prefix_bars, all_bars = (
        get_trusted_bars(frame(spark, "market_candles", series("A", prices)))
        for prices in (closes[:100], closes)
    )
    expected = compute(prefix_bars).toArrow()
    full_df = compute(all_bars)
    cutoff_ts = max(expected["ts"].to_pylist())
    assert cutoff_ts <= at(6000)
    assert not diff_tables(full_df.filter(full_df.ts <= cutoff_ts).toArrow(), expected)
