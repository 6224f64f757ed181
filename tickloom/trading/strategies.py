"""Rule-based strategies. Each takes validated 1-minute bars and returns signals.

A signal is timestamped at its bar's end, the first moment at which the close is known.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.features.indicators import HISTORY_BARS, moving_averages
from tickloom.functions.ohlc import EPSILON, TYPICAL_PRICE
from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    exprs,
    literal,
    aliased_columns,
    divide_if_positive,
)
from tickloom.functions.symbols import event_id
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    add_micros,
    slot,
)
from tickloom.market import SERIES_KEY
from tickloom.operators.chunks import apply_chunked_window
from tickloom.operators.running import MergeableAggregate, running

Strategy = Callable[[DataFrame], DataFrame]

BREAKOUT_BARS = 20
REVERSION_BAND = 0.005

# A move of this fraction of the price gives a confidence of 0.5; confidence approaches 1 for larger moves.
HALF_CONFIDENCE_MOVE = 0.001


def ema_crossover(minutes: DataFrame) -> DataFrame:
    """Buy when the fast EMA crosses above the slow EMA, and sell when it crosses below."""

    def add_ema_spreads(bars: DataFrame, window_spec: str) -> DataFrame:
        spread_expr = (
            f"if(abs(ema_9 - ema_21) <= {literal(EPSILON)}, 0D, ema_9 - ema_21)"
        )
        return (
            moving_averages(bars, window_spec)
            .withColumns(exprs(spread=spread_expr))
            .withColumns(exprs(previous_spread=f"lag(spread) OVER ({window_spec})"))
        )

    signal_expr = """CASE WHEN spread > 0 AND previous_spread <= 0 THEN 'BUY'
                       WHEN spread < 0 AND previous_spread >= 0 THEN 'SELL' END"""
    spread_df = apply_chunked_window(minutes, SERIES_KEY, HISTORY_BARS, add_ema_spreads)
    return _signals(spread_df, "ema_crossover", signal_expr, "spread - previous_spread")


def momentum_breakout(minutes: DataFrame, lookback: int = BREAKOUT_BARS) -> DataFrame:
    """Buy on a close above the highest high of the previous `lookback` bars, and sell below their lowest low."""

    def add_price_channel(bars: DataFrame, window_spec: str) -> DataFrame:
        lookback_window = (
            f"{window_spec} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        )
        return bars.withColumns(
            exprs(
                top=f"max(high) OVER ({lookback_window})",
                bottom=f"min(low) OVER ({lookback_window})",
                warmed_up=f"row_number() OVER ({window_spec}) > {lookback}",
            )
        )

    signal_expr = "CASE WHEN close > top THEN 'BUY' WHEN close < bottom THEN 'SELL' END"
    channel_df = apply_chunked_window(
        minutes, SERIES_KEY, lookback, add_price_channel
    ).filter("warmed_up")
    return _signals(
        channel_df,
        "momentum_breakout",
        signal_expr,
        "greatest(close - top, bottom - close)",
    )


def vwap_reversion(minutes: DataFrame, band: float = REVERSION_BAND) -> DataFrame:
    """Buy when the close crosses below a band around the day's running VWAP, and sell when it crosses above."""
    turnover_expr = f"{TYPICAL_PRICE} * volume"
    cumulative_df = running(
        minutes.withColumns(exprs(day=slot("ts", MICROS_PER_DAY))),
        ["symbol", "day"],
        slot("ts", MICROS_PER_HOUR),
        ["ts"],
        frame=ROWS_BEFORE_CURRENT,
        earlier_turnover=MergeableAggregate("sum", turnover_expr),
        earlier_volume=MergeableAggregate("sum", "volume"),
        previous=MergeableAggregate("max", "struct(ts, close)"),
    )

    def build_band_signal(close: str, vwap: str) -> str:
        return f"""CASE WHEN {close} < {literal(1 - band)} * {vwap} - {literal(EPSILON)} THEN 'BUY'
                        WHEN {close} > {literal(1 + band)} * {vwap} + {literal(EPSILON)} THEN 'SELL' END"""

    vwap_df = cumulative_df.withColumns(
        exprs(
            vwap=divide_if_positive(
                f"coalesce(earlier_turnover, 0D) + {turnover_expr}",
                "coalesce(earlier_volume, 0D) + volume",
            ),
            previous_vwap=divide_if_positive("earlier_turnover", "earlier_volume"),
        )
    )
    signal_expr = f"nullif({build_band_signal('close', 'vwap')}, {build_band_signal('previous.close', 'previous_vwap')})"
    return _signals(vwap_df, "vwap_reversion", signal_expr, "close - vwap")


STRATEGIES: dict[str, Strategy] = {
    "ema_crossover": ema_crossover,
    "momentum_breakout": momentum_breakout,
    "vwap_reversion": vwap_reversion,
}


def _signals(
    bars: DataFrame, strategy_name: str, signal_expr: str, move_expr: str
) -> DataFrame:
    confidence_expr = f"try_divide(abs({move_expr}), abs({move_expr}) + {literal(HALF_CONFIDENCE_MOVE)} * abs(close))"
    micros_suffix = f"lpad(string(pmod(unix_micros(ts), {MICROS_PER_SECOND})), 6, '0')"
    return (
        bars.withColumns(exprs(signal=signal_expr))
        .filter("signal IS NOT NULL")
        .withColumns(exprs(ts=add_micros("ts", MICROS_PER_MINUTE)))
        .select(
            *aliased_columns(
                event_id=f"concat({literal(strategy_name)}, '-', {event_id()}, {micros_suffix})"
            ),
            "symbol",
            "ts",
            *aliased_columns(
                strategy=literal(strategy_name),
                signal="signal",
                price="close",
                confidence=f"coalesce(nanvl({confidence_expr}, 0D), 0D)",
            ),
        )
    )
