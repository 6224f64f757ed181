"""Technical indicator definitions shared by live jobs, streams and backtests.

Each transform takes bars and their per-series window specification (``series``) and adds columns. A value
depends on the current bar and at most ``history - 1`` preceding bars, and is null where undefined.
"""

from pyspark.sql import DataFrame

from tickloom.functions.ohlc import TYPICAL_PRICE
from tickloom.functions.sql import exprs, literal, divide_if_positive
from tickloom.market import CONTEXT_SYMBOLS

# Window lengths in bars.
HISTORY_BARS = 50
EMA_PERIODS = (9, 21)
WILDER_PERIOD = 14
ROLLING_STD_PERIOD = 10
VOLUME_PERIOD = 20

PRICE_FEATURES = (
    "return_1",
    "return_5",
    "log_return_1",
    "candle_body",
    "upper_wick",
    "lower_wick",
)
MOMENTUM_FEATURES = ("ema_9", "ema_21", "rsi_14")
VOLATILITY_FEATURES = ("atr_14", "rolling_std_10")
VOLUME_FEATURES = ("relative_volume", "vwap")
SYMBOL_FEATURES = (
    *PRICE_FEATURES,
    *MOMENTUM_FEATURES,
    *VOLATILITY_FEATURES,
    *VOLUME_FEATURES,
)
CONTEXT_FEATURES = {
    f"context_{symbol.lower()}_return_1": symbol for symbol in CONTEXT_SYMBOLS
}
FEATURE_NAMES = (*SYMBOL_FEATURES, *CONTEXT_FEATURES)

RETURN_EXPR = "try_divide(close - previous_close, previous_close)"
CONTEXT_RETURN_EXPR = f"if(previous_close > 0, {RETURN_EXPR}, NULL)"


def ema_alpha(period: int) -> float:
    """Return the EMA smoothing factor for the given period."""
    return 2 / (period + 1)


def with_previous_close(bars: DataFrame, series: str) -> DataFrame:
    """Add ``previous_close`` and ``bar_count`` (the number of bars in the lookback window), unless already added."""
    if "previous_close" in bars.columns:
        return bars
    return bars.withColumns(
        exprs(
            previous_close=f"lag(close) OVER ({series})",
            bar_count=f"least(row_number() OVER ({series}), {HISTORY_BARS}L)",
        )
    )


def price_features(
    bars: DataFrame, series: str, history: int = HISTORY_BARS
) -> DataFrame:
    """Add 1-bar and 5-bar returns, the log return, and the candle body and wick sizes."""
    close_lag_5 = f"lag(close, 5) OVER ({series})" if history > 5 else "double(NULL)"
    return with_previous_close(bars, series).withColumns(
        exprs(
            return_1=f"if(previous_close = 0, 0D, {RETURN_EXPR})",
            return_5=f"try_divide(close - {close_lag_5}, {close_lag_5})",
            log_return_1="""CASE WHEN previous_close <= 0 THEN 0D
                                 WHEN close < 0 THEN double('NaN')
                                 WHEN close / previous_close = 0 THEN double('-Infinity')
                                 ELSE ln(close / previous_close) END""",
            candle_body="abs(close - open)",
            upper_wick="high - greatest(open, close)",
            lower_wick="least(open, close) - low",
        )
    )


def moving_averages(
    bars: DataFrame, series: str, history: int = HISTORY_BARS
) -> DataFrame:
    """Add exponential moving averages (EMAs), seeded with the oldest close in the window."""
    return _with_emas(_with_close_history(bars, series, history))


def momentum_features(
    bars: DataFrame, series: str, history: int = HISTORY_BARS
) -> DataFrame:
    """Add the EMAs and the relative strength index (RSI), which is 100 when the average loss is zero."""
    return _with_rsi(moving_averages(bars, series, history))


def volatility_features(
    bars: DataFrame, series: str, history: int = HISTORY_BARS
) -> DataFrame:
    """Add the average true range (ATR) and the rolling population standard deviation of returns."""
    true_range = (
        "greatest(high - low, abs(high - previous_close), abs(low - previous_close))"
    )
    std_period = min(ROLLING_STD_PERIOD, history - 1)
    return (
        with_previous_close(bars, series)
        .withColumns(
            exprs(
                true_ranges=_trailing_values(
                    f"nvl2(previous_close, {true_range}, NULL)", series, history - 1
                ),
                rolling_std_10=f"stddev_pop({RETURN_EXPR}) OVER ({series} ROWS {std_period - 1} PRECEDING)",
            )
        )
        .withColumns(exprs(atr_14=_wilder_average("true_ranges")))
    )


def volume_features(
    bars: DataFrame, series: str, history: int = HISTORY_BARS
) -> DataFrame:
    """Add volume relative to the preceding bars' average, and the rolling volume-weighted average price (VWAP)."""
    avg_volume = f"avg(volume) OVER ({series} ROWS BETWEEN {min(VOLUME_PERIOD, history - 1)} PRECEDING AND 1 PRECEDING)"
    window = f"OVER ({series} ROWS {history - 1} PRECEDING)"
    return bars.withColumns(
        exprs(
            relative_volume=divide_if_positive("volume", avg_volume),
            vwap=divide_if_positive(
                f"sum({TYPICAL_PRICE} * volume) {window}", f"sum(volume) {window}"
            ),
        )
    )


def own_features(
    bars: DataFrame, series: str, history: int = HISTORY_BARS
) -> DataFrame:
    """Add all features that depend only on the symbol's own bars.

    The expensive array aggregations come after all window functions, so Spark evaluates them only for rows
    that pass a downstream filter.
    """
    if history < 2:
        raise ValueError("features need a history of at least two bars")
    for transform in (
        price_features,
        volume_features,
        _with_close_history,
        volatility_features,
    ):
        bars = transform(bars, series, history)
    return _with_rsi(_with_emas(bars))


def _with_close_history(bars: DataFrame, series: str, history: int) -> DataFrame:
    return with_previous_close(bars, series).withColumns(
        exprs(
            closes=_trailing_values("close", series, history),
            changes=_trailing_values("close - previous_close", series, history - 1),
        )
    )


def _with_emas(bars: DataFrame) -> DataFrame:
    ema_exprs = {
        f"ema_{period}": _exponential_average(
            "closes", period, seed_length=1, weight=ema_alpha(period)
        )
        for period in EMA_PERIODS
    }
    return bars.withColumns(exprs(**ema_exprs))


def _with_rsi(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        exprs(
            gain=_wilder_average("changes", "greatest(x, 0D)"),
            loss=_wilder_average("changes", "greatest(-x, 0D)"),
        )
    ).withColumns(exprs(rsi_14="if(loss = 0, 100D, 100 - 100 / (1 + gain / loss))"))


def _trailing_values(value: str, series: str, length: int) -> str:
    """Build an expression that collects the non-null values of the last ``length`` bars into an array, oldest first."""
    return f"collect_list({value}) OVER ({series} ROWS {length - 1} PRECEDING)"


def _exponential_average(
    values: str, min_periods: int, seed_length: int, weight: float, term: str = "x"
) -> str:
    """Build an EMA expression for ``term`` over an array, seeded with the mean of the first ``seed_length`` terms."""
    seed = f"aggregate(slice({values}, 1, {seed_length}), 0D, (total, x) -> total + {term}) / {seed_length}"
    remaining_values = f"slice({values}, {seed_length + 1}, size({values}))"
    ema = f"aggregate({remaining_values}, {seed}, (mean, x) -> mean + ({term} - mean) * {literal(weight)})"
    return f"if(size({values}) >= {min_periods}, {ema}, NULL)"


def _wilder_average(values: str, term: str = "x") -> str:
    return _exponential_average(
        values,
        WILDER_PERIOD,
        seed_length=WILDER_PERIOD,
        weight=1 / WILDER_PERIOD,
        term=term,
    )
