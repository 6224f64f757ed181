"""Market context features and betas. Input bars come from ``get_trusted_bars``."""

from pyspark.sql import DataFrame

from tickloom.features.indicators import (
    CONTEXT_FEATURES,
    CONTEXT_RETURN_EXPR,
    RETURN_EXPR,
    with_previous_close,
)
from tickloom.functions.sql import exprs, literal, aliased_columns, is_in
from tickloom.functions.times import MICROS_PER_MINUTE, micros_between
from tickloom.market import BAR_KEY, CONTEXT_SYMBOLS, SERIES_KEY
from tickloom.operators.chunks import apply_chunked_window, apply_grid_window, ordinal
from tickloom.operators.reuse import broadcast_if_small
from tickloom.operators.running import as_of_join

MIN_BETA_PAIRS = 20


def compute_context_history(bars: DataFrame) -> DataFrame:
    """Compute the context symbols' latest returns as of every bar except the first in each series."""
    bars_after_first = bars.select(
        *BAR_KEY, *aliased_columns(place=ordinal(SERIES_KEY))
    ).filter("place > 1")
    return with_market_context(bars_after_first, bars, bars).select(
        *BAR_KEY, *CONTEXT_FEATURES
    )


def with_market_context(
    df: DataFrame, timestamps: DataFrame, market_bars: DataFrame
) -> DataFrame:
    """Add the latest return of each context symbol in ``market_bars`` as of each row's timestamp.

    The as-of lookup runs once per distinct ``(bar_interval, ts)`` in ``timestamps``, regardless of the symbol count.
    """
    join_keys = ["bar_interval", "ts"]
    context_bars = apply_chunked_window(
        market_bars.filter(is_in("symbol", CONTEXT_SYMBOLS)),
        SERIES_KEY,
        1,
        with_previous_close,
    )
    return_exprs = {
        name: f"if(symbol = {literal(symbol)}, struct(ts, {CONTEXT_RETURN_EXPR} AS value), NULL)"
        for name, symbol in CONTEXT_FEATURES.items()
    }
    context_returns = as_of_join(
        timestamps.select(*join_keys).distinct(),
        context_bars,
        ["bar_interval"],
        **return_exprs,
    )
    value_columns = aliased_columns(**{name: f"{name}.value" for name in return_exprs})
    return df.join(
        broadcast_if_small(context_returns.select(*join_keys, *value_columns)),
        join_keys,
    )


def value_at_minute_offset(value: str, offset_minutes: int, window: str) -> str:
    """Build an expression for ``value`` exactly ``offset_minutes`` later (earlier if negative), or null across a gap."""

    def shift(column: str) -> str:
        return f"{'lead' if offset_minutes > 0 else 'lag'}({column}, {abs(offset_minutes)}) OVER ({window})"

    return f"if({micros_between('ts', shift('ts'))} = {offset_minutes * MICROS_PER_MINUTE}, {shift(value)}, NULL)"


def compute_minute_returns(minute_bars: DataFrame) -> DataFrame:
    """Compute returns between 1-minute bars that are exactly one minute apart and both have a positive close."""

    def with_previous_minute_close(bars: DataFrame, window: str) -> DataFrame:
        return bars.withColumns(
            exprs(previous_close=value_at_minute_offset("close", -1, window))
        )

    return (
        apply_grid_window(
            minute_bars.filter("close > 0"),
            ["symbol"],
            MICROS_PER_MINUTE,
            1,
            with_previous_minute_close,
        )
        .filter("previous_close IS NOT NULL")
        .select("symbol", "ts", *aliased_columns(bar_return=RETURN_EXPR))
    )


def compute_betas(
    minute_bars: DataFrame,
    market_symbol: str = CONTEXT_SYMBOLS[0],
    min_pairs: int = MIN_BETA_PAIRS,
) -> DataFrame:
    """Fit a least-squares regression of each symbol's 1-minute returns on the market's returns."""
    market_returns = compute_minute_returns(
        minute_bars.filter(f"symbol = {literal(market_symbol)}")
    ).select("ts", *aliased_columns(x="bar_return"))
    return (
        compute_minute_returns(minute_bars)
        .withColumnRenamed("bar_return", "y")
        .join(market_returns, "ts")
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                pair_count="count(*)",
                alpha="regr_intercept(y, x)",
                beta="regr_slope(y, x)",
                r_squared="if(min(y) < max(y), try_divide(pow(covar_pop(x, y), 2), var_pop(x) * var_pop(y)), NULL)",
                market_moves="min(x) < max(x)",
            )
        )
        .filter(f"pair_count >= {min_pairs} AND market_moves")
        .drop("market_moves")
    )
