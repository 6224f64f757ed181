"""Latest price snapshots and price outlier detection."""

from pyspark.sql import DataFrame

from tickloom.candles.building import tick_ohlcv_aggregates
from tickloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    exprs,
    aliased_columns,
    struct_of,
    window_spec,
)
from tickloom.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, slot
from tickloom.market import TICK_SORT_COLUMNS
from tickloom.operators.clipping import SigmaClipRule, find_clipped_outliers

# Struct expression that sorts ticks in event-time order.
TICK_ORDER_STRUCT = struct_of(*TICK_SORT_COLUMNS)

DEFAULT_CLIP_RULE = SigmaClipRule(deviations=4.0, slack=0.01, passes=10)


def build_price_snapshot(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest price and two-sided quote, with the range, volume and return of its latest day."""
    ohlcv = tick_ohlcv_aggregates()
    daily_stats = ticks.groupBy(
        "symbol", *aliased_columns(day=slot("ts", MICROS_PER_DAY))
    ).agg(
        *aliased_columns(
            last_ts="max(ts)",
            last_price=ohlcv["close"],
            quote=f"max({struct_of(*TICK_SORT_COLUMNS, 'bid', 'ask')}) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL)",
            **{
                f"day_{field}": ohlcv[field]
                for field in ("open", "high", "low", "volume")
            },
        )
    )
    symbol_window = window_spec(["symbol"], ["day"])
    return (
        daily_stats.withColumns(
            exprs(
                quote=f"max(quote) OVER ({symbol_window} {ROWS_THROUGH_CURRENT})",
                previous_close=f"lag(last_price) OVER ({symbol_window})",
                next_day=f"lead(day) OVER ({symbol_window})",
            )
        )
        .filter("next_day IS NULL")
        .select(
            "symbol",
            "last_ts",
            "last_price",
            "quote.bid",
            "quote.ask",
            "day_open",
            "day_high",
            "day_low",
            "day_volume",
            "previous_close",
            *aliased_columns(
                day_return="try_divide(last_price - previous_close, previous_close)"
            ),
        )
    )


def find_price_outliers(
    ticks: DataFrame, rule: SigmaClipRule = DEFAULT_CLIP_RULE
) -> DataFrame:
    """Return price outliers within each symbol and hour, with the sigma-clipping iteration that flagged each one."""
    ticks_with_hour = ticks.select(
        "symbol", *TICK_SORT_COLUMNS, *aliased_columns(hour=slot("ts", MICROS_PER_HOUR))
    )
    return find_clipped_outliers(
        ticks_with_hour, ["symbol", "hour"], "price", rule
    ).select("symbol", *TICK_SORT_COLUMNS, "clip_round")
