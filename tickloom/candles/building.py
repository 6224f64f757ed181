"""Aggregate ticks into candles and resample candles to longer intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, literal, aliased_columns, struct_of
from tickloom.functions.symbols import event_id
from tickloom.functions.times import MICROS_PER_MINUTE, floor_time
from tickloom.market import BAR_KEY, CALCULATED, INTERVAL_MINUTES, TICK_SORT_COLUMNS


def tick_ohlcv_aggregates(
    order_by: Sequence[str] = TICK_SORT_COLUMNS, only: str | None = None
) -> dict[str, str]:
    """Return SQL aggregates for the OHLCV and count of a group of ticks, optionally filtered by ``only``.

    Open and close follow ``order_by`` rather than arrival order, so they don't depend on how the ticks
    are distributed across tasks or batches.
    """
    sort_key = struct_of(*dict.fromkeys([*order_by, "price"]))
    filter_clause = f" FILTER (WHERE {only})" if only else ""
    return {
        "open": f"(min({sort_key}){filter_clause}).price",
        "high": f"max(price){filter_clause}",
        "low": f"min(price){filter_clause}",
        "close": f"(max({sort_key}){filter_clause}).price",
        "volume": f"coalesce(sum(volume){filter_clause}, 0D)",
        "tick_count": f"count(*){filter_clause}",
    }


def explode_intervals(df: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Explode each row into one row per interval, adding ``bar_interval`` and its length in ``bar_micros``."""
    unknown_intervals = [
        interval for interval in intervals if interval not in INTERVAL_MINUTES
    ]
    if unknown_intervals or not intervals:
        raise ValueError(
            f"intervals must be among {', '.join(INTERVAL_MINUTES)}, not {list(intervals)}"
        )
    interval_structs = (
        f"struct({literal(name)} AS bar_interval, {literal(INTERVAL_MINUTES[name] * MICROS_PER_MINUTE)} AS bar_micros)"
        for name in dict.fromkeys(intervals)
    )
    return df.drop("bar_interval").selectExpr(
        "*", f"inline(array({', '.join(interval_structs)}))"
    )


def mark_as_calculated(bars: DataFrame) -> DataFrame:
    """Add ``event_id`` and set ``source`` to mark the bars as calculated from ticks."""
    return bars.withColumns(exprs(event_id=event_id(), source=literal(CALCULATED)))


def build_candles(
    ticks: DataFrame,
    intervals: Sequence[str],
    order_by: Sequence[str] = TICK_SORT_COLUMNS,
) -> DataFrame:
    """Build candles with ``tick_count`` for each interval. ``order_by`` must start with ``ts``.

    Ticks are scanned and shuffled once into 1-minute bars, which are then resampled to every interval.
    """
    minute_bars = ticks.groupBy(
        "symbol", *aliased_columns(minute=floor_time("ts", MICROS_PER_MINUTE))
    ).agg(*aliased_columns(**tick_ohlcv_aggregates(order_by)))
    return mark_as_calculated(
        resample_candles(
            minute_bars.withColumnRenamed("minute", "ts"),
            intervals,
            tick_count="sum(tick_count)",
        )
    )


def resample_candles(
    minute_bars: DataFrame, intervals: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Resample 1-minute bars into epoch-aligned candles for each interval, with any extra aggregates."""
    exploded_bars = explode_intervals(minute_bars, intervals).withColumns(
        exprs(minute="ts", ts=floor_time("ts", "bar_micros"))
    )
    return exploded_bars.groupBy(*BAR_KEY).agg(
        *aliased_columns(
            open="min_by(open, minute)",
            high="max(high)",
            low="min(low)",
            close="max_by(close, minute)",
            volume="sum(volume)",
            **extra_aggregates,
        )
    )
