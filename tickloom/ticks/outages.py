"""Detect gaps and outages in a symbol's tick feed."""

from pyspark.sql import DataFrame

from tickloom.candles.reads import IS_OFFICIAL, get_current_candles, filter_by_intervals
from tickloom.functions.sql import exprs, aliased_columns, window_spec
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    add_micros,
    slot,
)
from tickloom.market import TICK_FRESHNESS_SECONDS


def find_tick_gaps(
    ticks: DataFrame, threshold_seconds: int = TICK_FRESHNESS_SECONDS
) -> DataFrame:
    """Return gaps longer than the threshold between consecutive ticks of a symbol on the same UTC day.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's first and last
    timestamps are shuffled. The number of buckets per day is bounded regardless of the symbol's tick rate.
    """
    threshold_micros = threshold_seconds * MICROS_PER_SECOND
    bucket_bounds = ticks.groupBy(
        "symbol",
        *aliased_columns(
            day=slot("ts", MICROS_PER_DAY), slot=slot("ts", threshold_micros)
        ),
    ).agg(*aliased_columns(first_ts="min(ts)", last_ts="max(ts)"))
    previous_ts = f"lag(last_ts) OVER ({window_spec(['symbol', 'day'], ['slot'])})"
    return (
        bucket_bounds.select(
            "symbol", *aliased_columns(silent_from=previous_ts, silent_until="first_ts")
        )
        .filter(f"{micros_between('silent_from', 'silent_until')} > {threshold_micros}")
        .withColumns(
            exprs(silent_seconds=seconds_between("silent_from", "silent_until"))
        )
    )


def with_traded_minutes(gaps: DataFrame, candles: DataFrame) -> DataFrame:
    """Add the number of official 1-minute candles with positive volume that fall entirely within each gap.

    Any such candle indicates a feed outage rather than a quiet market.
    """
    traded_minutes = (
        get_current_candles(filter_by_intervals(candles, ["1m"]).filter(IS_OFFICIAL))
        .filter("volume > 0")
        .select("symbol", "ts", *aliased_columns(hour=slot("ts", MICROS_PER_HOUR)))
    )
    hour_buckets = f"explode(sequence({slot('silent_from', MICROS_PER_HOUR)}, {slot('silent_until', MICROS_PER_HOUR)}))"
    is_within_gap = (
        f"ts > silent_from AND {add_micros('ts', MICROS_PER_MINUTE)} <= silent_until"
    )
    return (
        gaps.withColumns(exprs(hour=hour_buckets))
        .join(traded_minutes, ["symbol", "hour"], "left")
        .groupBy(*gaps.columns)
        .agg(*aliased_columns(traded_minutes=f"count_if({is_within_gap})"))
    )
