"""Candle counts by source and their hourly trend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.candles.reads import filter_by_intervals
from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    exprs,
    literal,
    aliased_columns,
    window_spec,
)
from tickloom.functions.times import MICROS_PER_HOUR, floor_time, interval_length
from tickloom.market import CALCULATED, LIVE_INTERVALS, OFFICIAL, RECONCILED, SERIES_KEY
from tickloom.operators.spans import build_slot_bitmaps
from tickloom.quality.audits import find_bound_violations

SOURCE_COUNT_COLUMNS = {
    "raw_candles": OFFICIAL,
    "calculated_candles": CALCULATED,
    "reconciled_candles": RECONCILED,
}


def count_by_source(
    candles: DataFrame, group_keys: Sequence[str], **count_conditions: str
) -> DataFrame:
    """Count the candles from each source, and the matches between sources, per group.

    ``with_calculated`` and ``with_reconciled`` count official candles that have a match in that source.
    ``unchecked`` counts calculated candles with no reconciled match. Each keyword argument adds a column
    that counts the rows meeting its condition.
    """
    source_conditions = {
        name: f"source = {literal(source)}"
        for name, source in SOURCE_COUNT_COLUMNS.items()
    }
    bitmaps = build_slot_bitmaps(
        candles,
        list(dict.fromkeys([*SERIES_KEY, *group_keys])),
        interval_length(),
        count_conditions,
        **source_conditions,
    )
    return bitmaps.groupBy(*group_keys).agg(
        *aliased_columns(
            with_calculated="sum(bit_count(raw_candles & calculated_candles))",
            with_reconciled="sum(bit_count(raw_candles & reconciled_candles))",
            unchecked="sum(bit_count(calculated_candles & ~reconciled_candles))",
            **{name: f"sum(bit_count({name}))" for name in source_conditions},
            **{name: f"sum({name})" for name in count_conditions},
        )
    )


def compute_hourly_counters(candles: DataFrame) -> DataFrame:
    """Return counts, coverage and the change from the last non-null coverage, per live interval and hour."""
    group_keys = ["bar_interval", "hour_start"]
    hour_column = exprs(hour_start=floor_time("ts", MICROS_PER_HOUR))
    live_candles = filter_by_intervals(candles, LIVE_INTERVALS)
    violation_counts = (
        find_bound_violations(live_candles)
        .withColumns(hour_column)
        .groupBy(*group_keys)
        .agg(*aliased_columns(unsound="count(*)"))
    )
    preceding_window = (
        f"{window_spec(['bar_interval'], ['hour_start'])} {ROWS_BEFORE_CURRENT}"
    )
    return (
        count_by_source(live_candles.withColumns(hour_column), group_keys)
        .join(violation_counts, group_keys, "left")
        .select(
            *group_keys,
            *SOURCE_COUNT_COLUMNS,
            *aliased_columns(
                violations="coalesce(unsound, 0)",
                coverage="try_divide(with_calculated, raw_candles)",
            ),
        )
        .withColumns(
            exprs(
                coverage_change=f"coverage - last(coverage, TRUE) OVER ({preceding_window})"
            )
        )
    )
