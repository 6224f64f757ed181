"""Late and out-of-order ticks and their impact on candles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.candles.building import tick_ohlcv_aggregates
from tickloom.functions.ohlc import within_tolerance
from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    all_of,
    any_of,
    exprs,
    literal,
    aliased_columns,
)
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    seconds_between,
    add_micros,
)
from tickloom.market import ALLOWED_LATENESS_SECONDS, PRICE_COLUMNS, TICK_SORT_COLUMNS
from tickloom.operators.reuse import broadcast_if_small, materialize
from tickloom.operators.running import (
    MergeableAggregate,
    as_of_join,
    running,
    add_balanced_spans,
)

ARRIVAL_ORDER = ("ingestion_timestamp", "ts", "price")
CANDIDATE_LATENESS_SECONDS = (0, 5, 10, 30, 60, 300, 3600)


def find_late_arrivals(
    ticks: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Return ticks more than ``lateness_seconds`` behind the latest event time previously ingested for their symbol."""

    def is_late(ts: str) -> str:
        return f"{micros_between(ts, 'newest_seen')} > {lateness_seconds * MICROS_PER_SECOND}"

    arrival_key = ["symbol", "ingestion_timestamp"]
    arrivals = ticks.groupBy(*arrival_key).agg(
        *aliased_columns(newest="max(ts)", oldest="min(ts)")
    )
    with_running_max = running(
        add_balanced_spans(arrivals, ["symbol"], ["ingestion_timestamp"]),
        ["symbol"],
        "_span",
        ["ingestion_timestamp"],
        frame=ROWS_BEFORE_CURRENT,
        newest_seen=MergeableAggregate("max", "newest"),
    )
    late_arrivals = broadcast_if_small(
        with_running_max.filter(is_late("oldest")).select(*arrival_key, "newest_seen")
    )
    return (
        ticks.join(late_arrivals, arrival_key)
        .filter(is_late("ts"))
        .select(
            "symbol",
            *TICK_SORT_COLUMNS,
            "newest_seen",
            *aliased_columns(behind_seconds=seconds_between("ts", "newest_seen")),
        )
    )


def compute_late_tick_impact(
    ticks: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Return the 1-minute candles that have ticks dropped by the watermark, and classify the impact on their prices."""
    closing_times = (
        _compute_closing_times(ticks, [lateness_seconds])
        .filter("closed_at IS NOT NULL")
        .select("minute", "closed_at")
    )
    flagged_ticks = (
        ticks.withColumns(exprs(minute=floor_time("ts", MICROS_PER_MINUTE)))
        .join(broadcast_if_small(closing_times), "minute")
        .withColumns(exprs(dropped="ingestion_timestamp > closed_at"))
    )
    affected_keys = broadcast_if_small(
        flagged_ticks.filter("dropped").select("symbol", "minute").distinct()
    )
    all_ohlcv = tick_ohlcv_aggregates()
    on_time_ohlcv = tick_ohlcv_aggregates(only="NOT dropped")
    dropped_ohlcv = tick_ohlcv_aggregates(only="dropped")
    impact_expr = f"""CASE WHEN {on_time_ohlcv["tick_count"]} = 0 THEN 'lost'
                      WHEN {any_of(f"{on_time_ohlcv[column]} <> {all_ohlcv[column]}" for column in PRICE_COLUMNS)} THEN 'prices'
                      ELSE 'no_price_change' END"""
    return (
        flagged_ticks.join(affected_keys, ["symbol", "minute"], "left_semi")
        .groupBy("symbol", "minute")
        .agg(
            *aliased_columns(
                dropped_ticks=dropped_ohlcv["tick_count"],
                kept_ticks=on_time_ohlcv["tick_count"],
                lost_volume=dropped_ohlcv["volume"],
                damage=impact_expr,
            )
        )
        .withColumnRenamed("minute", "ts")
    )


def compare_lateness_limits(
    ticks: DataFrame, limits: Sequence[int] = CANDIDATE_LATENESS_SECONDS
) -> DataFrame:
    """Count the dropped ticks and affected 1-minute candles for each lateness limit, given in seconds."""
    closing_times = materialize(_compute_closing_times(ticks, limits))
    closing_times_by_minute = closing_times.groupBy("minute").agg(
        *aliased_columns(
            first_closed_at="min(closed_at)",
            closings="collect_list(struct(lateness_seconds, closed_at))",
        )
    )
    dropped_counts = (
        ticks.withColumns(exprs(minute=floor_time("ts", MICROS_PER_MINUTE)))
        .join(broadcast_if_small(closing_times_by_minute), "minute")
        .filter("ingestion_timestamp > first_closed_at")
        .selectExpr("*", "inline(closings)")
        .filter("ingestion_timestamp > closed_at")
        .groupBy("lateness_seconds")
        .agg(
            *aliased_columns(
                dropped_ticks="count(*)",
                affected_candles="count(DISTINCT symbol, minute)",
            )
        )
    )
    return (
        closing_times.groupBy("lateness_seconds")
        .agg(*aliased_columns(tick_count="sum(tick_count)"))
        .join(dropped_counts, "lateness_seconds", "left")
        .fillna(0)
        .withColumns(exprs(dropped_share="dropped_ticks / tick_count"))
    )


def _compute_closing_times(ticks: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return, per lateness limit and minute, the ingestion time of the first tick that closes that window, if any.

    The watermark is monotonic, so this small table avoids a global sort of all ticks.
    """
    step_micros = math.gcd(
        MICROS_PER_MINUTE, *(limit * MICROS_PER_SECOND for limit in limits)
    )
    first_arrivals = ticks.groupBy(
        *aliased_columns(step_start=floor_time("ts", step_micros))
    ).agg(*aliased_columns(arrival="min(ingestion_timestamp)", tick_count="count(*)"))
    arrivals_by_limit = materialize(first_arrivals).withColumns(
        exprs(lateness_seconds=f"explode(array({', '.join(map(str, set(limits)))}))")
    )
    return as_of_join(
        arrivals_by_limit.groupBy(
            "lateness_seconds",
            *aliased_columns(minute=floor_time("step_start", MICROS_PER_MINUTE)),
        ).agg(*aliased_columns(tick_count="sum(tick_count)")),
        arrivals_by_limit,
        ["lateness_seconds"],
        probe_time=add_micros(
            "minute",
            f"{MICROS_PER_MINUTE} + lateness_seconds * {literal(MICROS_PER_SECOND)}",
        ),
        fact_time="step_start",
        forward=True,
        span_width=MICROS_PER_DAY,
        closed_at="arrival",
    )


def find_arrival_order_mismatches(ticks: DataFrame) -> DataFrame:
    """Return the 1-minute candles whose open or close differs between event-time order and arrival order."""
    ohlcv_by_ordering = {
        "event": tick_ohlcv_aggregates(TICK_SORT_COLUMNS),
        "arrival": tick_ohlcv_aggregates(ARRIVAL_ORDER),
    }
    fields = ("open", "close")
    is_within_tolerance = all_of(
        within_tolerance(field, f"event_{field}", f"arrival_{field}")
        for field in fields
    )
    return (
        ticks.groupBy(
            "symbol", *aliased_columns(minute=floor_time("ts", MICROS_PER_MINUTE))
        )
        .agg(
            *aliased_columns(
                **{
                    f"{ordering}_{field}": ohlcv[field]
                    for ordering, ohlcv in ohlcv_by_ordering.items()
                    for field in fields
                }
            )
        )
        .filter(any_of(f"event_{field} <> arrival_{field}" for field in fields))
        .withColumns(exprs(beyond_tolerance=f"NOT {is_within_tolerance}"))
        .withColumnRenamed("minute", "ts")
    )
