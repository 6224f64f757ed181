"""Pipeline health checks: metrics over ticks, candles and features, with an overall pass/fail result."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from tickloom.candles.reads import IS_RECONCILED, filter_by_intervals
from tickloom.functions.sql import exprs, literal, aliased_columns, is_in
from tickloom.functions.times import MICROS_PER_SECOND, minutes_between
from tickloom.market import (
    COVERAGE_TARGET,
    LATENCY_TARGET_SECONDS,
    LIVE_INTERVALS,
    SERIES_KEY,
    TICK_FRESHNESS_SECONDS,
)
from tickloom.operators.percentiles import exact_percentiles
from tickloom.quality.audits import audit_candle_keys
from tickloom.quality.trend import SOURCE_COUNT_COLUMNS, count_by_source
from tickloom.sources.datasets import filter_time_range
from tickloom.ticks.latency import LATENCY_MICROS

# The condition that each metric must meet to pass.
THRESHOLDS = {
    "tick_age_minutes": f"<= {TICK_FRESHNESS_SECONDS / 60}",
    "raw_candles": "> 0",
    "calculated_candles": "> 0",
    "reconciled_candles": "> 0",
    "coverage": f">= {COVERAGE_TARGET}",
    "ohlc_violations": "= 0",
    "duplicate_keys": "= 0",
    "latency_p95_seconds": f"<= {LATENCY_TARGET_SECONDS}",
    "feature_age_minutes": "<= 1",
    "fallback_series": "= 0",
}
MARKET_HOURS_CHECKS = ("tick_age_minutes", "latency_p95_seconds", "feature_age_minutes")
VERDICT_CHECK_NAME = "verdict"


def run_health_checks(
    ticks: DataFrame,
    candles: DataFrame,
    features: DataFrame,
    now: datetime,
    market_closed: bool = False,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return one row per check and a final row with the failure count. A null metric fails its check.

    While the market is closed, freshness and latency are still measured but always pass. ``start`` and ``end``
    restrict the inputs to that range of event time. Ticks are scanned twice and candles once.
    """
    ticks, candles, features = (
        filter_time_range(df, start, end) for df in (ticks, candles, features)
    )
    metric_dfs = [
        _compute_tick_metrics(ticks, now),
        _compute_candle_metrics(candles),
        _compute_feature_metrics(features, now),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    metrics = combined_df.agg(
        *aliased_columns(**{name: f"double(max({name}))" for name in THRESHOLDS})
    )

    waived_checks = MARKET_HOURS_CHECKS if market_closed else ()
    pass_conditions = {
        name: "TRUE" if name in waived_checks else f"({name} {threshold}) IS TRUE"
        for name, threshold in THRESHOLDS.items()
    }
    failure_count = " + ".join(
        f"if({condition}, 0D, 1D)" for condition in pass_conditions.values()
    )
    check_structs = (
        f"struct('{name}' AS check_name, {name} AS measured, {condition} AS passed)"
        for name, condition in {
            **pass_conditions,
            VERDICT_CHECK_NAME: f"{VERDICT_CHECK_NAME} = 0",
        }.items()
    )
    return metrics.withColumns(exprs(**{VERDICT_CHECK_NAME: failure_count})).selectExpr(
        f"inline(array({', '.join(check_structs)}))"
    )


def _compute_tick_metrics(ticks: DataFrame, now: datetime) -> DataFrame:
    return exact_percentiles(ticks, [], LATENCY_MICROS, ["ts"], p95=0.95).select(
        *aliased_columns(
            tick_age_minutes=minutes_between("ts", literal(now)),
            latency_p95_seconds=f"p95 / {MICROS_PER_SECOND}",
        )
    )


def _compute_candle_metrics(candles: DataFrame) -> DataFrame:
    is_live = is_in("bar_interval", LIVE_INTERVALS)
    live_filter = f"FILTER (WHERE {is_live})"
    return count_by_source(
        audit_candle_keys(candles),
        SERIES_KEY,
        ohlc_violations="unsound",
        reconciled_rows=IS_RECONCILED,
    ).agg(
        *aliased_columns(
            coverage=f"try_divide(sum(with_reconciled) {live_filter}, sum(raw_candles) {live_filter})",
            fallback_series=f"count_if({is_live} AND raw_candles > 0 AND reconciled_candles = 0)",
            duplicate_keys="coalesce(sum(reconciled_rows - reconciled_candles), 0)",
            **{
                name: f"coalesce(sum({name}), 0)"
                for name in (*SOURCE_COUNT_COLUMNS, "ohlc_violations")
            },
        )
    )


def _compute_feature_metrics(features: DataFrame, now: datetime) -> DataFrame:
    age_minutes = minutes_between("max(computed_at)", literal(now))
    return filter_by_intervals(features, ["1m"]).agg(
        *aliased_columns(feature_age_minutes=age_minutes)
    )
