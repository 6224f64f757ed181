"""Health checks per trading session, so that a past data issue doesn't fail later sessions."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame

from tickloom.candles.reads import filter_by_intervals
from tickloom.functions.sql import all_of, exprs, literal, aliased_columns
from tickloom.functions.times import MICROS_PER_SECOND, utc_date
from tickloom.market import COVERAGE_TARGET, LATENCY_TARGET_SECONDS, LIVE_INTERVALS
from tickloom.operators.percentiles import exact_percentiles
from tickloom.quality.audits import audit_candle_keys
from tickloom.quality.trend import SOURCE_COUNT_COLUMNS, count_by_source
from tickloom.sources.datasets import filter_time_range
from tickloom.ticks.latency import LATENCY_MICROS

FAULT_COLUMNS = ("unchecked", "violations", "ambiguous")
PASS_CONDITIONS = (
    "calculated_candles > 0",
    f"coverage >= {literal(COVERAGE_TARGET)}",
    f"p95_seconds <= {LATENCY_TARGET_SECONDS}",
    *(f"{fault} = 0" for fault in FAULT_COLUMNS),
)


def run_session_checks(
    ticks: DataFrame, candles: DataFrame, session_date: date | None = None
) -> DataFrame:
    """Return candle counts, fault counts, latency and a pass/fail result per session and live interval.

    Covers the UTC date ``session_date``, or every date with data if it is omitted. ``unchecked`` counts calculated
    candles that were never reconciled, and ``ambiguous`` counts keys whose latest versions conflict.
    A null metric fails the check.
    """
    if session_date:
        start = datetime.combine(session_date, time(), UTC)
        ticks, candles = (
            filter_time_range(df, start, start + timedelta(days=1))
            for df in (ticks, candles)
        )
    date_column = exprs(session_date=utc_date("ts"))
    latency = exact_percentiles(
        ticks.withColumns(date_column),
        ["session_date"],
        LATENCY_MICROS,
        p50=0.5,
        p95=0.95,
    )
    key_audit = audit_candle_keys(
        filter_by_intervals(candles, LIVE_INTERVALS)
    ).withColumns(date_column)
    counts = count_by_source(
        key_audit,
        ["session_date", "bar_interval"],
        violations="unsound",
        ambiguous="ambiguous",
    )

    def interval_count_expr(column: str) -> str:
        return f"coalesce(max({column}) FILTER (WHERE counted = bar_interval), 0)"

    return (
        counts.withColumnRenamed("bar_interval", "counted")
        .unionByName(latency, allowMissingColumns=True)
        .withColumns(
            exprs(
                bar_interval=f"explode(array({', '.join(map(literal, LIVE_INTERVALS))}))"
            )
        )
        .groupBy("session_date", "bar_interval")
        .agg(
            *aliased_columns(
                **{name: interval_count_expr(name) for name in SOURCE_COUNT_COLUMNS},
                coverage=f"try_divide({interval_count_expr('with_reconciled')}, {interval_count_expr('raw_candles')})",
                **{name: interval_count_expr(name) for name in FAULT_COLUMNS},
                tick_count="coalesce(max(row_count), 0)",
                p50_seconds=f"max(p50) / {MICROS_PER_SECOND}",
                p95_seconds=f"max(p95) / {MICROS_PER_SECOND}",
                max_seconds=f"max(maximum) / {MICROS_PER_SECOND}",
            )
        )
        .withColumns(exprs(passed=f"{all_of(PASS_CONDITIONS)} IS TRUE"))
    )
