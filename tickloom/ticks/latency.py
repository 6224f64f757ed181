"""Tick latency, measured from event time to ingestion time."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, aliased_columns
from tickloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    seconds_between,
)
from tickloom.market import LATENCY_TARGET_SECONDS
from tickloom.operators.percentiles import exact_percentiles

LATENCY_MICROS = micros_between("ts", "ingestion_timestamp")
LATENCY_SECONDS = seconds_between("ts", "ingestion_timestamp")

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def compute_latency_by_symbol(ticks: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and maximum latency per symbol and overall, and check p95 against the target."""
    scoped_latencies = ticks.selectExpr(
        f"{LATENCY_MICROS} AS latency",
        "stack(2, 'symbol', symbol, 'all', '') AS (scope, symbol)",
    )
    percentiles_micros = exact_percentiles(
        scoped_latencies, ["scope", "symbol"], "latency", p50=0.5, p95=0.95
    )
    return percentiles_micros.select(
        "scope",
        "symbol",
        *aliased_columns(
            tick_count="row_count",
            p50_seconds=f"p50 / {MICROS_PER_SECOND}",
            p95_seconds=f"p95 / {MICROS_PER_SECOND}",
            max_seconds=f"maximum / {MICROS_PER_SECOND}",
        ),
    ).withColumns(exprs(passed=f"p95_seconds <= {LATENCY_TARGET_SECONDS}"))


def estimate_hourly_latency(ticks: DataFrame) -> DataFrame:
    """Estimate latency percentiles per ingestion hour in a single pass, using mergeable sketches."""
    return (
        ticks.groupBy(
            *aliased_columns(
                hour_start=floor_time("ingestion_timestamp", MICROS_PER_HOUR)
            )
        )
        .agg(
            *aliased_columns(
                tick_count="count(*)",
                estimates=f"percentile_approx({LATENCY_SECONDS}, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})",
                max_seconds=f"max({LATENCY_SECONDS})",
            )
        )
        .select(
            "hour_start",
            "tick_count",
            *aliased_columns(
                p50_seconds="estimates[0]",
                p95_seconds="estimates[1]",
                p99_seconds="estimates[2]",
            ),
            "max_seconds",
        )
    )
