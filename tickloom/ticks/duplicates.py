"""Tick deduplication, event id collisions and cardinality estimates."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, aliased_columns, struct_of
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    slot,
)
from tickloom.market import TICK_DEDUP_KEY
from tickloom.schemas import TICKS

DELIVERY_ORDER = ("ingestion_timestamp", "bid", "ask", "event_id", "source")

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def first_deliveries(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the earliest delivery of each and recording the delivery count in ``copies``."""
    return (
        ticks.groupBy(*TICK_DEDUP_KEY)
        .agg(
            *aliased_columns(
                earliest=f"min({struct_of(*DELIVERY_ORDER)})", copies="count(*)"
            )
        )
        .select(
            *TICK_DEDUP_KEY,
            *(f"earliest.{column}" for column in TICKS if column in DELIVERY_ORDER),
            "copies",
        )
    )


def count_id_collisions(ticks: DataFrame) -> DataFrame:
    """Count, per symbol, collisions where distinct ticks share an event id with one-second resolution."""
    return (
        ticks.groupBy(*TICK_DEDUP_KEY)
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("symbol", *aliased_columns(second=slot("ts", MICROS_PER_SECOND)))
        .agg(*aliased_columns(copies="sum(copies)", ticks="count(*)"))
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                tick_count="sum(ticks)",
                id_count="count(*)",
                shared_ids="count_if(ticks > 1)",
                max_ticks_per_id="max(ticks)",
            )
        )
        .withColumns(exprs(lost_share="(tick_count - id_count) / tick_count"))
    )


def estimate_feed_cardinality(ticks: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct symbol and tick counts per ingestion hour and day.

    Daily estimates are merged from the hourly HyperLogLog sketches, so the archive is scanned only once.
    """
    dedup_key_sql = ", ".join(TICK_DEDUP_KEY)
    hourly_sketches = ticks.groupBy(
        *aliased_columns(hour_start=floor_time("ingestion_timestamp", MICROS_PER_HOUR))
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            symbols=f"hll_sketch_agg(xxhash64(symbol), {SKETCH_PRECISION})",
            ticks=f"hll_sketch_agg(xxhash64({dedup_key_sql}), {SKETCH_PRECISION})",
        )
    )
    periods_expr = f"stack(2, 'hour', hour_start, 'day', {floor_time('hour_start', MICROS_PER_DAY)}) AS (grain, period_start)"
    return (
        hourly_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                approx_symbols="hll_sketch_estimate(hll_union_agg(symbols))",
                approx_ticks="hll_sketch_estimate(hll_union_agg(ticks))",
            )
        )
    )
