"""Streaming services that monitor the feed and upsert metrics into small keyed tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_time,
    seconds_between,
    add_micros,
)
from tickloom.market import ERROR_TOPIC, LATENCY_TARGET_SECONDS, TICK_FRESHNESS_SECONDS
from tickloom.messages.parsing import typed_field_expr, parse_payloads
from tickloom.operators.reuse import cached
from tickloom.sources.datasets import KeyedTable
from tickloom.sources.store import Store
from tickloom.streaming.service import MicroBatch, StreamingService, upsert_batch
from tickloom.ticks.latency import LATENCY_SECONDS
from tickloom.ticks.prices import TICK_ORDER_STRUCT

LATENCY_WINDOW = 5 * MICROS_PER_MINUTE
LATENCY_SLIDE = MICROS_PER_MINUTE

# The latency target applies to the 95th percentile, so one in this many ticks may exceed it.
TICKS_PER_SLOW_TICK = 20


def error_counts(store: Store) -> KeyedTable:
    """Return the table maintained by ``error_monitor``."""
    schema = {
        "hour_start": "timestamp",
        "reason": "string",
        "message_count": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "example_id": "bigint",
    }
    return store.table("error_counts", schema, ["hour_start", "reason"], "hour_start")


def error_monitor(store: Store, messages: DataFrame) -> StreamingService:
    """Count error topic messages by hour and reason. Late messages are never dropped."""
    counts = (
        parse_payloads(messages.filter(f"topic = {literal(ERROR_TOPIC)}"))
        .groupBy(
            *aliased_columns(
                hour_start=floor_time("published_at", MICROS_PER_HOUR),
                reason=f"coalesce({typed_field_expr('reason', 'text')}, 'unreadable')",
            )
        )
        .agg(
            *aliased_columns(
                message_count="count(*)",
                first_seen="min(published_at)",
                last_seen="max(published_at)",
                example_id="min(message_id)",
            )
        )
    )
    return StreamingService(
        "error_monitor",
        counts,
        partial(upsert_batch, error_counts(store)),
        store.checkpoints,
        "update",
    )


def latency_windows(store: Store) -> KeyedTable:
    """Return the table maintained by ``latency_monitor``."""
    schema = {
        "symbol": "string",
        "window_start": "timestamp",
        "tick_count": "bigint",
        "slow_ticks": "bigint",
        "max_seconds": "double",
        "breached": "boolean",
    }
    return store.table(
        "latency_windows", schema, ["symbol", "window_start"], "window_start"
    )


def latency_monitor(store: Store, ticks: DataFrame) -> StreamingService:
    """Flag the sliding windows in which a symbol misses the latency target. Late ticks are never dropped.

    Each batch's metrics are merged with the stored metrics for its windows, so executors keep no state. Windows
    whose revision already equals the batch number are skipped, which makes replaying a batch idempotent.
    """
    table = latency_windows(store)
    key_columns = ["symbol", "window_start"]
    window_starts = ", ".join(
        add_micros("step", -offset)
        for offset in range(0, LATENCY_WINDOW, LATENCY_SLIDE)
    )
    partial_aggregates = {
        "tick_count": "count(*)",
        "slow_ticks": f"count_if(latency > {LATENCY_TARGET_SECONDS})",
        "max_seconds": "max(latency)",
    }
    merge_aggregates = {
        "tick_count": "sum(tick_count)",
        "slow_ticks": "sum(slow_ticks)",
        "max_seconds": "max(max_seconds)",
    }

    def merge_batch(batch: MicroBatch) -> None:
        step_metrics = batch.rows.groupBy("symbol", "step").agg(
            *aliased_columns(**partial_aggregates)
        )
        windowed_metrics = step_metrics.withColumns(
            exprs(window_start=f"explode(array({window_starts}))")
        )
        with cached(
            windowed_metrics.groupBy(*key_columns).agg(
                *aliased_columns(**merge_aggregates)
            )
        ) as batch_metrics:
            updated_windows = (
                batch_metrics.unionByName(
                    table.lookup(batch_metrics.select(*key_columns)),
                    allowMissingColumns=True,
                )
                .groupBy(*key_columns)
                .agg(
                    *aliased_columns(
                        **merge_aggregates, added=f"max(revision) <=> {batch.number}"
                    )
                )
                .filter("NOT added")
                .withColumns(
                    exprs(breached=f"{TICKS_PER_SLOW_TICK} * slow_ticks > tick_count")
                )
            )
            upsert_batch(table, batch._replace(rows=updated_windows))

    step_start = floor_time("ingestion_timestamp", LATENCY_SLIDE)
    latencies = ticks.select(
        "symbol", *aliased_columns(step=step_start, latency=LATENCY_SECONDS)
    )
    return StreamingService(
        "latency_monitor", latencies, merge_batch, store.checkpoints
    )


def last_ticks(store: Store) -> KeyedTable:
    """Return the table maintained by ``freshness_monitor``."""
    schema = {
        "symbol": "string",
        "last_ts": "timestamp",
        "last_price": "double",
        "tick_count": "bigint",
    }
    return store.table("last_ticks", schema, ["symbol"])


def freshness_monitor(store: Store, ticks: DataFrame) -> StreamingService:
    """Track each symbol's latest tick by event time, so an out-of-order tick never overwrites a newer one."""
    latest_ticks = ticks.groupBy("symbol").agg(
        *aliased_columns(
            last_ts=f"max({TICK_ORDER_STRUCT}).ts",
            last_price=f"max({TICK_ORDER_STRUCT}).price",
            tick_count="count(*)",
        )
    )
    return StreamingService(
        "freshness_monitor",
        latest_ticks,
        partial(upsert_batch, last_ticks(store)),
        store.checkpoints,
        "update",
    )


def get_freshness_report(store: Store, symbols: DataFrame, now: datetime) -> DataFrame:
    """Return each symbol's last price and its age. Age is computed at read time because idle symbols emit no updates."""
    age = seconds_between("last_ts", literal(now))
    return symbols.join(last_ticks(store).read(), "symbol", "left").select(
        "symbol",
        "last_ts",
        "last_price",
        *aliased_columns(
            tick_count="coalesce(tick_count, 0)",
            age_seconds=age,
            fresh=f"({age} <= {TICK_FRESHNESS_SECONDS}) IS TRUE",
        ),
    )
