"""Queries that build, fetch, read and maintain candles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.candles import backfill, building, reads, vendor
from tickloom.features.indicators import HISTORY_BARS
from tickloom.jobs import fetching, maintenance
from tickloom.market import (
    CALCULATED_TOPIC,
    CANDLE_COLUMNS,
    INTERVAL_MINUTES,
    OFFICIAL_TOPIC,
    RECONCILED_TOPIC,
)
from tickloom.plans.snapshot import (
    NOW,
    REPLAY_END,
    REPLAY_START,
    WINDOW_END,
    WINDOW_START,
)
from tickloom.sources.datasets import MONTH_COLUMN
from tickloom.sources.store import Store
from tickloom.sources.tables import get_watchlist_symbols, read_table


def candles_all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles for every interval in a single scan of the full tick archive."""
    ticks = read_table(spark, data_dir, "market_ticks")
    return building.build_candles(ticks, list(INTERVAL_MINUTES)).select(
        *CANDLE_COLUMNS, "tick_count"
    )


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's trusted 1-minute candles to every longer interval."""
    target_intervals = [
        interval for interval, minutes in INTERVAL_MINUTES.items() if minutes > 1
    ]
    return building.resample_candles(
        reads.get_trusted_minute_bars(_read_candles(spark, data_dir)),
        target_intervals,
        minute_count="count(*)",
    )


def replay_window_from_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPLAY_START,
    end: datetime = REPLAY_END
) -> DataFrame:
    """Write the tick archive to a data lake and rebuild the candles for a historical range from it."""
    store = Store.scratch(spark)
    store.tick_lake.append(read_table(spark, data_dir, "market_ticks"))
    return maintenance.replay_candles(store, start, end).select(*CANDLE_COLUMNS)


def latest_candles(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the current version of the latest candles for each symbol, interval and source."""
    return reads.get_latest_candles(_read_candles(spark, data_dir), limit).select(
        *CANDLE_COLUMNS, "recency"
    )


def candles_in_window(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = WINDOW_START,
    end: datetime = WINDOW_END
) -> DataFrame:
    """Return the current candles in ``[start, end)``, numbered chronologically within each series."""
    candles = reads.get_candles_between(_read_candles(spark, data_dir), start, end)
    return candles.select(*CANDLE_COLUMNS, "reconciliation_status", "ordinal")


def preferred_candles(
    spark: SparkSession, data_dir: str, *, limit: int = HISTORY_BARS
) -> DataFrame:
    """Return the feature generation input: the latest reconciled candles per series, falling back to official ones."""
    return reads.get_latest_trusted_candles(
        _read_candles(spark, data_dir), limit
    ).select(*CANDLE_COLUMNS, "recency", "fallback")


def candle_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candle table without superseded versions, partitioned by month and sorted by key, and read it back."""
    store = Store.scratch(spark)
    maintenance.compact_candles(store, _read_candles(spark, data_dir))
    return store.candles.versions().select(*schemas.CANDLE_VERSIONS, MONTH_COLUMN)


def candle_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published candles into a copy of the candle table and return the merge outcome for each key."""
    messages = read_table(spark, data_dir, "topic_messages")
    return maintenance.merge_candle_messages(
        Store.scratch(spark), _read_candles(spark, data_dir), messages
    )


def publish_candles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every current candle to its topic as keyed JSON and read the messages back."""
    store = Store.scratch(spark)
    maintenance.republish_candles(store, _read_candles(spark, data_dir))
    return store.topics.read(
        OFFICIAL_TOPIC, CALCULATED_TOPIC, RECONCILED_TOPIC
    ).selectExpr(
        "message_id AS ingest_seq",
        "topic",
        "message_key",
        "json_tuple(payload, 'timestamp', 'created_at') AS (wire_timestamp, wire_created_at)",
        "payload",
    )


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each fetched vendor bar to a candle record with a validity flag."""
    return vendor.normalized_bars(_read_fetched_bars(spark, data_dir))


def incremental_candle_fetch(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the scheduled fetch: publish and return the latest official candles for the watchlist symbols."""
    symbols = get_watchlist_symbols(read_table(spark, data_dir, "watchlists"))
    fetch_result = fetching.fetch_recent(
        Store.scratch(spark), _read_fetched_bars(spark, data_dir), now, symbols
    )
    return fetch_result.candles.select(*CANDLE_COLUMNS, "created_at")


def resolve_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each backfill request to its symbols, with their source and whether any bars have been fetched."""
    return backfill.explode_requested_symbols(
        _read_backfill_requests(spark, data_dir), _read_fetched_bars(spark, data_dir)
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each backfill request into fetch chunks and count the bars already fetched for each chunk."""
    return backfill.with_bar_counts(
        backfill.plan_fetch_chunks(_read_backfill_requests(spark, data_dir)),
        _read_fetched_bars(spark, data_dir),
    )


def candle_backfill(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run all backfill requests and return the published candles with the number of requests covering each."""
    backfill_result = fetching.run_backfills(
        Store.scratch(spark),
        _read_backfill_requests(spark, data_dir),
        _read_fetched_bars(spark, data_dir),
        now,
    )
    return backfill_result.fetch.candles.select(*CANDLE_COLUMNS, "request_count")


def _read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_candles")


def _read_fetched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_bars")


def _read_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backfill_requests")
