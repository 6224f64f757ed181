"""Queries that run each streaming service once, using a recorded table as its input backlog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.jobs.maintenance import archived_candles, archived_trading_events
from tickloom.market import CALCULATED_TOPIC, CANDLE_COLUMNS, TICK_DEDUP_KEY, TICK_TOPIC
from tickloom.messages.decoding import decode_trusted_messages
from tickloom.messages.formats import CANDLE_FORMAT, TICK_FORMAT
from tickloom.plans.snapshot import NOW, RESTART_AT
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    FILES_PER_BATCH,
    get_watchlist_symbols,
    read_table,
    stream_table,
)
from tickloom.streaming import analytics, archives, deduplication, monitors
from tickloom.streaming.candle_builder import candle_builder
from tickloom.streaming.drill import run_restart_drill
from tickloom.streaming.ingestion import tick_ingestor


def tick_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote feed and return the published ticks, decoded from the tick topic."""
    store = Store.scratch(spark)
    tick_ingestor(store, stream_table(spark, data_dir, "feed_messages")).drain()
    return decode_trusted_messages(store.topics.read(TICK_TOPIC), TICK_FORMAT).select(
        *schemas.TICKS
    )


def tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the tick topic to the data lake and return the ticks with their partition paths."""
    store = Store.scratch(spark)
    archives.tick_archiver(store, _read_message_stream(spark, data_dir)).drain()
    return store.tick_lake.read().select(*schemas.TICKS, "folder")


def live_candle_builder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live candle builder and return the published candles; windows that are still open are excluded."""
    store = Store.scratch(spark)
    candle_builder(store, _read_message_stream(spark, data_dir)).drain()
    return decode_trusted_messages(
        store.topics.read(CALCULATED_TOPIC), CANDLE_FORMAT
    ).select(*CANDLE_COLUMNS)


def candle_builder_restart(
    spark: SparkSession, data_dir: str, *, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the 1-minute candles published before and after a restart of the live candle builder."""
    return run_restart_drill(
        read_table(spark, data_dir, "topic_messages"), [restart_at]
    ).candles


def candle_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both candle topics and return the keyed candle table with each candle's lake partition path."""
    store = Store.scratch(spark)
    archives.candle_archiver(store, _read_message_stream(spark, data_dir)).drain()
    return archived_candles(store)


def signal_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the signal topic and return the signal table."""
    store = Store.scratch(spark)
    archives.signal_archiver(store, _read_message_stream(spark, data_dir)).drain()
    return store.signals.read().select(*schemas.SIGNALS).drop("features")


def trading_event_archive(
    spark: SparkSession, data_dir: str, *, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Archive the order, trade and position topics and return the rows of all three tables."""
    store = Store.scratch(spark)
    archives.trading_archiver(
        store, stream_table(spark, data_dir, "topic_messages", files_per_batch)
    ).drain()
    return archived_trading_events(store)


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick topic and return one row per distinct tick."""
    store = Store.scratch(spark)
    deduplication.tick_deduplicator(
        store, _read_message_stream(spark, data_dir)
    ).drain()
    return deduplication.passed_ticks(store).read().select(*TICK_DEDUP_KEY)


def stream_portfolio_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of executions and return holdings and cash per symbol."""
    store = Store.scratch(spark)
    deduplication.portfolio_keeper(
        store, stream_table(spark, data_dir, "market_trades")
    ).drain()
    return deduplication.holdings(store).read()


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming reconciliation on the two candle topics and return the result for each bar."""
    store = Store.scratch(spark)
    analytics.reconciler(store, _read_message_stream(spark, data_dir)).drain()
    return analytics.live_reconciled(store)


def stream_feature_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of reconciled candles, including corrections, and return the live indicators per series."""
    store = Store.scratch(spark)
    analytics.indicator_keeper(
        store, stream_table(spark, data_dir, "market_candles")
    ).drain()
    return analytics.live_indicators(store)


def stream_tick_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the last price and freshness status of each watchlist symbol."""
    store = Store.scratch(spark)
    monitors.freshness_monitor(
        store, stream_table(spark, data_dir, "market_ticks")
    ).drain()
    return monitors.get_freshness_report(
        store, get_watchlist_symbols(read_table(spark, data_dir, "watchlists")), now
    )


def stream_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-latency ticks per symbol in sliding five-minute windows and flag windows that miss the target."""
    store = Store.scratch(spark)
    monitors.latency_monitor(
        store, stream_table(spark, data_dir, "market_ticks")
    ).drain()
    return monitors.latency_windows(store).read()


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the error topic's messages by hour and reason."""
    store = Store.scratch(spark)
    monitors.error_monitor(store, _read_message_stream(spark, data_dir)).drain()
    return monitors.error_counts(store).read()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")
