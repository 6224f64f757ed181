"""Check that streaming services produce the same results regardless of batching, restarts or crashes."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_reference_sql,
    at,
    candle,
    diff_tables,
    frame,
    collect_rows,
    tick,
    write_table,
)
from tickloom import schemas
from tickloom.jobs.maintenance import archived_candles, archived_trading_events
from tickloom.market import (
    CALCULATED,
    CALCULATED_TOPIC,
    ERROR_TOPIC,
    OFFICIAL,
    OFFICIAL_TOPIC,
    TICK_DEDUP_KEY,
    TICK_TOPIC,
)
from tickloom.messages.decoding import decode
from tickloom.messages.formats import TICK_FORMAT
from tickloom.plans.snapshot import NOW
from tickloom.sources.store import Store
from tickloom.sources.tables import get_watchlist_symbols, read_table, stream_table
from tickloom.sources.topics import Subscription
from tickloom.streaming import analytics, archives, deduplication, monitors
from tickloom.streaming.candle_builder import candle_builder
from tickloom.streaming.ingestion import bar_ingestor, tick_ingestor
from tickloom.streaming.service import StreamingService

# Query name -> (source table, service factory, function that reads the result from the store).
SERVICES = {
    "tick_ingestion": (
        "feed_messages",
        tick_ingestor,
        lambda store: decode(store.topics.read(TICK_TOPIC), TICK_FORMAT).select(
            *schemas.TICKS
        ),
    ),
    "tick_archive": (
        "topic_messages",
        archives.tick_archiver,
        lambda store: store.tick_lake.read().drop("message_id"),
    ),
    "candle_archive": ("topic_messages", archives.candle_archiver, archived_candles),
    "signal_archive": (
        "topic_messages",
        archives.signal_archiver,
        lambda store: store.signals.read().select(*schemas.SIGNALS).drop("features"),
    ),
    "trading_event_archive": (
        "topic_messages",
        archives.trading_archiver,
        archived_trading_events,
    ),
    "stream_tick_dedup": (
        "topic_messages",
        deduplication.tick_deduplicator,
        lambda store: deduplication.passed_ticks(store).read().select(*TICK_DEDUP_KEY),
    ),
    "stream_portfolio_state": (
        "market_trades",
        deduplication.portfolio_keeper,
        lambda store: deduplication.holdings(store).read(),
    ),
    "stream_reconciliation": (
        "topic_messages",
        analytics.reconciler,
        analytics.live_reconciled,
    ),
    "stream_feature_updates": (
        "market_candles",
        analytics.indicator_keeper,
        analytics.live_indicators,
    ),
    "stream_error_monitor": (
        "topic_messages",
        monitors.error_monitor,
        lambda store: monitors.error_counts(store).read(),
    ),
    "stream_latency_monitor": (
        "market_ticks",
        monitors.latency_monitor,
        lambda store: monitors.latency_windows(store).read(),
    ),
}


def crash_after_writing(service):
    def failing_handler(batch):
        service.handle(batch)
        if batch.number > 0:
            raise OSError("made-up crash before the batch is committed")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(service, handle=failing_handler).drain()


def run_with_crash_recovery(store, data_dir, input_dir, table, make_service):
    """Stream the table in two random halves. The second half crashes after writing and is then retried."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    random.Random(1).shuffle(rows)
    midpoint = len(rows) // 2

    def build_service():
        return make_service(store, stream_table(store.spark, str(input_dir), table))

    write_table(input_dir, table, rows[:midpoint])
    build_service().drain()
    write_table(input_dir, table, rows[midpoint:])
    crash_after_writing(build_service())
    build_service().drain()


@pytest.mark.parametrize("name", SERVICES)
def test_results_match_reference_after_restart_and_crash(
    spark, store, awkward_dir, tmp_path, name
):
    table, make_service, read_result = SERVICES[name]
    run_with_crash_recovery(store, awkward_dir, tmp_path, table, make_service)
    assert_matches_reference_sql(read_result(store), name, awkward_dir)

    messages = read_table(spark, awkward_dir, "topic_messages")
    error_count = store.topics.read(ERROR_TOPIC).count()
    if name == "tick_archive":
        stored_ticks = collect_rows(
            store.ticks.read().drop("store_month"), "message_id"
        )
        assert stored_ticks == collect_rows(
            store.tick_lake.read().drop("folder"), "message_id"
        )
        assert (
            len(stored_ticks) + error_count
            == messages.filter(messages.topic == TICK_TOPIC).count()
        )
    if name == "candle_archive":
        archived_count = sum(
            store.candle_lake(source).read().count()
            for source in (OFFICIAL, CALCULATED)
        )
        assert (
            archived_count + error_count
            == messages.filter(
                messages.topic.isin(OFFICIAL_TOPIC, CALCULATED_TOPIC)
            ).count()
        )


def test_freshness_report_survives_restarts(spark, store, awkward_dir, tmp_path):
    run_with_crash_recovery(
        store, awkward_dir, tmp_path, "market_ticks", monitors.freshness_monitor
    )
    symbols = get_watchlist_symbols(read_table(spark, awkward_dir, "watchlists"))
    assert_matches_reference_sql(
        monitors.get_freshness_report(store, symbols, NOW),
        "stream_tick_freshness",
        awkward_dir,
    )


def test_cluster_mode_uses_rocksdb_and_compacts_output_table(
    spark, store, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickloom.streaming.service.is_local", lambda spark: False)
    monkeypatch.setattr("tickloom.streaming.service.COMPACT_EVERY_BATCHES", 2)
    run_with_crash_recovery(
        store, awkward_dir, tmp_path, "market_trades", deduplication.portfolio_keeper
    )
    holdings = deduplication.holdings(store)
    assert_matches_reference_sql(holdings.read(), "stream_portfolio_state", awkward_dir)
    assert holdings.versions().count() == holdings.read().count()
    assert (
        "RocksDB"
        in Path(store.checkpoints, "portfolio_keeper", "offsets", "0").read_text()
    )


def deliver_ticks(input_dir, *ticks, published=0):
    rows = [
        {
            "message_id": int(price),
            "topic": TICK_TOPIC,
            "payload": json.dumps(
                {"symbol": "A", "timestamp": at(seconds).isoformat(), "price": price}
            ),
            "published_at": at(published),
        }
        for seconds, price in ticks
    ]
    write_table(input_dir, "topic_messages", rows)


def test_open_windows_survive_restart_and_closed_windows_stay_final(
    spark, store, tmp_path
):
    def process_ticks(*ticks):
        deliver_ticks(tmp_path, *ticks)
        progress = candle_builder(
            store, stream_table(spark, str(tmp_path), "topic_messages")
        ).drain()
        candles = (
            json.loads(row["payload"])
            for row in collect_rows(store.topics.read(CALCULATED_TOPIC))
        )
        return progress, sorted(
            (c["interval"], c["timestamp"][11:16], c["open"], c["close"], c["volume"])
            for c in candles
        )

    first_candle = ("1m", "15:00", 1, 2, 0)
    assert process_ticks((30, 2), (10, 1), (70, 4)) == ((3, 0), [first_candle])
    assert process_ticks((5, 9), (61, 3), (309.999, 5)) == (
        (3, 1),
        [first_candle, ("1m", "15:01", 3, 4, 0)],
    )
    assert process_ticks((310, 6)) == (
        (1, 0),
        [first_candle, ("1m", "15:01", 3, 4, 0), ("5m", "15:00", 9, 4, 0)],
    )


def test_crash_recovery_does_not_publish_duplicate_candles(spark, store, tmp_path):
    deliver_ticks(tmp_path, (10, 1), (70, 2))
    builder = candle_builder(
        store, stream_table(spark, str(tmp_path), "topic_messages")
    )
    crash_after_writing(builder)
    assert store.topics.read(CALCULATED_TOPIC).count() == 1
    builder.drain()
    assert store.topics.read(CALCULATED_TOPIC).count() == 1


def test_deduplicator_keeps_late_ticks_and_drops_late_duplicates(
    spark, store, tmp_path
):
    counts, year_seconds = [], 365 * 86_400
    for event, published in (
        ((0, 1), 0),
        ((0, 1), 30),
        ((year_seconds, 2), year_seconds),
        ((5, 3), 5),
        ((0, 1), 2 * year_seconds),
    ):
        deliver_ticks(tmp_path, event, published=published)
        deduplication.tick_deduplicator(
            store, stream_table(spark, str(tmp_path), "topic_messages")
        ).drain()
        counts.append(deduplication.passed_ticks(store).read().count())
    assert counts == [1, 1, 2, 3, 3]


def test_future_dated_tick_is_logged(spark, store, tmp_path, caplog):
    deliver_ticks(tmp_path, (0, 1), (365 * 86_400, 2))
    candle_builder(store, stream_table(spark, str(tmp_path), "topic_messages")).drain()
    assert "saw 1 ticks that push the watermark into the future" in caplog.text


def test_bar_ingestion_output_is_independent_of_batching(
    spark, store, awkward_dir, tmp_path
):
    run_with_crash_recovery(store, awkward_dir, tmp_path, "fetched_bars", bar_ingestor)
    single_run_store = Store(spark, str(tmp_path / "at_once"))
    bar_ingestor(
        single_run_store, stream_table(spark, awkward_dir, "fetched_bars")
    ).drain()
    actual, expected = (
        s.topics.read(OFFICIAL_TOPIC, ERROR_TOPIC).toArrow()
        for s in (store, single_run_store)
    )
    assert not diff_tables(actual, expected)
    assert set(expected["topic"].to_pylist()) == {OFFICIAL_TOPIC, ERROR_TOPIC}
    assert len(expected) == read_table(spark, awkward_dir, "fetched_bars").count()


def test_clock_rollback_does_not_restore_stale_state(
    spark, store, tmp_path, monkeypatch
):
    for seconds in (1, 2):
        monkeypatch.setattr(
            "tickloom.sources.datasets.time.time_ns",
            lambda now_ns=10**18 - seconds: now_ns,
        )
        write_table(tmp_path, "market_ticks", [tick(seconds)])
        monitors.freshness_monitor(
            store, stream_table(spark, str(tmp_path), "market_ticks")
        ).drain()
    assert monitors.last_ticks(store).read().first().tick_count == 2


def test_candle_stream_continues_after_compaction(spark, store):
    service = analytics.indicator_keeper(store, store.candles.stream())
    for minutes in ((0, 1, 2), (3, 4)):
        store.candles.upsert(frame(spark, "market_candles", list(map(candle, minutes))))
        service.drain()
        store.candles.compact()
    assert analytics.live_indicators(store).first().bar_count == 5


def get_batch_sizes(store, name, stream_df):
    sizes = []
    StreamingService(
        name,
        stream_df,
        lambda batch: sizes.append(batch.rows.count()),
        store.checkpoints,
    ).drain()
    return sizes


def publish_test_message(store):
    message = {"message_id": 1, "topic": TICK_TOPIC, "published_at": at(0)}
    store.topics.publish(frame(store.spark, "topic_messages", [message]), "test")


def test_backlog_drains_in_bounded_batches(spark, store):
    for seconds in range(5):
        publish_test_message(store)
        store.ticks.append(frame(spark, "market_ticks", [tick(seconds)]))
    messages = store.topics.stream(
        TICK_TOPIC, subscription=Subscription(files_per_batch=2)
    )
    assert (
        get_batch_sizes(store, "topic", messages)
        == get_batch_sizes(store, "table", store.ticks.stream(2))
        == [2, 2, 1]
    )


def test_new_service_can_start_from_latest_and_persists_starting_position(spark, store):
    def count_consumed(name, latest):
        subscription = Subscription(since=store.starting_point(name, latest))
        return sum(
            get_batch_sizes(
                store, name, store.topics.stream(TICK_TOPIC, subscription=subscription)
            )
        )

    publish_test_message(store)
    assert (
        count_consumed("old", latest=False),
        count_consumed("new", latest=True),
    ) == (1, 0)
    publish_test_message(store)
    assert (count_consumed("old", latest=True), count_consumed("new", latest=True)) == (
        1,
        1,
    )


def test_running_service_drains_pending_input_on_shutdown(spark, store, tmp_path):
    def write_message(message_id):
        write_table(
            tmp_path,
            "feed_messages",
            [
                {
                    "message_id": message_id,
                    "received_at": at(0),
                    "payload": '{"id":"A","price":1}',
                }
            ],
        )

    write_message(1)
    stop_event = Event()
    service = tick_ingestor(store, stream_table(spark, str(tmp_path), "feed_messages"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(service.serve, stop_event, 3600)
        deadline = time.monotonic() + 120
        while (
            not Path(store.checkpoints, service.name, "commits", "0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        write_message(2)
        stop_event.set()
        future.result()
    assert [
        row["message_id"]
        for row in collect_rows(store.topics.read(TICK_TOPIC), "message_id")
    ] == [1, 2]
    assert not spark.streams.active
