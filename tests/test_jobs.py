"""Test the side effects and idempotency of the batch jobs."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    assert_matches_reference_sql,
    at,
    candle,
    diff_tables,
    frame,
    collect_rows,
    write_table,
)
from tickloom import schemas
from tickloom.candles.reads import IS_RECONCILED
from tickloom.candles.vendor import normalized_bars
from tickloom.features.indicators import FEATURE_NAMES
from tickloom.functions.ohlc import Tolerance
from tickloom.jobs import (
    analytics,
    chains,
    fetching,
    maintenance,
    reconciling,
    signalling,
)
from tickloom.market import (
    CALCULATED,
    CALCULATED_TOPIC,
    ERROR_TOPIC,
    OFFICIAL,
    OFFICIAL_TOPIC,
    RECONCILED,
    RECONCILED_TOPIC,
    SIGNAL_TOPIC,
)
from tickloom.messages.decoding import validate
from tickloom.messages.encoding import (
    encode_invalid_bar_messages,
    encode_candle_messages,
)
from tickloom.messages.formats import CANDLE_FORMAT, SIGNAL_FORMAT
from tickloom.plans.features.queries import feed_to_features
from tickloom.plans.snapshot import NOW
from tickloom.quality.report import QualityLimits
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    get_watchlist_symbols,
    file_stream,
    create_symbols_df,
    read_table,
    stream_table,
)
from tickloom.streaming.ingestion import bar_ingestor


def assert_published(store, topic, message_format, expected_count):
    messages = collect_rows(validate(store.topics.read(topic), message_format))
    assert len(messages) == expected_count > 0
    assert all(
        message["strictly_valid"] and message["message_key"] == message["symbol"]
        for message in messages
    )


def read_error_reasons(store):
    return sorted(
        json.loads(row["payload"])["reason"]
        for row in collect_rows(store.topics.read(ERROR_TOPIC))
    )


def test_recent_reconciliation_writes_to_table_lake_and_topic(spark, store):
    official = [
        candle(minute, source=OFFICIAL, event_id="official")
        for minute in (-1, 0, 1, 2, 10)
    ]
    calculated = [
        candle(minute, close, source=CALCULATED)
        for minute, close in ((0, 100.51), (1, 110.0), (3, 7.0), (4, -1.0))
    ]
    candles = frame(spark, "market_candles", official + calculated)

    result = reconciling.reconcile_recent(store, candles, at(600))
    expected_counts = {
        "matched": 1,
        "corrected": 1,
        "raw_only": 1,
        "calculated_only": 1,
        "missing": 1,
        "raw_total": 3,
    }
    assert result.summary == {**expected_counts, "coverage": 2 / 3, "passed": False}
    assert_published(store, RECONCILED_TOPIC, CANDLE_FORMAT, 4)
    assert len(read_error_reasons(store)) == 1
    partition_path = "reconciled/candles/symbol=TEST/year=2026/month=01/day=05/interval=1m/source=reconciled"
    assert [
        row["folder"] for row in collect_rows(store.candle_lake(RECONCILED).read())
    ] == [partition_path] * 4

    reconciling.reconcile_recent(store, candles, at(660))
    stored = [
        (row["event_id"], row["close"], row["reconciliation_status"])
        for row in collect_rows(store.candles.read(), "ts")
    ]
    assert stored == [
        ("official", 100.5, "matched"),
        ("official", 100.5, "corrected"),
        ("official", 100.5, "raw_only"),
        ("bar-3", 7.0, "calculated_only"),
        ("official", 100.5, "raw_only"),
    ]


def test_history_reconciliation_is_idempotent(spark, store, awkward_dir):
    store.import_candles(read_table(spark, awkward_dir, "market_candles"))
    unreconciled_before = store.candles.read().filter(f"NOT {IS_RECONCILED}").toArrow()
    reconciling.reconcile_stored(store, NOW, start=NOW - timedelta(minutes=30))
    reconciling.reconcile_stored(store, NOW)
    assert_matches_reference_sql(
        store.candles.read().filter(IS_RECONCILED).drop("ingest_seq"),
        "reconcile_history",
        awkward_dir,
    )
    assert not diff_tables(
        store.candles.read().filter(f"NOT {IS_RECONCILED}").toArrow(),
        unreconciled_before,
    )


def test_candle_message_merge_is_idempotent(spark, store, awkward_dir):
    messages = read_table(spark, awkward_dir, "topic_messages")
    merged_df = maintenance.merge_candle_messages(
        store, read_table(spark, awkward_dir, "market_candles"), messages
    )
    maintenance.merge_candle_messages(store, store.candles.versions(), messages)
    assert not diff_tables(
        store.candles.read().select(*schemas.CANDLES).toArrow(),
        merged_df.drop("outcome").toArrow(),
    )
    assert read_error_reasons(store)


def test_fetch_publishes_valid_bars_and_quarantines_invalid_bars(
    spark, store, awkward_dir
):
    result = fetching.fetch_recent(
        store, read_table(spark, awkward_dir, "fetched_bars"), NOW
    )
    assert_published(store, OFFICIAL_TOPIC, CANDLE_FORMAT, result.published)
    assert len(read_error_reasons(store)) == result.skipped > 0


def test_backfill_reports_rejection_reasons(spark, store, awkward_dir):
    requests, bars = (
        read_table(spark, awkward_dir, name)
        for name in ("backfill_requests", "fetched_bars")
    )
    result = fetching.run_backfills(store, requests, bars, NOW)
    assert_published(store, OFFICIAL_TOPIC, CANDLE_FORMAT, result.fetch.published)
    reasons = {row["reason"] for row in collect_rows(result.refused)}
    assert len(reasons) == 4 and reasons < set(read_error_reasons(store))


def test_signals_are_published_with_distinct_ids(spark, store, awkward_dir):
    signals = collect_rows(
        signalling.publish_signals(
            store, read_table(spark, awkward_dir, "market_candles"), "vwap_reversion"
        )
    )
    assert_published(
        store,
        SIGNAL_TOPIC,
        SIGNAL_FORMAT,
        len({signal["event_id"] for signal in signals}),
    )
    assert read_error_reasons(store)


def test_failed_quality_check_does_not_block_features(spark, store):
    age_seconds = {"JUST": 599.4, "LIMIT": 600, "STALE": 600.6}
    candles = [
        candle(
            0,
            symbol=symbol,
            ts=at(-age - offset),
            source=OFFICIAL if symbol == "STALE" else RECONCILED,
        )
        for symbol, age in age_seconds.items()
        for offset in (0, 60)
    ]
    candles = frame(spark, "market_candles", candles)
    symbols = create_symbols_df(spark, [*age_seconds, "none"])
    summary = collect_rows(
        analytics.run_hourly_analytics(store, candles, symbols, at(0)), "symbol"
    )
    assert [tuple(row.values()) for row in summary] == [
        ("JUST", True, 8),
        ("LIMIT", True, 8),
        ("NONE", False, 0),
        ("STALE", False, 8),
    ]
    assert store.features.read().count() == 24
    assert spark.read.parquet(f"{store.root}/tables/quality_reports").count() == 4
    assert collect_rows(
        analytics.generate_features(store, candles, at(0)).fallback_symbols
    ) == [{"symbol": "STALE"}]


def test_quality_trend_keeps_one_row_per_hour(spark, store, awkward_dir):
    candles = read_table(spark, awkward_dir, "market_candles")
    next_run_at = NOW + timedelta(hours=1)
    analytics.record_quality_trend(store, candles, NOW)
    trend_df = analytics.record_quality_trend(store, candles, next_run_at)
    assert_matches_reference_sql(trend_df.drop("run_at"), "quality_trend", awkward_dir)
    assert {row["run_at"] for row in collect_rows(trend_df)} == {next_run_at}


def test_feed_load_is_idempotent(spark, store, awkward_dir):
    feed_messages, bars = (
        read_table(spark, awkward_dir, name)
        for name in ("feed_messages", "fetched_bars")
    )
    chains.load_and_reconcile(store, feed_messages, bars, NOW)
    candles = store.candles.read().toArrow()
    errors = read_error_reasons(store)
    chains.load_and_reconcile(store, feed_messages, bars, NOW)
    assert set(candles["source"].to_pylist()) == {OFFICIAL, CALCULATED, RECONCILED}
    assert not diff_tables(store.candles.read().toArrow(), candles)
    assert read_error_reasons(store) == errors != []
    assert_matches_reference_sql(
        store.ticks.read().select(*schemas.TICKS), "tick_ingestion", awkward_dir
    )


def test_incremental_loads_match_full_load_and_empty_load_is_noop(
    spark, store, awkward_dir, tmp_path
):
    feed_messages, bars = (
        read_table(spark, awkward_dir, name)
        for name in ("feed_messages", "fetched_bars")
    )
    full_load_store = Store(spark, str(tmp_path / "at_once"))
    chains.load_and_reconcile(full_load_store, feed_messages, bars, NOW)
    for bucket in (1, 0):
        bucket_bars = bars.filter(f"pmod(hash(symbol, bar_interval), 2) = {bucket}")
        chains.load_and_reconcile(
            store,
            feed_messages.filter(f"pmod(message_id, 2) = {bucket}"),
            bucket_bars,
            NOW,
        )
    assert not diff_tables(
        store.candles.read().toArrow(), full_load_store.candles.read().toArrow()
    )

    files_before = set(Path(store.root).rglob("*"))
    assert chains.load_and_reconcile(
        store, feed_messages.limit(0), bars.limit(0), NOW
    ).candles.isEmpty()
    assert set(Path(store.root).rglob("*")) == files_before


def test_only_bars_with_a_new_version_are_reconciled_again(spark, store):
    version_counts = []
    for minutes, source in (((0, 1, 2), OFFICIAL), ((), OFFICIAL), ((1,), CALCULATED)):
        store.candles.upsert(
            frame(
                spark,
                "market_candles",
                [candle(minute, source=source) for minute in minutes],
            )
        )
        chains.reconcile_arrivals(store, NOW + timedelta(minutes=len(version_counts)))
        version_counts.append(store.candles.versions().filter(IS_RECONCILED).count())
    statuses = [
        row["reconciliation_status"]
        for row in collect_rows(store.candles.read().filter(IS_RECONCILED), "ts")
    ]
    assert (version_counts, statuses) == (
        [3, 3, 4],
        ["raw_only", "matched", "raw_only"],
    )


def test_official_fallback_is_recorded_and_can_be_disabled(spark, store, caplog):
    official = [
        candle(minute, symbol=f"S{i}", source=OFFICIAL)
        for i in range(57)
        for minute in (0, 1)
    ]
    candles = frame(spark, "market_candles", [*official, candle(0), candle(1)])
    analytics.generate_features(store, candles, NOW)
    assert (
        analytics.unreconciled_series(store).read().count() == 57
        and "57 series" in caplog.text
    )
    strict_result = analytics.generate_features(
        store, candles, NOW, settings=analytics.FeatureSettings(reconciled_only=True)
    )
    assert {row["symbol"] for row in collect_rows(strict_result.features)} == {"TEST"}


def test_history_length_is_equivalent_to_truncating_input(spark, store):
    bars = [
        candle(minute, 100.0 + minute * 37 % 11, volume=float(minute))
        for minute in range(90)
    ]

    def compute_features(candles, history_bars):
        settings = analytics.FeatureSettings(history_bars)
        result = analytics.generate_features(
            store, frame(spark, "market_candles", candles), NOW, settings=settings
        )
        return result.features.toArrow()

    assert not diff_tables(compute_features(bars, 4), compute_features(bars[-4:], 50))
    assert not diff_tables(
        compute_features(bars, 70), compute_features(bars[-70:], 500)
    )
    assert diff_tables(compute_features(bars, 70), compute_features(bars, 50))


def test_tolerances_and_quality_limits_are_configurable(spark, store):
    candle_pair = [
        candle(0, source=OFFICIAL),
        candle(0, 101.0, source=CALCULATED, volume=900.0),
    ]
    candles = frame(spark, "market_candles", candle_pair)
    symbols = create_symbols_df(spark, ["TEST"])
    for tolerance, expected_matches in (
        (Tolerance(0.5, 0.1), 1),
        (Tolerance(0.5, 0.09), 0),
        (Tolerance(0.4, 0.1), 0),
    ):
        assert (
            reconciling.reconcile_recent(
                store, candles, at(60), tolerance=tolerance
            ).summary["matched"]
            == expected_matches
        )
    report = analytics.record_quality(
        store, candles, symbols, at(1200), limits=QualityLimits(2, 20)
    ).first()
    assert (report.complete, report.fresh) == (False, True)


def test_feature_backfill_preserves_existing_rows_and_is_idempotent(
    spark, store, awkward_dir
):
    candles, features = (
        read_table(spark, awkward_dir, f"market_{name}")
        for name in ("candles", "features")
    )
    new_candles = [
        candle(0, source=OFFICIAL),
        candle(0, symbol="NEW"),
        candle(1, symbol="NEW"),
    ]
    candles = candles.unionByName(frame(spark, "market_candles", new_candles))
    store.features.append(features)
    first_run = analytics.backfill_features(
        store, candles, NOW, create_symbols_df(spark, ["NEW", "TEST"]), ["1m"]
    )
    assert {
        (row["symbol"], row["bar_interval"]) for row in collect_rows(first_run.features)
    } == {("NEW", "1m")}
    assert collect_rows(first_run.left_out) == [
        {"symbol": "TEST", "bar_interval": "1m"}
    ]
    remaining_count, rerun_count = (
        analytics.backfill_features(store, candles, NOW).written for _ in range(2)
    )
    assert (store.features.read().count(), rerun_count) == (
        features.count() + first_run.written + remaining_count,
        0,
    )


def test_pipeline_resumes_and_features_match_stored_candles(
    spark, store, tiny_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    symbols = get_watchlist_symbols(read_table(spark, tiny_dir, "watchlists"))
    tables = {
        name: pq.read_table(Path(tiny_dir, f"{name}.parquet")).to_pylist()
        for name in schemas.TABLES
    }

    def run_pipeline(now):
        streams = (
            stream_table(spark, str(input_dir), name)
            for name in ("feed_messages", "fetched_bars")
        )
        return chains.catch_up(store, *streams, symbols, now)

    write_table(input_dir, "fetched_bars", tables["fetched_bars"])
    run_pipeline(NOW - timedelta(seconds=1))
    write_table(input_dir, "feed_messages", tables["feed_messages"])
    resumed_df = run_pipeline(NOW)
    assert not diff_tables(
        resumed_df.toArrow(), feed_to_features(spark, tiny_dir).toArrow()
    )

    write_table(tmp_path, "market_candles", collect_rows(store.candles.read()))
    write_table(tmp_path, "watchlists", tables["watchlists"])
    assert_matches_reference_sql(
        resumed_df.select("symbol", "all_passed", "features_written"),
        "hourly_quality_and_features",
        tmp_path,
    )
    for row in collect_rows(resumed_df):
        assert (
            sum(row[name] is not None for name in FEATURE_NAMES)
            == row["features_written"]
        )


def test_pipeline_writes_all_candles_to_lake_with_one_file_per_partition(
    spark, store, awkward_dir
):
    streams = (
        stream_table(spark, awkward_dir, name)
        for name in ("feed_messages", "fetched_bars")
    )
    chains.catch_up(
        store,
        *streams,
        get_watchlist_symbols(read_table(spark, awkward_dir, "watchlists")),
        NOW,
    )
    for source, topic in ((OFFICIAL, OFFICIAL_TOPIC), (CALCULATED, CALCULATED_TOPIC)):
        lake = store.candle_lake(source)
        lake_rows = collect_rows(lake.read(), "message_id")
        published_df = (
            validate(store.topics.read(topic), CANDLE_FORMAT)
            .filter("strictly_valid")
            .select(*lake.schema)
        )
        partition_paths = {row.pop("folder") for row in lake_rows}
        assert lake_rows == collect_rows(published_df, "message_id")
        assert (
            len(list(Path(lake.path).rglob("source=*/*"))) == len(partition_paths) > 0
        )


def test_bars_are_read_once_for_both_candles_and_errors(spark, store, awkward_dir):
    bars = normalized_bars(read_table(spark, awkward_dir, "fetched_bars"))
    assert (
        bar_ingestor(store, stream_table(spark, awkward_dir, "fetched_bars"))
        .drain()
        .input_rows
        == bars.count()
    )
    candle_messages = encode_candle_messages(
        bars.filter("valid"), message_id="bar_id", published_at="created_at"
    )
    for topic, expected_df in (
        (OFFICIAL_TOPIC, candle_messages),
        (ERROR_TOPIC, encode_invalid_bar_messages(bars)),
    ):
        assert (
            collect_rows(store.topics.read(topic), "message_id")
            == collect_rows(expected_df, "message_id")
            != []
        )


def test_multi_file_backlog_is_written_to_lake_and_reconciled_in_one_batch(
    spark, store, tmp_path, monkeypatch
):
    def single_file_stream_if_rate_limited(session, schema, files_per_batch):
        return file_stream(session, schema, files_per_batch and 1)

    for module in ("topics", "datasets"):
        monkeypatch.setattr(
            f"tickloom.sources.{module}.file_stream", single_file_stream_if_rate_limited
        )
    for minute in (0, 1):
        bars = [
            candle(minute + 1440 * day, bar_id=minute + day, fetched_at=NOW)
            for day in (0, 40)
        ]
        write_table(
            tmp_path,
            "fetched_bars",
            [{**bar, "bar_time": bar["ts"].isoformat()} for bar in bars],
        )
    write_table(tmp_path, "feed_messages", [])
    streams = (
        stream_table(spark, str(tmp_path), name, 1)
        for name in ("feed_messages", "fetched_bars")
    )
    chains.catch_up(store, *streams, create_symbols_df(spark, ["TEST"]), NOW)
    assert (
        store.candles.read().filter(IS_RECONCILED).count()
        == store.candle_lake(OFFICIAL).read().count()
        == 4
    )
    assert len(list(Path(store.candle_lake(OFFICIAL).path).rglob("source=*/*"))) == 2
    assert (
        len(
            list(
                Path(store.checkpoints, "reconcile_arrivals", "commits").glob("[0-9]*")
            )
        )
        == 1
    )
