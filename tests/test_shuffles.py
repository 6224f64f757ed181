"""Check that jobs avoid extra shuffles unless needed to prevent oversized partitions or small files."""

import json
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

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
from tickloom.jobs.analytics import backfill_features
from tickloom.jobs.chains import load_and_reconcile
from tickloom.market import BAR_KEY, OHLCV
from tickloom.plans.snapshot import NOW
from tickloom.session import scoped_settings
from tickloom.sources.tables import read_table

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def plans(spark, capsys, monkeypatch):
    """Capture checkpoint and Parquet write plans; return a function that filters them by plan text and output path."""
    captured_plans = []
    original_checkpoint = type(spark.range(0)).checkpoint
    original_parquet = DataFrameWriter.parquet

    def capture_plan(df, output_path=""):
        df.explain()
        captured_plans.append((output_path, capsys.readouterr().out))

    def capture_and_write(writer, path, **options):
        capture_plan(writer._df, path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: capture_plan(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return lambda text="", path="": [
        plan
        for output_path, plan in captured_plans
        if text in plan and path in output_path
    ]


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def assert_files_sorted(directory, *columns):
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for file in files:
        keys = pq.ParquetFile(file).read(columns=list(columns))
        assert keys.equals(keys.sort_by([(column, "ascending") for column in columns]))


def test_backfill_writes_features_without_extra_shuffle(spark, store, plans, tmp_path):
    bar_counts = {"BUSY": 9000, "SPY": 500, "RARE": 500}
    bars = [
        candle(n, 100.0 + n * 37 % 11, symbol=symbol)
        for symbol, count in bar_counts.items()
        for n in range(count)
    ]
    base_feature = {
        "symbol": "BUSY",
        "bar_interval": "1m",
        "feature_name": "vwap",
        "feature_value": 1.0,
    }
    existing = [
        {**base_feature, "ts": at(60 * n), "computed_at": NOW if n % 2 else at(0)}
        for n in range(4000, 4300)
    ]
    write_table(tmp_path, "market_candles", bars)
    write_table(tmp_path, "market_features", existing)
    store.features.append(frame(spark, "market_features", existing))

    run = backfill_features(
        store, read_table(spark, str(tmp_path), "market_candles"), NOW
    )
    (join_plan,), (compute_plan,) = plans("LeftOuter"), plans("Generate stack")
    assert "event_id" not in join_plan and len(find_shuffles(join_plan)) == 2
    assert find_shuffles(compute_plan) == ["rangepartitioning"]
    assert not find_shuffles(plans(path="tables/features")[-1])
    assert_matches_reference_sql(run.features, "feature_store_backfill", tmp_path)
    assert store.features.read().count() == len(existing) + run.written
    assert_files_sorted(store.features.path, "symbol", "ts")
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("*.parquet")
        )
        < run.written / 2
    )


def test_backfill_skips_null_keys_and_deduplicates_candles(spark, store):
    bars = [candle(minute, 100.0 + minute) for minute in range(3)]
    null_key_bars = [
        {**candle(5), column: None}
        for column in ("symbol", "bar_interval", "ts", "source")
    ]
    base_feature = {
        "symbol": "TEST",
        "bar_interval": "1m",
        "ts": at(60),
        "feature_name": "vwap",
        "computed_at": NOW,
    }
    existing = [{**base_feature, column: None} for column in base_feature] + [
        {**base_feature, "ts": at(120), "computed_at": at(0)}
    ] * 2
    store.features.append(frame(spark, "market_features", existing))
    assert (
        backfill_features(store, frame(spark, "market_candles", []), NOW).written == 0
    )

    backfilled_df = backfill_features(
        store, frame(spark, "market_candles", bars * 2 + null_key_bars), NOW
    ).features
    reasons = [
        (row["symbol"], row["ts"], row["reason"])
        for row in collect_rows(backfilled_df.filter("feature_name = 'vwap'"), "ts")
    ]
    assert reasons == [("TEST", at(60), "missing"), ("TEST", at(120), "outdated")]
    assert not diff_tables(
        backfilled_df.toArrow(), backfilled_df.dropna().distinct().toArrow()
    )


@pytest.mark.parametrize(
    ("count", "tasks", "months", "gathered"),
    [
        (20_000, 4, 2, False),
        (40_000, 1, 1, True),
        (400, 4, 1, True),
        (400_000, 70, 5, True),
        (0, 1, 1, True),
    ],
    ids=["well spread", "one large task", "short files", "many files", "empty"],
)
def test_materialized_rows_are_shuffled_only_if_poorly_partitioned(
    spark, store, plans, count, tasks, months, gathered
):
    ticks = spark.range(count, numPartitions=tasks).selectExpr(
        "string(id % 7) AS symbol",
        f"timestamp_seconds(id % {months} * 31 * 86400 + id) AS ts",
    )
    with scoped_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: "1m"}):
        store.ticks.append(ticks.checkpoint(), materialized=True)
    (write_plan,) = plans(path="tables/ticks")
    assert (bool(find_shuffles(write_plan)), store.ticks.read().count()) == (
        gathered,
        count,
    )


def test_lake_compaction_does_not_shuffle_ticks(spark, store, plans):
    # Synthetic data: enough symbols for a wide lake, edge-case symbols, duplicate ticks and null timestamps.
    symbols = [*(f"S{i}" for i in range(40)), "", "007", "A/b", None]
    ticks = [
        tick(seconds, symbol=symbol)
        for symbol in symbols
        for seconds in (7200, 0, 0, 3600)
    ]
    ticks += [
        tick(1, symbol="S0", ingestion_timestamp=None),
        tick(1, symbol="S0", ts=None),
    ]
    lake = store.tick_lake
    input_df = frame(spark, "market_ticks", ticks)
    lake.append(input_df, file_key="hour(ingestion_timestamp)")
    assert lake.merge_days(date(2026, 1, 6)) == 3 * len(symbols) + 1

    append_plan, compaction_plan = plans("MapInArrow", path="/moves")
    assert " AS year#" not in append_plan.partition("Exchange")[2]
    assert not find_shuffles(compaction_plan)
    assert not diff_tables(
        lake.read().select(*input_df.columns).toArrow(), input_df.toArrow()
    )
    assert lake.dataset.tree.live_files().count() == len(symbols) + 1
    assert_files_sorted(f"{lake.path}/_merged", "ts")


def test_compaction_splits_large_partition_across_tasks(spark, store):
    low_volume_ticks = [tick(0, symbol=f"S{i}") for i in range(40)]
    lake = store.tick_lake
    ticks = frame(
        spark,
        "market_ticks",
        low_volume_ticks + [tick(60 * minute) for minute in range(60)],
    )
    lake.append(ticks, file_key="minute(ingestion_timestamp)")
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "1", ADVISORY_PARTITION_SIZE_KEY: "8k"}
    ):
        assert (
            lake.dataset.tree.merge("TRUE", lake.dataset.order, file_bytes=16_000) == 60
        )
    assert 1 < len(list(Path(lake.path, "_merged").rglob("*.parquet"))) < 20
    assert not diff_tables(
        lake.read().select(*ticks.columns).toArrow(), ticks.toArrow()
    )


def test_load_writes_ticks_and_candles_without_extra_shuffle(
    spark, store, plans, tmp_path
):
    # Synthetic data: duplicate quotes, null or malformed payloads, and duplicate or invalid bars.
    quotes = [
        {
            "id": f"S{n % 3}",
            "time": int(at(20 * n).timestamp()) * 1000,
            "price": 1.0 + n,
        }
        for n in range(6000)
    ]
    payloads = [
        *map(json.dumps, quotes * 2),
        None,
        "",
        "{",
        '{"id": null, "price": 1.0}',
    ]
    for part in range(2):
        indexed_payloads = list(enumerate(payloads))[part::2]
        messages = [
            {"message_id": i, "received_at": NOW, "payload": payload}
            for i, payload in indexed_payloads
        ]
        write_table(tmp_path, "feed_messages", messages)
    bar = {
        "symbol": "S0",
        "bar_interval": "1m",
        **dict.fromkeys(OHLCV, 1.0),
        "fetched_at": NOW,
    }
    bars = [
        {**bar, "bar_time": at(60 * minute).isoformat()} for minute in range(2000)
    ] * 2
    bars += [{**bars[0], "close": None}, {**bar, "bar_time": None}]
    write_table(
        tmp_path, "fetched_bars", [{**bar, "bar_id": i} for i, bar in enumerate(bars)]
    )
    inputs = [
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in ("feed_messages", "fetched_bars")
    ]
    original_partition_size = spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)

    first_run = load_and_reconcile(store, *inputs, NOW)
    assert [find_shuffles(plan) for plan in plans(path="store/tables/")] == [[], [], []]
    assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == original_partition_size
    assert_files_sorted(store.ticks.path, "symbol", "ts")
    assert_files_sorted(store.candles.path, *BAR_KEY)
    for run in (first_run, load_and_reconcile(store, *inputs, NOW)):
        result = run.candles.select(*BAR_KEY, *OHLCV, "reconciliation_status")
        assert_matches_reference_sql(result, "feed_to_reconciled_candles", tmp_path)
    assert store.ticks.read().count() == 2 * len(quotes)
