"""Tests for wide (many-symbol) lakes, where executors write, list and read files compatible with native Spark I/O."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START,
    assert_matches_reference_sql,
    at,
    candle,
    frame,
    collect_rows,
    write_table,
)
from tickloom.functions.sql import EPOCH
from tickloom.jobs.maintenance import archived_candles
from tickloom.market import CALCULATED, OFFICIAL
from tickloom.messages.encoding import encode_candle_messages
from tickloom.plans.ticks.queries import tick_lake_compaction
from tickloom.session import scoped_settings
from tickloom.sources.store import Store
from tickloom.sources.tables import stream_table
from tickloom.streaming.archives import candle_archiver

HOUR, DAY = 3_600, 86_400

# Synthetic data: enough plain symbols for a wide lake, plus symbols that need escaping or are invalid directory names.
PLAIN_SYMBOLS = [f"S{i}" for i in range(40)]
EDGE_CASE_SYMBOLS = [
    "007",
    "",
    "É",
    "D" * 249,
    "%41",
    "".join(map(chr, range(32, 127))),
]


def make_hourly_ticks(symbols):
    timestamps = [at(seconds) for seconds in (0, 0, 1, HOUR, DAY, DAY + HOUR)]
    return [
        {
            "event_id": "e",
            "symbol": symbol,
            "ts": ts,
            "ingestion_timestamp": ts,
            "price": 1.5,
            "source": "feed",
        }
        for symbol in symbols
        for ts in timestamps
    ]


def test_compaction_avoids_per_file_hadoop_and_driver_operations(
    spark, store, tmp_path, monkeypatch
):
    write_table(
        tmp_path, "market_ticks", make_hourly_ticks(PLAIN_SYMBOLS + EDGE_CASE_SYMBOLS)
    )
    original_collect = type(spark.range(0)).collect
    collected_rows = []

    def recording_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(Store, "scratch", lambda _: store)
    monkeypatch.setattr(type(spark.range(0)), "collect", recording_collect)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_matches_reference_sql(
            tick_lake_compaction(spark, str(tmp_path)), "tick_lake_compaction", tmp_path
        )
    assert len(collected_rows) < len(PLAIN_SYMBOLS)
    assert not list(Path(store.tick_lake.path).rglob("day=*/*.crc"))
    assert not list(Path(store.tick_lake.path).rglob("_staging*"))


@pytest.mark.parametrize("tasks_first", [True, False])
def test_executor_and_native_io_interoperate_after_write_and_compaction(
    spark, store, tasks_first
):
    writer, reader = (
        replace(store.tick_lake.dataset, many_folders=flag)
        for flag in (tasks_first, not tasks_first)
    )
    ticks = frame(
        spark, "market_ticks", make_hourly_ticks(PLAIN_SYMBOLS[:30] + EDGE_CASE_SYMBOLS)
    )
    ticks = ticks.withColumnRenamed("symbol", "exact_symbol")
    writer.append(ticks, file_key="hour(ingestion_timestamp)")
    rows_before = collect_rows(reader.read(), "exact_symbol", "ts")
    assert [
        dataset.tree.merge("contains(_folder, 'day=05')", dataset.order)
        for dataset in (writer, reader)
    ] == [72, 0]
    assert (
        collect_rows(reader.read(), "exact_symbol", "ts") == rows_before
        and len(rows_before) == 216
    )
    assert collect_rows(writer.tree.rows(), "exact_symbol", "ts") == collect_rows(
        reader.tree.rows(), "exact_symbol", "ts"
    )
    assert collect_rows(writer.tree.live_files(), "path") == collect_rows(
        reader.tree.live_files(), "path"
    )


def test_wide_lake_survives_retries_interrupted_compaction_and_file_expiry(
    spark, store
):
    lake = store.tick_lake
    first_open_day = date(2026, 1, 6)
    for _ in range(2):
        lake.append(
            frame(spark, "market_ticks", make_hourly_ticks(PLAIN_SYMBOLS)),
            EPOCH,
            file_key="hour(ts)",
        )
    rows_before = collect_rows(lake.read(), "symbol", "ts")
    assert (len(rows_before), lake.merge_days(first_open_day)) == (240, 80)
    next(Path(lake.path).glob("_replaced/*/_SUCCESS")).unlink()
    assert (lake.merge_days(first_open_day), lake.merge_days(first_open_day)) == (80, 0)
    for (replaced_file,) in lake.dataset.tree.replaced_files().collect():
        Path(replaced_file.removeprefix("file:")).unlink()
    assert collect_rows(lake.read(), "symbol", "ts") == rows_before
    assert (
        collect_rows(lake.read_range(START, at(2 * DAY)), "symbol", "ts") == rows_before
    )


def test_wide_candle_archive_is_written_and_read_on_executors(
    spark, store, tmp_path, capsys
):
    candles = [
        candle(0, symbol=symbol, source=source, bar_interval=interval)
        for symbol in PLAIN_SYMBOLS
        for source in (OFFICIAL, CALCULATED)
        for interval in ("1m", "5m")
    ]
    messages = encode_candle_messages(
        frame(spark, "market_candles", candles),
        message_id="xxhash64(symbol, source, bar_interval)",
    )
    write_table(tmp_path, "topic_messages", collect_rows(messages))
    candle_archiver(store, stream_table(spark, str(tmp_path), "topic_messages")).drain()
    archived_df = archived_candles(store)
    assert_matches_reference_sql(archived_df, "candle_archive", tmp_path)
    assert len(list(Path(store.root, "lake").rglob("source=*/*"))) == len(candles)
    assert not [file for file in archived_df.inputFiles() if "/lake/" in file]

    store.candle_lake(OFFICIAL).read().join(
        store.candle_lake(CALCULATED).read(), "symbol"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_only_large_lake_files_use_dictionary_encoding(spark, store):
    store.tick_lake.append(
        frame(spark, "market_ticks", make_hourly_ticks(["RARE"] + ["BUSY"] * 300))
    )
    for symbol, has_dictionary in (("RARE", False), ("BUSY", True)):
        files = Path(store.tick_lake.path, f"symbol={symbol}").rglob("*.parquet")
        assert {
            pq.read_metadata(file).row_group(0).column(0).has_dictionary_page
            for file in files
        } == {has_dictionary}


def test_archived_candle_partition_lookup_prunes_price_columns(spark, store, capsys):
    candles = frame(
        spark,
        "market_candles",
        [candle(0, symbol=symbol, source=OFFICIAL) for symbol in PLAIN_SYMBOLS],
    )
    lake = store.candle_lake(OFFICIAL)
    lake.append(candles)
    store.candles.upsert(candles)
    archived_candles(store).explain()
    (read_operator,) = re.findall(r"MapInArrow.*", capsys.readouterr().out)
    assert "message_id#" in read_operator and "close#" not in read_operator
    assert collect_rows(lake.read("ts", "source"), "folder") == collect_rows(
        lake.read()["ts", "source", "folder"], "folder"
    )
