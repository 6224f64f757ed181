"""Tests for keyed tables, append-only datasets and the data lake, including recovery from interrupted writes."""

import shutil
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import START, at, candle, frame, collect_rows
from tickloom.functions.sql import EPOCH
from tickloom.market import CANDLE_KEY
from tickloom.session import get_checkpoint_dir
from tickloom.sources.datasets import filter_time_range
from tickloom.streaming.service import StreamingService

SECONDS_PER_DAY = 86_400


def ticks(spark, *entries):
    return frame(
        spark,
        "market_ticks",
        [
            {"symbol": symbol, "ts": at(seconds), "price": 1.0}
            for symbol, seconds in entries
        ],
    )


def closes(df):
    return [row["close"] for row in collect_rows(df, "ts")]


def test_upsert_keeps_latest_version_and_breaks_ties_by_write_order(spark, store):
    store.import_candles(
        frame(spark, "market_candles", [candle(0, 1.0, ingest_seq=99), candle(1, 1.0)])
    )
    store.candles.upsert(
        frame(
            spark, "market_candles", [candle(0, 2.0), candle(1, 2.0, created_at=START)]
        ),
        "one",
    )
    store.candles.upsert(frame(spark, "market_candles", [candle(0, 3.0)]), "another")
    assert closes(store.candles.read()) == [3.0, 1.0]


def test_compaction_preserves_rows_and_writes_sorted_files(spark, store):
    versions = [
        candle(minute, close, ingest_seq=int(close))
        for minute in (9, 50_000, 3, 7)
        for close in (2.0, 1.0)
    ]
    store.candles.upsert(frame(spark, "market_candles", versions))
    rows_before = collect_rows(store.candles.read(), "ts")
    store.candles.compact()
    assert collect_rows(store.candles.read(), "ts") == rows_before
    assert closes(store.candles.versions()) == [2.0] * 4
    files = list(Path(store.candles.path).glob("generation=1/*/*/*.parquet"))
    assert {file.parent.name for file in files} == {
        "store_month=202601",
        "store_month=202602",
    }
    for file in files:
        keys = [
            tuple(row.values())
            for row in pq.ParquetFile(file).read(columns=list(CANDLE_KEY)).to_pylist()
        ]
        assert keys == sorted(keys)


def test_reads_ignore_interrupted_compaction_output(spark, store):
    store.candles.upsert(
        frame(spark, "market_candles", [candle(0, 1.0), candle(50_000, 2.0)])
    )
    table_path = Path(store.candles.path)
    shutil.copytree(
        table_path / "generation=0/writer=main/store_month=202601",
        table_path / "generation=1/writer=base/store_month=202601",
    )
    assert closes(store.candles.read()) == [1.0, 2.0]
    store.candles.compact()
    assert closes(store.candles.versions()) == [1.0, 2.0]


def test_retry_appends_only_missing_rows(spark, store):
    store.ticks.append(ticks(spark, ("A", 1), ("B", 2)))
    store.ticks.append(
        ticks(spark, ("A", 1), ("A", 1), ("B", 2), ("C", 3)), retry_since=EPOCH
    )
    assert [row["symbol"] for row in collect_rows(store.ticks.read(), "symbol")] == [
        "A",
        "A",
        "B",
        "C",
    ]


def test_append_does_not_commit_files_staged_by_failed_write(spark, store):
    store.ticks.append(ticks(spark, ("A", 1)))
    table_path = Path(store.ticks.path)
    shutil.copytree(
        table_path / "store_month=202601",
        table_path / "_temporary/0/task_202601050000_0001_m_000000/store_month=202602",
    )
    store.ticks.append(ticks(spark, ("B", 2)))
    assert store.ticks.read().count() == 2


def test_time_range_filter_prunes_month_partitions(spark, store, capsys):
    store.ticks.append(
        ticks(spark, ("A", 0), ("B", 40 * SECONDS_PER_DAY), ("C", 80 * SECONDS_PER_DAY))
    )
    february_df = filter_time_range(
        store.ticks.read(), at(35 * SECONDS_PER_DAY), at(45 * SECONDS_PER_DAY)
    )
    february_df.explain("formatted")
    (filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 202602" in filters and "<= 202602" in filters
    assert [row["symbol"] for row in collect_rows(february_df)] == ["B"]


def test_lake_range_read_prunes_day_partitions(spark, store):
    store.tick_lake.append(
        ticks(spark, *(("0050", day * SECONDS_PER_DAY) for day in range(24, 30)))
    )
    range_df = store.tick_lake.read_range(
        at(26 * SECONDS_PER_DAY), datetime(2026, 2, 2, tzinfo=UTC)
    )
    partition_dirs = [
        "raw/ticks/symbol=0050/year=2026/month=01/day=31",
        "raw/ticks/symbol=0050/year=2026/month=02/day=01",
    ]
    assert [(row["symbol"], row["folder"]) for row in collect_rows(range_df, "ts")] == [
        ("0050", path) for path in partition_dirs
    ]
    assert (
        sorted(
            file.partition("/lake/")[2].rpartition("/")[0]
            for file in range_df.inputFiles()
        )
        == partition_dirs
    )
    assert store.tick_lake.read_range(START, at(SECONDS_PER_DAY)).count() == 0


def test_partition_path_uses_symbol_unless_it_exceeds_filename_limit(spark, store):
    symbols = ["A" * 65, "B" * 248, "C/{a,b}*=%41", "D" * 249, "E" + "/" * 83]
    for _ in range(2):
        store.tick_lake.append(
            ticks(spark, *((symbol, 0) for symbol in symbols)), retry_since=EPOCH
        )
    rows = collect_rows(store.tick_lake.read(), "symbol")
    assert [row["symbol"] for row in rows] == symbols
    assert [f"symbol={row['symbol']}/" in row["folder"] for row in rows] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_lookups_and_retries_list_only_matching_partitions(spark, store):
    store.candles.upsert(frame(spark, "market_candles", [candle(0), candle(50_000)]))
    keys = frame(spark, "market_candles", [candle(0)]).select(*CANDLE_KEY)
    assert [
        Path(file).parent.name for file in store.candles.lookup(keys).inputFiles()
    ] == ["store_month=202601"]
    store.tick_lake.append(ticks(spark, ("A", 0), ("A", SECONDS_PER_DAY), ("B", 0)))
    retry_df = ticks(spark, ("A", 5)).withColumnRenamed("symbol", "exact_symbol")
    (input_file,) = store.tick_lake.dataset.around(retry_df).inputFiles()
    assert "symbol=A/year=2026/month=01/day=05" in input_file


def test_compacting_closed_days_preserves_rows_and_original_files(spark, store):
    lake = store.tick_lake
    first_open_day = date(2026, 1, 6)
    for seconds in (1, 1, 2):
        lake.append(
            ticks(
                spark,
                ("007", seconds),
                ("A/b} c*", seconds),
                ("007", SECONDS_PER_DAY + seconds),
            )
        )
    rows_before = collect_rows(lake.read(), "symbol", "ts")
    files_before = set(Path(lake.path).rglob("*.parquet"))
    assert (lake.merge_days(first_open_day), lake.merge_days(first_open_day)) == (6, 0)
    assert collect_rows(
        lake.read(), "symbol", "ts"
    ) == rows_before and files_before < set(Path(lake.path).rglob("*.parquet"))
    assert (
        len(lake.read().inputFiles()),
        len(lake.read_range(START, at(9)).inputFiles()),
    ) == (5, 2)

    lake.append(ticks(spark, ("007", 3)))
    assert (lake.read().count(), lake.merge_days(first_open_day)) == (10, 2)
    for (replaced_file,) in lake.dataset.tree.replaced_files().collect():
        Path(replaced_file.removeprefix("file:")).unlink()
    assert lake.read().count() == 10


def test_interrupted_file_compaction_does_not_lose_or_duplicate_rows(spark, store):
    for seconds in (1, 2, 40 * SECONDS_PER_DAY, 41 * SECONDS_PER_DAY):
        store.ticks.append(ticks(spark, ("A", seconds)))
    assert store.ticks.merge_months(date(2026, 2, 20)) == 2
    next(Path(store.ticks.path).glob("_replaced/*/_SUCCESS")).unlink()
    assert (store.ticks.read().count(), len(store.ticks.read().inputFiles())) == (4, 4)
    assert store.ticks.merge_months(date(2026, 2, 20)) == 2
    assert (store.ticks.read().count(), len(store.ticks.read().inputFiles())) == (4, 3)
    counter = StreamingService(
        "counter",
        store.ticks.stream(),
        lambda batch: batch.rows.count(),
        store.checkpoints,
    )
    assert counter.drain().input_rows == 4


def test_new_store_reads_as_empty(store):
    tables = (
        store.ticks.read(),
        store.candles.read(),
        store.tick_lake.read(),
        store.topics.read("market.ticks"),
    )
    assert [table.count() for table in tables] == [0, 0, 0, 0]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
