"""Maintenance jobs that merge, compact, republish and replay stored data."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from tickloom.candles.building import build_candles
from tickloom.candles.merging import merge_candles
from tickloom.candles.reads import get_current_candles
from tickloom.functions.sql import exprs, literal, aliased_columns, is_in
from tickloom.functions.times import utc_date
from tickloom.market import (
    CALCULATED,
    CALCULATED_TOPIC,
    CANDLE_KEY,
    LIVE_INTERVALS,
    OFFICIAL,
    OFFICIAL_TOPIC,
)
from tickloom.messages.decoding import rejected, validate
from tickloom.messages.encoding import encode_candle_messages, encode_error_messages
from tickloom.messages.formats import CANDLE_FORMAT
from tickloom.operators.reuse import cached, materialize
from tickloom.schemas import CANDLES, ORDERS, POSITIONS, TRADES
from tickloom.sources.store import Store
from tickloom.ticks.duplicates import first_deliveries


def compact_candles(store: Store, candles: DataFrame) -> None:
    """Overwrite the store's candle table with the current version of each candle. The input is not modified."""
    store.import_candles(get_current_candles(candles))


def compact_small_files(store: Store, first_open_date: date) -> dict[str, int]:
    """Compact the lake's closed daily partitions and the append-only tables' closed monthly ones. No rows change.

    Returns the number of files replaced under each path. These files are not deleted; ``replaced_files`` lists them.
    """
    lake_counts = {
        area.path: area.merge_days(first_open_date) for area in store.lake_areas()
    }
    return lake_counts | {
        table.path: table.merge_months(first_open_date)
        for table in store.monthly_logs()
    }


def replaced_files(store: Store) -> DataFrame:
    """Return the ``path`` of every file made obsolete by compaction, for the storage retention policy to expire."""
    datasets = [*(area.dataset for area in store.lake_areas()), *store.monthly_logs()]
    return reduce(
        DataFrame.union, (dataset.tree.replaced_files() for dataset in datasets)
    )


def compact_tick_lake(store: Store, first_open_date: date) -> DataFrame:
    """Compact the tick lake's closed days, then read back per-partition stats with file counts before and after."""
    tree = store.tick_lake.dataset.tree
    counts_before = materialize(
        tree.live_files()
        .groupBy("_folder")
        .agg(*aliased_columns(files_before="count(*)"))
    )
    store.tick_lake.merge_days(first_open_date)
    by_partition = tree.rows().groupBy(
        "_folder", *aliased_columns(symbol="exact_symbol", tick_date=utc_date("ts"))
    )
    aggregations = {
        "closed": f"{utc_date('min(ts)')} < DATE {literal(first_open_date.isoformat())}",
        "tick_count": "count(*)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "price_sum": "sum(price)",
        "volume_sum": "coalesce(sum(volume), 0D)",
    }
    stats_after = by_partition.agg(
        *aliased_columns(**aggregations, files_after="count(DISTINCT _file)")
    )
    return stats_after.join(counts_before, "_folder").select(
        "symbol", "tick_date", *aggregations, "files_before", "files_after"
    )


def merge_candle_messages(
    store: Store, stored_candles: DataFrame, messages: DataFrame
) -> DataFrame:
    """Merge newly published candles into the stored ones and overwrite the store's candle table with the result.

    Returns the merged rows with the ``outcome`` for each key. Invalid messages go to the error topic.
    """
    candle_messages = messages.filter(
        is_in("topic", (OFFICIAL_TOPIC, CALCULATED_TOPIC))
    )
    with cached(validate(candle_messages, CANDLE_FORMAT)) as validated:
        store.topics.publish(
            encode_error_messages(rejected(validated)), "merge_candles"
        )
        merged = materialize(
            merge_candles(stored_candles, validated.filter("strictly_valid"))
        )
    store.import_candles(merged)
    return merged.select(*CANDLES, "outcome")


def republish_candles(store: Store, candles: DataFrame) -> None:
    """Republish each current candle to the topic for its source, without validation."""
    messages = encode_candle_messages(
        get_current_candles(candles),
        message_id="coalesce(ingest_seq, xxhash64(payload))",
    )
    store.topics.publish(messages, "republish_candles")


def archived_candles(store: Store) -> DataFrame:
    """Return the current candles, each with the lake ``folder`` that contains its source message."""
    archives = (
        store.candle_lake(source).read(*CANDLE_KEY, "message_id")
        for source in (OFFICIAL, CALCULATED)
    )
    folders = (
        reduce(DataFrame.unionByName, archives)
        .withColumnRenamed("message_id", "revision")
        .distinct()
    )
    current_candles = get_current_candles(store.candles.versions())
    return current_candles.join(folders, [*CANDLE_KEY, "revision"], "left").select(
        *CANDLES, "folder"
    )


def archived_trading_events(store: Store) -> DataFrame:
    """Return the union of archived orders, trades and current positions, each with its ``kind`` and ``message_id``."""
    tables = {
        "order": store.orders.read(),
        "trade": store.trades.read(),
        "position": store.positions.read(),
    }
    column_renames = {"ingest_seq": "message_id", "updated_at": "ts"}
    event_dfs = (
        df.withColumnsRenamed(column_renames).withColumns(exprs(kind=literal(kind)))
        for kind, df in tables.items()
    )
    detail_columns = (
        column
        for column in (*ORDERS, *TRADES, *POSITIONS)
        if column not in column_renames
    )
    columns = dict.fromkeys(
        [
            "message_id",
            "kind",
            "symbol",
            "ts",
            "quantity",
            "order_id",
            "trade_id",
            *detail_columns,
        ]
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs
    ).select(*columns)


def deduplicate_ticks(store: Store, ticks: DataFrame) -> DataFrame:
    """Deduplicate archived ticks, overwrite the store's unique ticks table with them, and return that table."""
    unique_ticks = first_deliveries(ticks)
    store.unique_ticks.replace(unique_ticks)
    return store.unique_ticks.versions().select(*unique_ticks.columns)


def replay_candles(
    store: Store,
    start: datetime,
    end: datetime,
    intervals: Sequence[str] = LIVE_INTERVALS,
) -> DataFrame:
    """Rebuild candles from the lake's ticks with ``start <= ts < end``, including late-arriving ticks."""
    return build_candles(store.tick_lake.read_range(start, end), intervals)
