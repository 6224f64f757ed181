"""Streaming candle reconciliation and indicators that accept arbitrarily late corrections.

No watermark could safely evict their state, so it is kept in the output tables rather than in
executor memory. Each micro-batch is reduced, merged with the stored rows for its keys, and upserted.
The merge is idempotent, so replaying a micro-batch is safe.
"""

from pyspark.sql import DataFrame

from tickloom.candles.reads import IS_RECONCILED, filter_by_intervals
from tickloom.candles.reconciliation import (
    PREFERRED_CANDLE,
    pair_latest_versions,
    pair_status,
)
from tickloom.features.indicators import (
    HISTORY_BARS,
    moving_averages,
    price_features,
    volume_features,
)
from tickloom.functions.ohlc import DEFAULT_TOLERANCE, Tolerance
from tickloom.functions.sql import (
    exprs,
    literal,
    aliased_columns,
    is_in,
    struct_of,
    window_spec,
)
from tickloom.market import (
    BAR_KEY,
    CALCULATED_TOPIC,
    CANDLE_VERSION_COLUMNS,
    LIVE_INTERVALS,
    OFFICIAL_TOPIC,
    OHLCV,
    SERIES_KEY,
)
from tickloom.messages.decoding import validate
from tickloom.messages.formats import CANDLE_FORMAT
from tickloom.operators.ranking import latest_per_key, top_n_per_key
from tickloom.operators.reuse import cached
from tickloom.schemas import OHLCV_FIELDS, CANDLES, to_ddl
from tickloom.sources.datasets import KeyedTable
from tickloom.sources.folders import conform_to_schema
from tickloom.sources.store import Store
from tickloom.streaming.service import MicroBatch, StreamingService, upsert_batch

SOURCE_VERSION_ORDER = ("created_at", "message_id")
SOURCE_CANDLE_SCHEMA = {
    "created_at": "timestamp",
    "message_id": "bigint",
    **OHLCV_FIELDS,
}

HISTORY_BAR_SCHEMA = {
    "ts": "timestamp",
    **OHLCV_FIELDS,
    "created_at": "timestamp",
    "revision": "bigint",
    "ingest_seq": "bigint",
}
SERIES_SCHEMA = dict.fromkeys(SERIES_KEY, "string")
LIVE_INDICATOR_SCHEMA = {
    "ts": "timestamp",
    "close": "double",
    "bar_count": "bigint",
    "return_1": "double",
    "ema_9": "double",
    "ema_21": "double",
    "vwap": "double",
}


def reconciler(
    store: Store, messages: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> StreamingService:
    """Build a service that reconciles a bar whenever its official or calculated candle arrives or is corrected.

    The message topic determines whether a candle is official or calculated.
    """
    table = _get_reconciled_table(store)

    def merge_batch(batch: MicroBatch) -> None:
        candles = filter_by_intervals(
            validate(batch.rows, CANDLE_FORMAT).filter("strictly_valid"), LIVE_INTERVALS
        )
        with cached(
            pair_latest_versions(
                candles,
                f"topic = {literal(OFFICIAL_TOPIC)}",
                SOURCE_VERSION_ORDER,
                list(SOURCE_CANDLE_SCHEMA),
            )
        ) as incoming_df:
            existing_df = table.lookup(incoming_df.select(*BAR_KEY)).select(
                *incoming_df.columns
            )
            reconciled_df = (
                incoming_df.unionByName(existing_df)
                .groupBy(*BAR_KEY)
                .agg(
                    *aliased_columns(
                        official="max(official)", calculated="max(calculated)"
                    )
                )
                .withColumns(
                    exprs(**{field: f"{PREFERRED_CANDLE}.{field}" for field in OHLCV})
                )
                .withColumns(exprs(reconciliation_status=pair_status(tolerance)))
            )
            upsert_batch(table, batch._replace(rows=reconciled_df))

    candle_messages = messages.filter(
        is_in("topic", (OFFICIAL_TOPIC, CALCULATED_TOPIC))
    )
    return StreamingService(
        "reconciler", candle_messages, merge_batch, store.checkpoints
    )


def live_reconciled(store: Store) -> DataFrame:
    """Return the current OHLCV values and reconciliation status of every bar processed by ``reconciler``."""
    return (
        _get_reconciled_table(store)
        .read()
        .select(*BAR_KEY, *OHLCV, "reconciliation_status")
    )


def indicator_keeper(store: Store, candles: DataFrame) -> StreamingService:
    """Build a service that maintains the latest 50 reconciled bars per series and the indicators derived from them."""
    table = _get_indicator_table(store)

    def merge_batch(batch: MicroBatch) -> None:
        with cached(_get_latest_bars(batch.rows).drop("recency")) as incoming_df:
            existing_df = table.lookup(incoming_df.select(*SERIES_KEY)).selectExpr(
                *SERIES_KEY, "inline(bars)"
            )
            upsert_batch(
                table,
                batch._replace(
                    rows=_collect_bars_by_series(
                        _get_latest_bars(incoming_df.unionByName(existing_df))
                    )
                ),
            )

    reconciled_df = conform_to_schema(
        candles.filter(IS_RECONCILED), {**SERIES_SCHEMA, **HISTORY_BAR_SCHEMA}
    )
    return StreamingService(
        "indicator_keeper", reconciled_df, merge_batch, store.checkpoints
    )


def live_indicators(store: Store) -> DataFrame:
    """Return the current indicators of every series with at least two bars processed by ``indicator_keeper``."""
    return (
        _get_indicator_table(store)
        .read()
        .filter("bar_count >= 2")
        .select(*SERIES_KEY, *LIVE_INDICATOR_SCHEMA)
    )


def _get_reconciled_table(store: Store) -> KeyedTable:
    bar_schema = {
        column: CANDLES[column]
        for column in (*BAR_KEY, *OHLCV, "reconciliation_status")
    }
    source_schema = dict.fromkeys(
        ("official", "calculated"), f"struct<{to_ddl(SOURCE_CANDLE_SCHEMA)}>"
    )
    return store.table(
        "live_reconciled", {**bar_schema, **source_schema}, BAR_KEY, "ts"
    )


def _get_indicator_table(store: Store) -> KeyedTable:
    schema = {
        **SERIES_SCHEMA,
        **LIVE_INDICATOR_SCHEMA,
        "bars": f"array<struct<{to_ddl(HISTORY_BAR_SCHEMA)}>>",
    }
    return store.table("live_indicators", schema, SERIES_KEY)


def _get_latest_bars(bars: DataFrame) -> DataFrame:
    return top_n_per_key(
        latest_per_key(bars, BAR_KEY, CANDLE_VERSION_COLUMNS),
        SERIES_KEY,
        ["ts DESC"],
        HISTORY_BARS,
    )


def _collect_bars_by_series(bars: DataFrame) -> DataFrame:
    series_window = window_spec(SERIES_KEY, ["ts"])
    for add_features in (price_features, volume_features, moving_averages):
        bars = add_features(bars, series_window)
    latest_value_exprs = {
        name: f"min_by({name}, recency)" for name in LIVE_INDICATOR_SCHEMA
    }
    return bars.groupBy(*SERIES_KEY).agg(
        *aliased_columns(
            **latest_value_exprs, bars=f"collect_list({struct_of(*HISTORY_BAR_SCHEMA)})"
        )
    )
