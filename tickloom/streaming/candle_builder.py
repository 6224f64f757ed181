"""Build candles from the live tick stream using event-time windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.candles.building import (
    mark_as_calculated,
    explode_intervals,
    tick_ohlcv_aggregates,
)
from tickloom.functions.sql import exprs, aliased_columns
from tickloom.functions.times import floor_time, seconds_between, add_micros
from tickloom.market import ALLOWED_LATENESS_SECONDS, LIVE_INTERVALS, SERIES_KEY
from tickloom.messages.decoding import decode_priced_ticks
from tickloom.messages.encoding import encode_candle_messages
from tickloom.sources.store import Store
from tickloom.streaming.service import (
    WARNINGS_OBSERVATION,
    MicroBatch,
    StreamingService,
)
from tickloom.streaming.windows import with_closing_time

# Maximum time by which a tick's event time may exceed its publish time and still count as clock skew.
MAX_CLOCK_SKEW_SECONDS = 60


def build_closed_candles(
    messages: DataFrame,
    intervals: Sequence[str] = LIVE_INTERVALS,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Return an append-mode stream that emits each candle once the watermark passes the end of its window.

    All intervals share one topic read and one aggregation. A future-dated tick advances the watermark and
    closes earlier windows prematurely for every symbol, so such ticks are counted in a warning metric.
    """
    future_tick_count = f"count_if({seconds_between('published_at', 'ts')} > {lateness_seconds + MAX_CLOCK_SKEW_SECONDS})"
    ticks = (
        decode_priced_ticks(messages)
        .select("symbol", "ts", "price", "volume", "message_id", "published_at")
        .observe(
            WARNINGS_OBSERVATION,
            *aliased_columns(
                ticks_that_push_the_watermark_into_the_future=future_tick_count
            ),
        )
        .withWatermark("ts", f"{lateness_seconds} seconds")
    )
    windowed_ticks = explode_intervals(ticks, intervals).withColumns(
        exprs(bar_start=floor_time("ts", "bar_micros"), micros="unix_micros(ts)")
    )
    bars = (
        with_closing_time(windowed_ticks, add_micros("bar_start", "bar_micros"), "ts")
        .groupBy(*SERIES_KEY, "bar_start", "closes_at")
        .agg(*aliased_columns(**tick_ohlcv_aggregates(("micros", "message_id"))))
        .withColumnRenamed("bar_start", "ts")
        .drop("closes_at")
    )
    return mark_as_calculated(bars).withColumns(exprs(created_at="current_timestamp()"))


def candle_builder(
    store: Store,
    messages: DataFrame,
    intervals: Sequence[str] = LIVE_INTERVALS,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> StreamingService:
    """Publish each candle once, when its window closes. Ticks for a closed window are dropped."""
    name = "candle_builder"

    def publish_batch(batch: MicroBatch) -> None:
        store.topics.publish(batch.rows, name, batch.retry_since)

    candles = build_closed_candles(messages, intervals, lateness_seconds)
    candle_messages = encode_candle_messages(
        candles, message_id="xxhash64(symbol, bar_interval, ts)"
    )
    return StreamingService(name, candle_messages, publish_batch, store.checkpoints)
