"""Services that validate and persist topic messages. A failed write fails the micro-batch, which is then retried."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, literal, is_in
from tickloom.market import (
    CALCULATED,
    CALCULATED_TOPIC,
    OFFICIAL,
    OFFICIAL_TOPIC,
    ORDER_TOPIC,
    POSITION_TOPIC,
    SIGNAL_TOPIC,
    TICK_TOPIC,
    TRADE_TOPIC,
)
from tickloom.messages.decoding import rejected, validate
from tickloom.messages.encoding import SOURCE_FROM_TOPIC_EXPR, encode_error_messages
from tickloom.messages.formats import (
    CANDLE_FORMAT,
    ORDER,
    POSITION_FORMAT,
    SIGNAL_FORMAT,
    TICK_FORMAT,
    TRADE_FORMAT,
    MessageFormat,
)
from tickloom.operators.reuse import cached
from tickloom.sources.store import Store
from tickloom.streaming.service import MicroBatch, StreamingService, upsert_batch

TRADING_TOPICS = (ORDER_TOPIC, TRADE_TOPIC, POSITION_TOPIC)


class Route(NamedTuple):
    """A set of topics, their message format, and the callback that saves each micro-batch of valid messages."""

    topics: Sequence[str]
    message_format: MessageFormat
    save: Callable[[MicroBatch], None]
    allow_extra: bool = False


def tick_archiver(store: Store, messages: DataFrame) -> StreamingService:
    """Build a service that appends valid ticks to the lake and the tick table, dropping unknown fields."""

    def save_ticks(batch: MicroBatch) -> None:
        store.tick_lake.append(batch.rows, batch.retry_since)
        store.ticks.append(batch.rows, batch.retry_since)

    return _build_archiver(
        "tick_archiver",
        store,
        messages,
        Route([TICK_TOPIC], TICK_FORMAT, save_ticks, allow_extra=True),
    )


def candle_archiver(store: Store, messages: DataFrame) -> StreamingService:
    """Build a service that archives official and calculated candles.

    Each candle is appended to the lake dataset for its topic and upserted into the candle table.
    """
    service_name = "candle_archiver"

    def save_candles(batch: MicroBatch) -> None:
        for source in (OFFICIAL, CALCULATED):
            source_df = batch.rows.filter(
                f"{SOURCE_FROM_TOPIC_EXPR} = {literal(source)}"
            )
            store.candle_lake(source).append(source_df, batch.retry_since)
        store.candles.upsert(
            batch.rows.withColumns(exprs(revision="message_id")), service_name
        )

    return _build_archiver(
        service_name,
        store,
        messages,
        Route([OFFICIAL_TOPIC, CALCULATED_TOPIC], CANDLE_FORMAT, save_candles),
    )


def signal_archiver(store: Store, messages: DataFrame) -> StreamingService:
    """Build a service that appends valid signals to the signal table."""

    def save_signals(batch: MicroBatch) -> None:
        signals_df = batch.rows.withColumns(
            exprs(created_at="published_at", features="coalesce(features, '{}')")
        )
        store.signals.append(signals_df, batch.retry_since)

    return _build_archiver(
        "signal_archiver",
        store,
        messages,
        Route([SIGNAL_TOPIC], SIGNAL_FORMAT, save_signals),
    )


def trading_archiver(store: Store, messages: DataFrame) -> StreamingService:
    """Build a service that appends valid orders and trades and upserts the latest valid position per symbol.

    Orders and positions use the message ID as ``ingest_seq``, the tiebreaker for equal timestamps.
    """

    def save_orders(batch: MicroBatch) -> None:
        orders_df = batch.rows.withColumns(
            exprs(ingest_seq="message_id", strategy="coalesce(strategy, '')")
        )
        store.orders.append(orders_df, batch.retry_since)

    def save_trades(batch: MicroBatch) -> None:
        store.trades.append(batch.rows, batch.retry_since)

    def save_positions(batch: MicroBatch) -> None:
        positions_df = batch.rows.withColumns(exprs(ingest_seq="message_id"))
        upsert_batch(store.positions, batch._replace(rows=positions_df))

    routes = (
        Route([ORDER_TOPIC], ORDER, save_orders),
        Route([TRADE_TOPIC], TRADE_FORMAT, save_trades),
        Route([POSITION_TOPIC], POSITION_FORMAT, save_positions),
    )
    return _build_archiver("trading_archiver", store, messages, *routes)


def _build_archiver(
    service_name: str, store: Store, messages: DataFrame, *routes: Route
) -> StreamingService:
    def validate_messages(df: DataFrame, route: Route) -> DataFrame:
        validated_df = validate(
            df.filter(is_in("topic", route.topics)),
            route.message_format,
            allow_extra=route.allow_extra,
        )
        return validated_df.withColumns(
            exprs(payload="if(strictly_valid, NULL, payload)")
        )

    def process_batch(batch: MicroBatch) -> None:
        with ExitStack() as stack:
            validated_dfs = [
                stack.enter_context(cached(validate_messages(batch.rows, route)))
                for route in routes
            ]
            store.topics.publish(
                encode_error_messages(
                    reduce(DataFrame.union, map(rejected, validated_dfs))
                ),
                service_name,
                batch.retry_since,
            )
            for route, validated_df in zip(routes, validated_dfs, strict=True):
                route.save(batch._replace(rows=validated_df.filter("strictly_valid")))

    topics = [topic for route in routes for topic in route.topics]
    return StreamingService(
        service_name,
        messages.filter(is_in("topic", topics)),
        process_batch,
        store.checkpoints,
    )
