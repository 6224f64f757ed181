"""Queries that decode, validate and count messages."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.sql import literal
from tickloom.jobs.chains import publish_dead_letters
from tickloom.market import (
    ORDER_TOPIC,
    POSITION_TOPIC,
    SIGNAL_TOPIC,
    TICK_TOPIC,
    TRADE_TOPIC,
)
from tickloom.messages import formats
from tickloom.messages.accounting import IS_CANDLE_TOPIC, summarize_candle_routing
from tickloom.messages.decoding import decode, validate
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table


def decode_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every tick message into typed columns; unparseable values become null."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        _topic_filter(TICK_TOPIC)
    )
    return decode(messages, formats.TICK_FORMAT).select(
        "message_id", "well_formed", *schemas.TICKS
    )


def validate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tick message against the tick format and report its errors."""
    return _validate_topics(
        spark, data_dir, _topic_filter(TICK_TOPIC), formats.TICK_FORMAT
    )


def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message on any candle topic against the candle format and report its errors."""
    return _validate_topics(spark, data_dir, IS_CANDLE_TOPIC, formats.CANDLE_FORMAT)


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each signal message against the signal format and report its errors."""
    return _validate_topics(
        spark, data_dir, _topic_filter(SIGNAL_TOPIC), formats.SIGNAL_FORMAT
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order message against the order format and report its errors."""
    return _validate_topics(spark, data_dir, _topic_filter(ORDER_TOPIC), formats.ORDER)


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trade message against the trade format and report its errors."""
    return _validate_topics(
        spark, data_dir, _topic_filter(TRADE_TOPIC), formats.TRADE_FORMAT
    )


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each position message against the position format and report its errors."""
    return _validate_topics(
        spark, data_dir, _topic_filter(POSITION_TOPIC), formats.POSITION_FORMAT
    )


def feed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed frames that ingestion rejects to the error topic and return them with the rejection reason."""
    return publish_dead_letters(
        Store.scratch(spark), read_table(spark, data_dir, "feed_messages")
    )


def candle_sink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination and the stored and rejected message counts per candle topic and day."""
    return summarize_candle_routing(read_table(spark, data_dir, "topic_messages"))


def _topic_filter(topic: str) -> str:
    return f"topic = {literal(topic)}"


def _validate_topics(
    spark: SparkSession,
    data_dir: str,
    topic_predicate: str,
    message_format: formats.MessageFormat,
) -> DataFrame:
    messages = read_table(spark, data_dir, "topic_messages").filter(topic_predicate)
    return validate(messages, message_format).select(
        "message_id", "valid", "strictly_valid", "errors"
    )
