"""Encode typed rows as keyed JSON messages."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import literal, lookup, aliased_columns
from tickloom.functions.times import format_iso_timestamp
from tickloom.market import (
    CALCULATED,
    CALCULATED_TOPIC,
    ERROR_TOPIC,
    OFFICIAL,
    OFFICIAL_TOPIC,
    RECONCILED,
    RECONCILED_TOPIC,
)
from tickloom.messages.formats import CANDLE_FORMAT, Field, MessageFormat

# Unmapped sources default to the vendor topic, and unmapped topics default to the vendor source.
TOPIC_FROM_SOURCE_EXPR = lookup(
    "source",
    {RECONCILED: RECONCILED_TOPIC, CALCULATED: CALCULATED_TOPIC},
    OFFICIAL_TOPIC,
)
SOURCE_FROM_TOPIC_EXPR = lookup("topic", {CALCULATED_TOPIC: CALCULATED}, OFFICIAL)

INVALID_BAR_REASON = "the bar breaks the candle schema"


def json_payload_expr(message_format: MessageFormat, columns: list[str]) -> str:
    """Build a SQL expression that serializes a row to JSON, with ISO-8601 UTC timestamps and null fields omitted."""
    fields = [
        field for field in message_format if field.required or field.column in columns
    ]
    struct_args = ", ".join(
        f"{literal(field.name)}, {_serialize_field_expr(field)}" for field in fields
    )
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true'))"


def error_payload_expr(rejected_at: str, reason: str, original: str) -> str:
    """Build a SQL expression for a JSON error record. The original payload stays a string, as it may not be JSON."""
    struct_args = f"'timestamp', {format_iso_timestamp(rejected_at)}, 'reason', {reason}, 'original', {original}"
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"


def encode(
    records: DataFrame,
    message_format: MessageFormat,
    topic: str,
    message_id: str = "xxhash64(payload)",
    published_at: str = "current_timestamp()",
) -> DataFrame:
    """Encode records as messages keyed by symbol. The other envelope fields are passed as SQL expressions."""
    return records.select(
        "*",
        *aliased_columns(payload=json_payload_expr(message_format, records.columns)),
    ).select(
        *aliased_columns(
            message_id=message_id,
            topic=topic,
            message_key="symbol",
            payload="payload",
            published_at=published_at,
        )
    )


def encode_candle_messages(candles: DataFrame, **envelope: str) -> DataFrame:
    """Encode candles as messages, routing each to the topic for its source."""
    return encode(candles, CANDLE_FORMAT, TOPIC_FROM_SOURCE_EXPR, **envelope)


def encode_error_messages(rejected_df: DataFrame) -> DataFrame:
    """Encode rows of ``message_id, rejected_at, reason, original`` as messages for the error topic."""
    return rejected_df.select(
        "message_id",
        *aliased_columns(
            topic=literal(ERROR_TOPIC),
            message_key="string(NULL)",
            payload=error_payload_expr("rejected_at", "reason", "original"),
            published_at="rejected_at",
        ),
    )


def encode_quarantine_messages(
    records: DataFrame,
    message_format: MessageFormat,
    reason: str,
    message_id: str = "xxhash64(original)",
    rejected_at: str = "current_timestamp()",
) -> DataFrame:
    """Encode typed records that failed validation as messages for the error topic."""
    rejected_df = records.select(
        "*",
        *aliased_columns(original=json_payload_expr(message_format, records.columns)),
    ).select(
        "original",
        *aliased_columns(
            message_id=message_id, rejected_at=rejected_at, reason=literal(reason)
        ),
    )
    return encode_error_messages(rejected_df)


def encode_invalid_bar_messages(bars: DataFrame) -> DataFrame:
    """Encode vendor bars that aren't ``valid`` as error messages. The output is deterministic across runs."""
    return encode_quarantine_messages(
        bars.filter("NOT valid"),
        CANDLE_FORMAT,
        INVALID_BAR_REASON,
        message_id="bar_id",
        rejected_at="created_at",
    )


def encode_bar_messages(bars: DataFrame) -> DataFrame:
    """Encode ``valid`` vendor bars as candle messages and the rest like ``encode_invalid_bar_messages``, in one pass."""
    return bars.select(
        "*", *aliased_columns(original=json_payload_expr(CANDLE_FORMAT, bars.columns))
    ).select(
        *aliased_columns(
            message_id="bar_id",
            topic=f"if(valid, {TOPIC_FROM_SOURCE_EXPR}, {literal(ERROR_TOPIC)})",
            message_key="if(valid, symbol, NULL)",
            payload=f"if(valid, original, {error_payload_expr('created_at', literal(INVALID_BAR_REASON), 'original')})",
            published_at="created_at",
        )
    )


def _serialize_field_expr(field: Field) -> str:
    column = f"`{field.column}`"
    if field.kind == "time":
        return format_iso_timestamp(column)
    return f"try_parse_json({column})" if field.kind == "object" else column
