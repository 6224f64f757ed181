"""Parse frames from the vendor's live quote feed into ticks."""

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.functions.sql import exprs, literal, lookup, aliased_columns
from tickloom.functions.symbols import event_id
from tickloom.market import ERROR_TOPIC, OFFICIAL, TICK_TOPIC
from tickloom.messages.encoding import error_payload_expr, json_payload_expr
from tickloom.messages.flat import FlatJsonParser
from tickloom.messages.formats import TICK_FORMAT, Field
from tickloom.messages.parsing import (
    PARSED_COLUMNS,
    IS_WELL_FORMED,
    is_type,
    parse_json_fields,
    type_column_name,
)
from tickloom.operators.reuse import evaluate_once

INTEGER_MILLIS_PATTERN = r"\A\d{1,14}\z"
EPOCH_MILLIS_PATTERN = r"\A\d+(\.\d+)?\z"
YEAR_10000_MILLIS = 253_402_300_800_000

NUMERIC_FIELDS = tuple(field.name for field in TICK_FORMAT if field.kind == "number")

FLAT_FRAME_PARSER = FlatJsonParser(
    {
        "id": "text",
        "symbol": "text",
        "time": "numeral",
        **dict.fromkeys(NUMERIC_FIELDS, "number"),
    },
    nullable=("id", "symbol", *NUMERIC_FIELDS),
    allow_extra=True,
)

# Rejection reasons, keyed by the validation stage that failed.
REJECTION_REASONS = {
    "malformed": "the frame is not one strict JSON object",
    "time": "time is not epoch milliseconds between 1970 and 9999",
    "schema": "the tick schema is broken by ",
}


def read_frames(frames: DataFrame) -> DataFrame:
    """Parse and validate frames, adding the tick columns, an ``outcome`` and, for rejected frames, a ``reason``.

    The outcome is ``tick``, ``heartbeat`` for a frame without a price, or a key of ``REJECTION_REASONS``.
    """
    type_cols = {name: type_column_name(name) for name in FLAT_FRAME_PARSER.kinds}
    raw_cols = {"id": "_id", "symbol": "_symbol", "time": "_millis"}
    parsed_df = parse_json_fields(
        frames,
        FLAT_FRAME_PARSER,
        {**raw_cols, **{name: name for name in NUMERIC_FIELDS}},
    )

    def is_null_or_missing(name: str) -> str:
        return f"({is_type(type_cols[name], 'null')}) IS NOT FALSE"

    def violation_expr(field: Field) -> str:
        is_allowed_null = is_null_or_missing(field.name) if field.nullable else "FALSE"
        return f"if({field.rule.holds(field.column)} OR {is_allowed_null}, NULL, {literal(field.name)})"

    with_symbol_df = parsed_df.withColumns(
        exprs(symbol=f"if(_id = '' OR {is_null_or_missing('id')}, _symbol, _id)")
    )
    violations = ", ".join(
        violation_expr(field) for field in TICK_FORMAT if field.name in type_cols
    )
    validated_df = evaluate_once(
        with_symbol_df,
        ts=_frame_timestamp_expr("_millis", type_cols["time"]),
        _faults=f"concat_ws(', ', {violations})",
    )
    outcome = f"""CASE WHEN NOT {IS_WELL_FORMED} THEN 'malformed'
                       WHEN ts IS NULL THEN 'time'
                       WHEN {is_null_or_missing("price")} THEN 'heartbeat'
                       WHEN _faults <> '' THEN 'schema'
                       ELSE 'tick' END"""
    reason = f"concat({lookup('outcome', REJECTION_REASONS)}, if(outcome = 'schema', _faults, ''))"
    return (
        validated_df.withColumns(exprs(outcome=outcome))
        .withColumns(
            exprs(
                reason=reason,
                event_id=event_id(),
                ingestion_timestamp="received_at",
                source=literal(OFFICIAL),
            )
        )
        .drop(*PARSED_COLUMNS, "_faults", *raw_cols.values(), *type_cols.values())
    )


def extract_ticks(parsed_frames: DataFrame) -> DataFrame:
    """Return the ticks from the output of ``read_frames``, each with its frame's ``message_id``."""
    return parsed_frames.filter("outcome = 'tick'").select(*schemas.TICKS, "message_id")


def dead_letters(parsed_frames: DataFrame) -> DataFrame:
    """Return the rejected frames from the output of ``read_frames``, with the original payload and failure reason."""
    return parsed_frames.filter("reason IS NOT NULL").select(
        "message_id",
        *aliased_columns(
            rejected_at="received_at",
            stage="outcome",
            reason="reason",
            original="payload",
        ),
    )


def encode_feed_messages(parsed_frames: DataFrame) -> DataFrame:
    """Encode each non-heartbeat frame as a tick message or an error message, in one pass."""
    is_tick = "outcome = 'tick'"
    return parsed_frames.filter("outcome <> 'heartbeat'").select(
        "message_id",
        *aliased_columns(
            topic=f"if({is_tick}, {literal(TICK_TOPIC)}, {literal(ERROR_TOPIC)})",
            message_key=f"if({is_tick}, symbol, NULL)",
            payload=f"if({is_tick}, {json_payload_expr(TICK_FORMAT, parsed_frames.columns)}, "
            f"{error_payload_expr('received_at', 'reason', 'payload')})",
            published_at="received_at",
        ),
    )


def _frame_timestamp_expr(raw_col: str, type_col: str) -> str:
    """Build a SQL expression converting epoch milliseconds to a timestamp. DECIMAL keeps the microseconds exact."""
    millis = f"try_cast({raw_col} AS DECIMAL(33, 18))"
    is_numeric = f"({is_type(type_col, 'number')} OR {raw_col} RLIKE {literal(EPOCH_MILLIS_PATTERN)})"
    micros = f"least(bigint(round({millis} * 1000)), {YEAR_10000_MILLIS * 1000 - 1})"
    return f"""timestamp_micros(CASE
        WHEN {type_col} IS NULL THEN 0
        WHEN {raw_col} RLIKE {literal(INTEGER_MILLIS_PATTERN)} THEN bigint({raw_col}) * 1000
        WHEN {is_numeric} AND try_cast({raw_col} AS DOUBLE) >= 0 AND {millis} < {YEAR_10000_MILLIS} THEN {micros} END)"""
