"""Decode JSON payloads into typed columns, with optional validation. Decoding never drops a message."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tickloom.functions.sql import all_of, exprs, literal, aliased_columns
from tickloom.functions.times import parse_timestamp
from tickloom.market import TICK_TOPIC
from tickloom.messages.flat import FlatJsonParser
from tickloom.messages.formats import TICK_FORMAT, Field, MessageFormat
from tickloom.messages.parsing import (
    PARSED_COLUMNS,
    IS_WELL_FORMED,
    is_type,
    parse_json_fields,
    type_column_name,
)
from tickloom.operators.reuse import evaluate_once


def decode(
    messages: DataFrame,
    message_format: MessageFormat,
    field_names: Collection[str] | None = None,
) -> DataFrame:
    """Add ``well_formed`` and a column for each field in ``field_names`` (default: all). Type mismatches become null."""
    selected_fields = tuple(
        field
        for field in message_format
        if field_names is None or field.name in field_names
    )
    columns = {field.name: field.column for field in selected_fields}
    parsed_df = parse_json_fields(
        messages, _build_flat_json_parser(message_format, allow_extra=True), columns
    )
    return _parse_time_fields(
        parsed_df.select(
            *messages.columns,
            *aliased_columns(well_formed=IS_WELL_FORMED),
            *columns.values(),
        ),
        selected_fields,
    )


def decode_trusted_messages(
    messages: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Decode messages that were encoded by this library. Skips all checks, which makes it several times faster."""
    field_names = ", ".join(literal(field.name) for field in message_format)
    raw_df = messages.selectExpr(f"json_tuple(payload, {field_names})").toDF(
        *(field.column for field in message_format)
    )
    sql_types = {"number": "double", "time": "timestamp"}
    return raw_df.selectExpr(
        *(
            f"CAST({field.column} AS {sql_types.get(field.kind, 'string')})"
            for field in message_format
        )
    )


def validate(
    messages: DataFrame, message_format: MessageFormat, *, allow_extra: bool = False
) -> DataFrame:
    """Decode and validate messages. Adds one column per field, plus:

    * ``errors``: all violations as ``field:rule``, sorted and comma-separated, or ``malformed``;
    * ``valid``: the message has no violations;
    * ``strictly_valid``: the message is valid and all its timestamps parse, so it can be stored.
    """
    type_cols = {field: type_column_name(field.name) for field in message_format}
    columns = {field.name: field.column for field in message_format}
    parsed_df = parse_json_fields(
        messages,
        _build_flat_json_parser(message_format, allow_extra=allow_extra),
        columns,
    )
    violations = f"array({', '.join(_violation_expr(field, type_col) for field, type_col in type_cols.items())})"
    if not allow_extra:
        known_fields = ", ".join(literal(field.name) for field in message_format)
        known_count = " + ".join(
            f"int({type_col} IS NOT NULL)" for type_col in type_cols.values()
        )
        extra_field_errors = f"transform(array_except(map_keys(_fields), array({known_fields})), name -> concat(name, ':extra'))"
        violations = f"concat({violations}, if(size(_fields) > {known_count}, {extra_field_errors}, array()))"
    validated_df = evaluate_once(
        parsed_df,
        errors=f"if({IS_WELL_FORMED}, concat_ws(',', sort_array({violations})), 'malformed')",
    )
    timestamp_checks = (
        f"{field.column} IS NOT NULL"
        for field in message_format
        if field.kind == "time"
    )
    return (
        _parse_time_fields(validated_df, message_format)
        .withColumns(
            exprs(
                valid="errors = ''",
                strictly_valid=all_of(["errors = ''", *timestamp_checks]),
            )
        )
        .drop(*PARSED_COLUMNS, *type_cols.values())
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Return the messages that failed strict validation, as ``message_id, rejected_at, reason, original``."""
    reason = "concat(topic, ': ', if(valid, 'unreadable time', errors))"
    return checked.filter("NOT strictly_valid").select(
        "message_id",
        *aliased_columns(rejected_at="published_at", reason=reason, original="payload"),
    )


def decode_priced_ticks(messages: DataFrame) -> DataFrame:
    """Decode tick messages and keep those with a symbol, timestamp and price. No other validation is applied."""
    ticks = decode(
        messages.filter(f"topic = {literal(TICK_TOPIC)}"),
        TICK_FORMAT,
        ("symbol", "timestamp", "price", "volume"),
    )
    return ticks.filter("symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL")


def _get_json_kind(field: Field) -> str:
    return "text" if field.kind == "time" else field.kind


def _build_flat_json_parser(
    message_format: MessageFormat, *, allow_extra: bool
) -> FlatJsonParser:
    nullable_fields = [
        field.name for field in message_format if field.nullable and not field.required
    ]
    return FlatJsonParser(
        {field.name: _get_json_kind(field) for field in message_format},
        nullable_fields,
        allow_extra,
    )


def _parse_time_fields(df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Convert each time field from a string to a timestamp."""
    raw_cols = {
        field.column: f"_text_{field.column}"
        for field in message_format
        if field.kind == "time"
    }
    timestamp_exprs = {
        column: parse_timestamp(raw_col) for column, raw_col in raw_cols.items()
    }
    return evaluate_once(df.withColumnsRenamed(raw_cols), **timestamp_exprs).drop(
        *raw_cols.values()
    )


def _violation_expr(field: Field, type_col: str) -> str:
    """Build a SQL expression for the first rule the field violates, or null if it is valid."""

    def error_literal(rule: str) -> str:
        return literal(f"{field.name}:{rule}")

    cases = [
        f"WHEN {type_col} IS NULL THEN {error_literal('required') if field.required else 'NULL'}"
    ]
    if field.nullable:
        cases.append(f"WHEN {is_type(type_col, 'null')} THEN NULL")
    cases.append(
        f"WHEN NOT {is_type(type_col, _get_json_kind(field))} THEN {error_literal('type')}"
    )
    if field.rule:
        cases.append(
            f"WHEN NOT {field.rule.holds(f'`{field.column}`')} THEN {error_literal(field.rule.name)}"
        )
    return f"CASE {' '.join(cases)} END"
