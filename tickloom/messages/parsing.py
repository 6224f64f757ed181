"""Strict JSON parsing that preserves each field's JSON type.

``from_json`` cannot distinguish ``7`` from ``"7"``, or a missing field from a null one. Payloads are
therefore parsed once into a map of variants in the ``_fields`` column, and fields are extracted from it.
``parse_json_fields`` skips variant parsing for flat payloads, whose types are known in advance.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickloom.functions.sql import literal
from tickloom.messages.flat import FlatJsonParser
from tickloom.operators.reuse import evaluate_once

IS_WELL_FORMED = "(_flat IS NOT NULL OR _fields IS NOT NULL)"
PARSED_COLUMNS = ("_flat", "_fields")

# Predicates on the ``schema_of_variant`` result for each JSON type; numbers are BIGINT, DECIMAL or DOUBLE.
TYPE_CHECK_TEMPLATES = {
    "text": "{0} = 'STRING'",
    "number": "({0} = 'BIGINT' OR startswith({0}, 'D'))",
    "object": "startswith({0}, 'OBJECT')",
    "null": "{0} = 'VOID'",
}

# A number can only overflow a double if it has a long exponent or at least 300 digits.
LONG_EXPONENT_PATTERN = r"[eE]\+?\d\d"
OVERFLOW_DIGIT_THRESHOLD = 300
STRING_OR_NUMBER_PATTERN = r'"(?:[^"\\]++|\\.)*+"|(\d[\d.eE+-]*+)'


def parse_json_fields(
    messages: DataFrame, flat_parser: FlatJsonParser, columns: Mapping[str, str]
) -> DataFrame:
    """Add a value column and a type column for each field in the field-to-column mapping ``columns``.

    Values follow ``typed_field_expr``, and type columns are named by ``type_column_name``. A well-formed payload
    is stored in one of the ``PARSED_COLUMNS``. In flat payloads, nulls count as missing and numerals as text.
    """
    parsed_df = parse_payloads(
        evaluate_once(messages, _flat=flat_parser.read(columns)), only="_flat IS NULL"
    )
    type_exprs, value_exprs = {}, {}
    for name, column in columns.items():
        kind = flat_parser.kinds[name]
        flat_field = f"_flat.`{name}`"
        declared_type = literal("DOUBLE" if kind == "number" else "STRING")
        type_exprs[type_column_name(name)] = (
            f"if({flat_field} IS NULL, {field_type_expr(name)}, {declared_type})"
        )
        value_exprs[column] = (
            f"coalesce({flat_field}, {typed_field_expr(name, kind, type_column_name(name))})"
        )
    return evaluate_once(evaluate_once(parsed_df, **type_exprs), **value_exprs)


def type_column_name(field_name: str) -> str:
    """Return the name of the column in which ``parse_json_fields`` stores a field's type."""
    return f"_type_{field_name}"


def parse_payloads(messages: DataFrame, only: str = "TRUE") -> DataFrame:
    """Add ``_fields``, which is null unless the row meets ``only`` and ``payload`` is exactly one strict JSON object.

    Spark's parser stops after the first value and would overlook trailing text. So the payload
    is parsed as the first element of a list, and must be followed directly by its own checksum.
    """
    checksum = "string(xxhash64(payload))"
    wrapped_payload = f"""concat('[', payload, ',{{"', {checksum}, '":0}}]')"""
    parsed_array = (
        f"try_cast(try_parse_json({wrapped_payload}) AS ARRAY<MAP<STRING, VARIANT>>)"
    )
    parsed_df = evaluate_once(messages, _list=f"if({only}, {parsed_array}, NULL)")
    is_valid_object = f"size(_list) = 2 AND map_contains_key(get(_list, 1), {checksum}) AND ({_has_numeric_overflow()}) IS NOT TRUE"
    return evaluate_once(
        parsed_df,
        _fields=f"if(_list IS NOT NULL AND {is_valid_object}, get(_list, 0), NULL)",
    ).drop("_list")


def field_variant_expr(field_name: str) -> str:
    """Return SQL for a field as a variant, or null if the field is missing."""
    return f"_fields[{literal(field_name)}]"


def field_type_expr(field_name: str) -> str:
    """Return SQL for a field's type, or null if the field is missing. Check the result with ``is_type``."""
    return f"schema_of_variant({field_variant_expr(field_name)})"


def is_type(type_expr: str, kind: str) -> str:
    """Return SQL that checks a ``field_type_expr`` result against ``text``, ``number``, ``object`` or ``null``."""
    return TYPE_CHECK_TEMPLATES[kind].format(type_expr)


def typed_field_expr(field_name: str, kind: str, type_expr: str | None = None) -> str:
    """Return SQL for a field's value, or null if its JSON type is not ``kind``. Objects are returned as JSON text.

    A ``numeral`` is an optionally quoted number. It is cast to a string regardless of its JSON type.
    """
    if kind == "numeral":
        return f"try_cast({field_variant_expr(field_name)} AS STRING)"
    sql_type = "DOUBLE" if kind == "number" else "STRING"
    return f"if({is_type(type_expr or field_type_expr(field_name), kind)}, try_cast({field_variant_expr(field_name)} AS {sql_type}), NULL)"


def _has_numeric_overflow() -> str:
    """Return SQL that detects numbers overflowing a double. Cheap pre-checks skip the full scan for most payloads."""
    may_overflow = f"""payload RLIKE {literal(LONG_EXPONENT_PATTERN)}
        OR octet_length(payload) > {OVERFLOW_DIGIT_THRESHOLD} AND payload RLIKE '[0-9]{{{OVERFLOW_DIGIT_THRESHOLD}}}'"""
    numbers = f"try_cast(regexp_extract_all(payload, {literal(STRING_OR_NUMBER_PATTERN)}) AS ARRAY<DOUBLE>)"
    return f"({may_overflow}) AND array_contains({numbers}, double('Infinity'))"
