"""Helpers for converting between Python values, SQL expressions and DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

LiteralValue = str | bool | int | float | datetime | None


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def exprs(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def literal(value: LiteralValue) -> str:
    """Render a Python value as a SQL literal. Strings are escaped, so any string is safe to pass."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"{value}L"
        case float():
            return f"CAST('{value!r}' AS DOUBLE)"
        case datetime():
            return f"timestamp_micros({(as_utc(value) - EPOCH) // timedelta(microseconds=1)}L)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "FALSE"


def lookup(
    key: str, mapping: Mapping[str, LiteralValue], default: LiteralValue = None
) -> str:
    """Build a ``CASE`` expression that looks up ``key`` in a small constant mapping."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {literal(default)} END"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def struct_of(*fields: str) -> str:
    """Build a struct expression. Structs compare field by field, with nulls first and NaN last."""
    return f"struct({', '.join(fields)})"


def is_finite(value: str) -> str:
    """Build a predicate that is false for NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def divide_if_positive(dividend: str, divisor: str) -> str:
    """Build a division that evaluates to null unless the divisor is positive."""
    return f"try_divide({dividend}, greatest({divisor}, 0D))"


def window_spec(partition_by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build the window specification for an ``OVER (...)`` clause. Callers may append a frame."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return (
        f"{partition_clause} ORDER BY {', '.join(order_by)}"
        if order_by
        else partition_clause
    )
