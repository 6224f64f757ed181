"""Schemas for each message type, shared by validation, decoding and encoding."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from tickloom.functions.sql import all_of, is_finite, is_in
from tickloom.functions.symbols import is_symbol
from tickloom.market import (
    INTERVAL_MINUTES,
    OHLCV,
    RECONCILIATION_STATUSES,
    SIDES,
    SOURCES,
)

FieldKind = Literal["text", "time", "number", "object"]

# Maps field names to column names where they differ.
COLUMN_NAMES = {"timestamp": "ts", "interval": "bar_interval"}


class ValidationRule(NamedTuple):
    """A named constraint on a value that already has the correct type."""

    name: str
    holds: Callable[[str], str]


NOT_EMPTY = ValidationRule("length", lambda value: f"{value} <> ''")
VALID_SYMBOL = ValidationRule("pattern", is_symbol)
NON_NEGATIVE = ValidationRule("range", lambda value: f"{value} >= 0")
UNIT_INTERVAL = ValidationRule(
    "range", lambda value: f"({value} >= 0 AND {value} <= 1)"
)


def among(allowed_values: Iterable[str]) -> ValidationRule:
    """Build an enum rule that accepts only the allowed values."""
    return ValidationRule("enum", lambda value: is_in(value, allowed_values))


@dataclass(frozen=True)
class Field:
    """A message field. ``required`` means the key must be present; ``nullable`` allows JSON null."""

    name: str
    kind: FieldKind
    rule: ValidationRule | None = None
    required: bool = True
    nullable: bool = False

    @property
    def column(self) -> str:
        """Name of the column that holds the decoded value."""
        return COLUMN_NAMES.get(self.name, self.name)


MessageFormat = tuple[Field, ...]

TICK_FORMAT: MessageFormat = (
    Field("event_id", "text", NOT_EMPTY),
    Field("symbol", "text", VALID_SYMBOL),
    Field("timestamp", "time"),
    Field("ingestion_timestamp", "time"),
    Field("price", "number", NON_NEGATIVE),
    *(
        Field(name, "number", NON_NEGATIVE, required=False, nullable=True)
        for name in ("volume", "bid", "ask")
    ),
    Field("source", "text", NOT_EMPTY),
)

CANDLE_FORMAT: MessageFormat = (
    Field("event_id", "text", NOT_EMPTY),
    Field("symbol", "text", VALID_SYMBOL),
    Field("interval", "text", among(INTERVAL_MINUTES)),
    Field("timestamp", "time"),
    *(Field(name, "number", NON_NEGATIVE) for name in OHLCV),
    Field("source", "text", among(SOURCES)),
    Field("created_at", "time"),
    Field(
        "reconciliation_status", "text", among(RECONCILIATION_STATUSES), required=False
    ),
)

SIGNAL_FORMAT: MessageFormat = (
    Field("event_id", "text", NOT_EMPTY),
    Field("symbol", "text", VALID_SYMBOL),
    Field("timestamp", "time"),
    Field("strategy", "text", NOT_EMPTY),
    Field("signal", "text", among((*SIDES, "HOLD"))),
    Field("confidence", "number", UNIT_INTERVAL),
    Field("price", "number", NON_NEGATIVE),
    Field("features", "object", required=False),
    Field("expected_holding_period", "text", required=False),
)

ORDER: MessageFormat = (
    Field("order_id", "text", NOT_EMPTY),
    Field("symbol", "text", VALID_SYMBOL),
    Field("timestamp", "time"),
    Field("side", "text", among(SIDES)),
    Field("quantity", "number", NON_NEGATIVE),
    Field("order_type", "text", among(("MARKET", "LIMIT", "STOP"))),
    Field("limit_price", "number", NON_NEGATIVE, required=False, nullable=True),
    Field("status", "text", among(("PENDING", "FILLED", "CANCELLED", "REJECTED"))),
    Field("strategy", "text", required=False),
)

TRADE_FORMAT: MessageFormat = (
    Field("trade_id", "text", NOT_EMPTY),
    Field("order_id", "text", NOT_EMPTY),
    Field("symbol", "text", VALID_SYMBOL),
    Field("timestamp", "time"),
    Field("side", "text", among(SIDES)),
    Field("quantity", "number", NON_NEGATIVE),
    Field("price", "number", NON_NEGATIVE),
    Field("commission", "number", NON_NEGATIVE, required=False, nullable=True),
)

POSITION_FORMAT: MessageFormat = (
    Field("symbol", "text", VALID_SYMBOL),
    Field("quantity", "number"),
    Field("average_entry_price", "number", NON_NEGATIVE),
    Field("current_price", "number", NON_NEGATIVE),
    Field("unrealized_pnl", "number"),
    Field("updated_at", "time"),
)


def conforms_to_format(message_format: MessageFormat, columns: Iterable[str]) -> str:
    """Return a never-null SQL predicate that checks a typed row with these columns against the message schema."""
    available_columns = set(columns)
    field_checks = []
    for field in message_format:
        if not field.required and field.column not in available_columns:
            continue
        column_ref = f"`{field.column}`"
        conditions = [f"{column_ref} IS NOT NULL"]
        if field.kind == "number":
            conditions.append(is_finite(column_ref))
        if field.rule:
            conditions.append(field.rule.holds(column_ref))
        field_checks.append(
            all_of(conditions)
            if field.required
            else f"{column_ref} IS NULL OR {all_of(conditions)}"
        )
    return all_of(field_checks)
