"""Ticker symbol validation and normalization, and event ID generation."""

from tickloom.functions.sql import literal
from tickloom.functions.times import format_compact_timestamp

# A valid symbol contains only uppercase letters, digits, dots and hyphens.
SYMBOL_PATTERN = r"\A[A-Z0-9.-]+\z"

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def is_symbol(text: str) -> str:
    """Build a predicate that checks whether the entire string is a valid symbol."""
    return f"{text} RLIKE {literal(SYMBOL_PATTERN)}"


def normalize_symbol(text: str) -> str:
    """Trim and uppercase a user-entered symbol."""
    return f"upper(btrim({text}, {literal(ASCII_WHITE_SPACE)}))"


def parse_symbol_list(text: str) -> str:
    """Split a comma-separated list into normalized, non-empty symbols, preserving order and duplicates."""
    return f"array_remove(transform(split({text}, ','), piece -> {normalize_symbol('piece')}), '')"


def event_id(symbol: str = "symbol", ts: str = "ts") -> str:
    """Concatenate the symbol and ``yyyyMMddHHmmss`` timestamp. Not a unique key: ticks in the same second share it."""
    return f"concat({symbol}, {format_compact_timestamp(ts)})"
