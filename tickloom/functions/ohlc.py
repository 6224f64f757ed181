"""OHLCV validation rules and tolerance-based candle comparison."""

from typing import NamedTuple

from tickloom.functions.sql import all_of, any_of, literal
from tickloom.market import OHLCV

# Absorbs floating-point error so that a difference of exactly one cent is within tolerance.
EPSILON = 1e-9

# Conditions that make a candle invalid, in reporting order.
VIOLATIONS = {
    "low_above_open": "low > open",
    "low_above_close": "low > close",
    "high_below_open": "high < open",
    "high_below_close": "high < close",
    "negative_volume": "volume < 0",
}
HAS_OHLC_VIOLATION = any_of(VIOLATIONS.values())

TYPICAL_PRICE = "(high + low + close) / 3"


class Tolerance(NamedTuple):
    """Tolerances for comparing candles: absolute for prices, relative for volume."""

    price: float = 0.01
    volume: float = 0.05


DEFAULT_TOLERANCE = Tolerance()


def allowed_difference(
    field: str, left: str, right: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> str:
    """Return the maximum allowed difference between two values of a candle field."""
    if field == "volume":
        return (
            f"({literal(tolerance.volume)} * greatest(abs({left}), abs({right}), 1D))"
        )
    return literal(tolerance.price + EPSILON)


def within_tolerance(
    field: str, left: str, right: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> str:
    """Build a predicate that checks whether two values of a candle field match within tolerance."""
    return f"(abs({left} - {right}) <= {allowed_difference(field, left, right, tolerance)})"


def candles_agree(
    left: str, right: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> str:
    """Build a predicate that checks whether two OHLCV structs match within tolerance on every field."""
    return all_of(
        within_tolerance(field, f"{left}.{field}", f"{right}.{field}", tolerance)
        for field in OHLCV
    )
