"""Bitmap encoding of the timestamps present in a series, using one bit per row.

A *span* is 60 consecutive slots at the series' regular spacing. Off-grid rows are distinguished by
their *phase*, the offset from the start of their slot. One integer per span and phase records which
slots are filled, so tasks shuffle as little as 1/60 of the rows that ``distinct`` would.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import aliased_columns
from tickloom.functions.times import slot

SLOTS_PER_SPAN = 60


def span_index_expr(spacing: int | str) -> str:
    """Return SQL for the index of the span containing ``ts``."""
    return slot("ts", f"{SLOTS_PER_SPAN}L * {spacing}")


def slot_phase_expr(spacing: int | str) -> str:
    """Return SQL for the offset of ``ts`` from the start of its slot, in microseconds."""
    return f"pmod(unix_micros(ts), {spacing})"


def slot_time_expr(bit_position: str, spacing: int | str) -> str:
    """Return SQL for the timestamp represented by a bit position in a ``build_slot_bitmaps`` row."""
    return f"timestamp_micros((_span * {SLOTS_PER_SPAN} + {bit_position}) * {spacing} + _phase)"


def build_slot_bitmaps(
    rows: DataFrame,
    keys: Sequence[str],
    spacing: int | str,
    count_conditions: Mapping[str, str] | None = None,
    **bitmap_conditions: str,
) -> DataFrame:
    """Aggregate by key, ``_span`` and ``_phase`` into a ``_filled`` slot bitmap and the ``_newest`` timestamp.

    Each entry in ``bitmap_conditions`` adds a bitmap of the matching rows; each in ``count_conditions`` adds a count.
    """
    slot_bit = f"shiftleft(1L, int(pmod({slot('ts', spacing)}, {SLOTS_PER_SPAN})))"
    bitmap_exprs = {
        name: f"bit_or(if({condition}, {slot_bit}, 0))"
        for name, condition in {"_filled": "TRUE", **bitmap_conditions}.items()
    }
    count_exprs = {
        name: f"count_if({condition})"
        for name, condition in (count_conditions or {}).items()
    }
    return rows.groupBy(
        *keys,
        *aliased_columns(
            _span=span_index_expr(spacing), _phase=slot_phase_expr(spacing)
        ),
    ).agg(*aliased_columns(**bitmap_exprs, **count_exprs, _newest="max(ts)"))
