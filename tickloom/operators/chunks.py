"""Sliding windows over long series, evaluated in overlapping chunks.

Each row is annotated with *span offsets*: the row count of its span (a short time bucket) and the
number of the series' rows in earlier and later spans. These are enough to split the series into
equal-sized chunks and replicate neighbouring rows into each chunk, across gaps of any length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    exprs,
    aliased_columns,
    window_spec,
)
from tickloom.functions.times import slot
from tickloom.operators.reuse import broadcast_if_small
from tickloom.operators.spans import (
    build_slot_bitmaps,
    slot_phase_expr,
    span_index_expr,
)

CHUNK_ROWS = 4096

# Takes a DataFrame and the window specification of its series, and returns it with additional columns.
WindowTransform = Callable[[DataFrame, str], DataFrame]


def compute_span_sizes(
    df: DataFrame, keys: Sequence[str], spacing: int | str
) -> DataFrame:
    """Count the distinct timestamps per key and span."""
    return (
        build_slot_bitmaps(df, keys, spacing)
        .groupBy(*keys, "_span")
        .agg(*aliased_columns(_span_rows="sum(bit_count(_filled))"))
    )


def add_span_offsets(span_sizes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the number of the key's rows before and after each span."""
    cumulative_rows = (
        f"sum(_span_rows) OVER ({window_spec(keys, ['_span'])} {ROWS_THROUGH_CURRENT})"
    )
    total_rows = f"sum(_span_rows) OVER ({window_spec(keys)})"
    return span_sizes_df.withColumns(
        exprs(
            _rows_before=f"{cumulative_rows} - _span_rows",
            _rows_after=f"{total_rows} - {cumulative_rows}",
        )
    )


def join_span_offsets(
    df: DataFrame, offsets_df: DataFrame, keys: Sequence[str], spacing: int | str
) -> DataFrame:
    """Inner-join rows to their span offsets. The join key includes the span, which avoids skew."""
    return df.withColumns(exprs(_span=span_index_expr(spacing))).join(
        broadcast_if_small(offsets_df), [*keys, "_span"]
    )


def ordinal(keys: Sequence[str]) -> str:
    """Return SQL for a row's 1-based position in its series. Requires span offsets."""
    return (
        f"(_rows_before + row_number() OVER ({window_spec([*keys, '_span'], ['ts'])}))"
    )


def apply_chunked_window(
    df: DataFrame,
    keys: Sequence[str],
    overlap_rows: int,
    transform: WindowTransform,
    *,
    ahead: bool = False,
    chunk_rows: int = CHUNK_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Apply window functions that read up to ``overlap_rows`` preceding rows, or following rows with ``ahead``.

    ``df`` must have span offsets. The result matches a single window over each full series. ``tasks`` requests that
    many partitions of roughly equal size, co-locating chunks that share the last key column and chunk index.
    """
    if not 0 < overlap_rows <= chunk_rows:
        raise ValueError(
            f"reach must be between 1 and {chunk_rows}, not {overlap_rows}"
        )
    start = "_rows_after" if ahead else "_rows_before"
    end = f"{start} + _span_rows"
    primary_chunk, *overlap_chunks = (
        f"({offset}) div {chunk_rows}"
        for offset in (start, end, f"{end} + {overlap_rows - 1}")
    )
    return _apply_with_overlap(
        df, keys, primary_chunk, overlap_chunks, transform, tasks
    )


def apply_grid_window(
    df: DataFrame,
    keys: Sequence[str],
    spacing: int,
    overlap_slots: int,
    transform: WindowTransform,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply window functions to rows whose timestamps are whole multiples of ``spacing`` apart.

    Each row can read up to ``overlap_slots`` slots before and after it. Off-grid rows are partitioned by
    phase, so they never fall between two on-grid neighbours. Timestamps must be unique per key.
    """
    slot_index = slot("ts", spacing)
    primary_chunk, *overlap_chunks = (
        f"({slot_index} + {offset}) div {chunk_rows}"
        for offset in (0, -overlap_slots, overlap_slots)
    )
    with_phase_df = df.withColumns(exprs(_phase=slot_phase_expr(spacing)))
    return _apply_with_overlap(
        with_phase_df, [*keys, "_phase"], primary_chunk, overlap_chunks, transform
    ).drop("_phase")


def _apply_with_overlap(
    df: DataFrame,
    keys: Sequence[str],
    primary_chunk: str,
    overlap_chunks: Sequence[str],
    transform: WindowTransform,
    tasks: int | None = None,
) -> DataFrame:
    """Replicate each row to the chunks that read it, apply the transform and keep only the primary chunk's result."""
    replicated_df = df.withColumns(
        exprs(
            _chunk=f"explode(array_distinct(array({', '.join([primary_chunk, *overlap_chunks])})))"
        )
    )
    if tasks:
        replicated_df = replicated_df.repartitionByRange(
            tasks, keys[-1], "_chunk", *keys[:-1]
        )
    return (
        transform(replicated_df, window_spec([*keys, "_chunk"], ["ts"]))
        .filter(f"_chunk = {primary_chunk}")
        .drop("_chunk")
    )
