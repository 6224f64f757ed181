"""Exact percentiles for groups of any size.

Spark's built-in ``percentile`` holds a group's distinct values in the memory of one task. This module
uses a histogram to find the few bins that contain the target ranks, and ranks only those bins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    any_of,
    exprs,
    literal,
    aliased_columns,
    window_spec,
)
from tickloom.operators.reuse import broadcast_if_small, materialize
from tickloom.operators.running import MergeableAggregate, running

# Bins are log-scaled, so the full 64-bit integer range needs fewer than 3,000 of them.
BINS_PER_LOG_UNIT = 32


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    max_columns: Sequence[str] = (),
    **quantiles: float,
) -> DataFrame:
    """Return one row per key with ``row_count``, ``maximum`` and a column per quantile of an integer value.

    Quantile ``q`` is linearly interpolated at position ``q * (n - 1)`` of the sorted values. The input is
    scanned twice. The first pass also computes the maximum of each column in ``max_columns``.
    """
    positions = {
        name: f"({literal(quantile)} * (row_count - 1))"
        for name, quantile in quantiles.items()
    }
    binned_df = rows.select(
        *keys, *max_columns, *aliased_columns(_value=value)
    ).withColumns(
        exprs(
            _bin=f"int(sign(_value) * ceil({BINS_PER_LOG_UNIT} * ln(1 + abs(double(_value)))))"
        )
    )
    target_bins_df = broadcast_if_small(
        _select_quantile_bins(binned_df, keys, max_columns, list(positions.values()))
    )
    value_counts_df = materialize(
        binned_df.drop(*max_columns)
        .join(target_bins_df, [*keys, "_bin"])
        .groupBy(*target_bins_df.columns, "_value")
        .agg(*aliased_columns(_rows="count(*)"))
    )
    ranked_df = running(
        value_counts_df,
        [*keys, "_bin"],
        "(_value - _least) div _piece_width",
        ["_value"],
        _seen=MergeableAggregate("sum", "_rows"),
    ).withColumns(exprs(_first_rank="_first_rank + _seen - _rows"))

    def interpolate(position: str) -> str:
        lower, upper = (
            f"max(_value) FILTER (WHERE {_contains_rank(f'{round_fn}{position}')})"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor{position}) * ({upper} - {lower})"

    return ranked_df.groupBy(*keys, "row_count", "maximum", *max_columns).agg(
        *aliased_columns(
            **{name: interpolate(position) for name, position in positions.items()}
        )
    )


def _contains_rank(rank: str) -> str:
    return f"{rank} >= _first_rank AND {rank} < _first_rank + _rows"


def _select_quantile_bins(
    binned_df: DataFrame,
    keys: Sequence[str],
    max_columns: Sequence[str],
    positions: Sequence[str],
) -> DataFrame:
    """Select the bins that contain the floor or ceiling rank of any quantile position.

    Each bin is later ranked in sub-partitions as wide as the square root of its range, which bounds both
    the number of sub-partitions and the number of distinct values in each.
    """
    key_window = window_spec(keys)
    max_exprs = {column: f"max({column})" for column in max_columns}
    return (
        binned_df.groupBy(*keys, "_bin")
        .agg(
            *aliased_columns(
                _rows="count(*)",
                _least="min(_value)",
                _greatest="max(_value)",
                **max_exprs,
            )
        )
        .withColumns(
            exprs(
                row_count=f"sum(_rows) OVER ({key_window})",
                maximum=f"max(_greatest) OVER ({key_window})",
                **{
                    column: f"{aggregate} OVER ({key_window})"
                    for column, aggregate in max_exprs.items()
                },
                _first_rank=f"sum(_rows) OVER ({window_spec(keys, ['_bin'])} {ROWS_THROUGH_CURRENT}) - _rows",
                _piece_width="ceil(sqrt(_greatest - _least + 1))",
            )
        )
        .filter(
            any_of(
                _contains_rank(f"{round_fn}{position}")
                for position in positions
                for round_fn in ("floor", "ceil")
            )
        )
        .drop("_rows", "_greatest")
    )
