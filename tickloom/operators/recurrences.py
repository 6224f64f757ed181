"""Distributed evaluation of linear recurrences, such as moving averages and average cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    exprs,
    literal,
    aliased_columns,
    window_spec,
)

BLOCK_ROWS = 64

# Natural-log magnitudes of the largest weight used within a block, and of the point where a double underflows to zero.
MAX_EXPONENT = 200
UNDERFLOW_EXPONENT = 746


def add_decayed_sums(
    rows: DataFrame, keys: Sequence[str], place: str, value: str, **decay_factors: float
) -> DataFrame:
    """Add a column per decay factor with the sum of ``value * factor ** age`` over the key's full history.

    ``place`` is a consecutive row index per key. Within a block of rows, the sum is a rescaled running
    total. Each block's total is carried into later blocks until its weight underflows to zero, so no
    contribution representable as a double is lost, and no window partition exceeds one block.
    """
    block_size = max(1, int(MAX_EXPONENT / -math.log(min(decay_factors.values()))))
    num_carry_blocks = math.ceil(
        UNDERFLOW_EXPONENT / (block_size * -math.log(max(decay_factors.values())))
    )

    def format_per_factor(template: str) -> dict[str, str]:
        return {
            name: template.format(sum=name, factor=literal(factor))
            for name, factor in decay_factors.items()
        }

    weighted_df = rows.withColumns(
        exprs(_block=f"{place} div {block_size}", _step=f"{place} % {block_size}")
    ).withColumns(exprs(**format_per_factor(f"{value} * pow({{factor}}, -_step)")))
    carry_df = (
        weighted_df.groupBy(*keys, "_block")
        .agg(*aliased_columns(**format_per_factor("sum({sum})")))
        .withColumns(exprs(_distance=f"explode(sequence(1, {num_carry_blocks}))"))
        .withColumns(
            exprs(
                _block="_block + _distance",
                **format_per_factor(
                    f"{{sum}} * pow({{factor}}, _distance * {block_size})"
                ),
            )
        )
        .drop("_distance")
    )
    block_window = f"{window_spec([*keys, '_block'], ['_step NULLS FIRST'])} {ROWS_THROUGH_CURRENT}"
    return (
        weighted_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(
            exprs(
                **format_per_factor(
                    f"sum({{sum}}) OVER ({block_window}) * pow({{factor}}, _step)"
                )
            )
        )
        .filter("_step IS NOT NULL")
        .drop("_block", "_step")
    )


def linear_step_expr(state: str, factor: str, term: str) -> str:
    """Return SQL for ``factor * state + term``. A zero factor resets the state, even if it is NaN."""
    return f"if({factor} = 0, {term}, {factor} * {state} + {term})"


def add_previous_state(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows_per_key: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``_state``, the value of ``state = _factor * state + _term`` before each row, starting from 0.

    ``_place`` is the 0-based row index per key, and no key may exceed ``max_rows_per_key`` rows. A block of
    linear steps composes into a single linear step, so each block's initial state is found by recursing
    on one row per block. No group ever holds more than ``block_rows`` rows.
    """
    step_struct = "struct(_place, _factor, _term)"
    step_lambda = (
        f"(state, step) -> {linear_step_expr('state', 'step._factor', 'step._term')}"
    )
    rows = rows.withColumns(exprs(_block=f"_place div {block_rows}"))
    if max_rows_per_key <= block_rows:
        rows = rows.withColumns(exprs(_start="0D"))
    else:
        blocks_df = (
            rows.groupBy(*keys, "_block")
            .agg(*aliased_columns(steps=f"sort_array(collect_list({step_struct}))"))
            .select(
                *keys,
                *aliased_columns(
                    _place="_block",
                    _factor="aggregate(steps, 1D, (product, step) -> product * step._factor)",
                    _term=f"aggregate(steps, 0D, {step_lambda})",
                ),
            )
        )
        initial_states_df = add_previous_state(
            blocks_df, keys, math.ceil(max_rows_per_key / block_rows), block_rows
        )
        rows = rows.join(
            initial_states_df.select(
                *keys, *aliased_columns(_block="_place", _start="_state")
            ),
            [*keys, "_block"],
        )
    preceding_steps = f"collect_list({step_struct}) OVER ({window_spec([*keys, '_block'], ['_place'])} {ROWS_BEFORE_CURRENT})"
    return rows.withColumns(
        exprs(_state=f"aggregate({preceding_steps}, _start, {step_lambda})")
    ).drop("_block", "_start")
