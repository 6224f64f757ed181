"""A baseline model that predicts whether the next minute closes higher.

Each bar is assigned to one of 18 cells by its last two price moves and its volume. The prediction is
the cell's up-move rate, shrunk toward the rate of all bars with the same last move. Training only
needs counts, so it is a single aggregation, and walk-forward retraining is a running sum of the counts.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tickloom.features.context import value_at_minute_offset
from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    exprs,
    literal,
    aliased_columns,
    window_spec,
)
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_time,
    add_micros,
)
from tickloom.operators.chunks import apply_grid_window
from tickloom.operators.reuse import broadcast_if_small, materialize
from tickloom.schemas import Schema
from tickloom.trading.records import signed_by_side
from tickloom.trading.strategies import STRATEGIES

CELL_FEATURE_VALUES = {"move": (-1, 0, 1), "earlier_move": (-1, 0, 1), "busier": (0, 1)}
CELL_KEY = tuple(CELL_FEATURE_VALUES)

COUNT_EXPRS = {"examples": "1", "rises": "label", "falls": "int(next_return < 0)"}

# Candidate strengths for shrinkage toward the prior, as pseudo-counts.
SHRINKAGE_STRENGTHS = (300, 3_000, 30_000, 1_000_000_000)

# Minimum difference between the up and down probabilities for the model to emit a signal.
SIGNAL_EDGE = 0.02

LOG_LOSS = "-ln(if(label = 1, p_up, 1 - p_up))"

MODEL_SCHEMA: Schema = {
    "validated_from": "timestamp",
    "trained_until": "timestamp",
    "strength": "bigint",
    "training_examples": "bigint",
    "validation_examples": "bigint",
    "validation_log_loss": "double",
    "cells": "array<struct<move: int, earlier_move: int, busier: int, p_up: double>>",
}


def build_labelled_examples(minute_bars: DataFrame) -> DataFrame:
    """Return the cell features, ``label`` and ``next_return`` of bars that have both a previous and a next bar."""

    def with_adjacent_bars(bars: DataFrame, grid_window: str) -> DataFrame:
        return bars.withColumns(
            exprs(
                earlier_close=value_at_minute_offset("close", -2, grid_window),
                previous_close=value_at_minute_offset("close", -1, grid_window),
                previous_volume=value_at_minute_offset("volume", -1, grid_window),
                next_close=value_at_minute_offset("close", 1, grid_window),
            )
        )

    return (
        apply_grid_window(
            minute_bars.filter("close > 0"),
            ["symbol"],
            MICROS_PER_MINUTE,
            2,
            with_adjacent_bars,
        )
        .filter("previous_close IS NOT NULL AND next_close IS NOT NULL")
        .select(
            "symbol",
            "ts",
            *aliased_columns(
                move=_direction_expr("previous_close", "close"),
                earlier_move=_direction_expr("earlier_close", "previous_close"),
                busier="int(volume > previous_volume)",
                label="int(next_close > close)",
                next_return="next_close / close - 1",
            ),
        )
    )


def train(
    examples: DataFrame, validated_from: datetime, trained_until: datetime
) -> DataFrame:
    """Train on the examples before ``trained_until`` and return the model as one ``MODEL_SCHEMA`` row.

    Each shrinkage strength is fitted on the examples before ``validated_from`` and validated on the rest.
    The best is then refitted on both splits.
    """
    is_validation = f"ts >= {literal(validated_from)}"
    counts = (
        examples.filter(f"ts < {literal(trained_until)}")
        .groupBy(*CELL_KEY)
        .agg(
            *aliased_columns(
                examples="count(*)",
                rises="sum(label)",
                late_examples=f"count_if({is_validation})",
                late_rises=f"count_if({is_validation} AND label = 1)",
            )
        )
    )
    strengths = examples.sparkSession.range(1, numPartitions=1).select(
        *aliased_columns(
            strength=f"explode(array({', '.join(map(literal, SHRINKAGE_STRENGTHS))}))"
        )
    )
    train_p_up = _smoothed_probability_expr(
        "(rises - late_rises)", "(examples - late_examples)", "strength", ["strength"]
    )
    validation_loss = "-sum(late_rises * ln(early_share) + (late_examples - late_rises) * ln(1 - early_share))"
    candidates = (
        _cross_join_cells(strengths)
        .join(counts, list(CELL_KEY), "left")
        .fillna(0)
        .withColumns(
            exprs(
                early_share=train_p_up,
                p_up=_smoothed_probability_expr(
                    "rises", "examples", "strength", ["strength"]
                ),
            )
        )
        .groupBy("strength")
        .agg(
            *aliased_columns(
                validated_from=literal(validated_from),
                trained_until=literal(trained_until),
                training_examples="sum(examples)",
                validation_examples="sum(late_examples)",
                validation_log_loss=f"try_divide({validation_loss}, sum(late_examples))",
                cells=f"sort_array(collect_list(struct({', '.join(CELL_KEY)}, p_up)))",
            )
        )
    )
    return (
        candidates.orderBy("validation_log_loss", desc("strength"))
        .limit(1)
        .select(*MODEL_SCHEMA)
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's ``p_up``. A model always has 18 cells, so they are broadcast."""
    return examples.join(broadcast(model.selectExpr("inline(cells)")), list(CELL_KEY))


def predict_walk_forward(
    examples: DataFrame,
    period: int = MICROS_PER_DAY,
    strength: int = SHRINKAGE_STRENGTHS[0],
) -> DataFrame:
    """Predict each period's examples with a model trained on all labels available at its start.

    Adds ``fold_start``, ``training_examples``, ``p_up`` and ``p_down``. Without training data,
    both probabilities are 0.5, so the model emits no signal.
    """
    # The label depends on the close of the next bar, which ends two minutes after this one starts.
    label_fold = floor_time(add_micros("ts", 2 * MICROS_PER_MINUTE - 1), period)
    examples_with_fold = examples.withColumns(
        exprs(fold_start=floor_time("ts", period))
    )
    counts = materialize(
        examples_with_fold.groupBy(
            "fold_start", *CELL_KEY, *aliased_columns(known_in=label_fold)
        ).agg(
            *aliased_columns(
                **{name: f"sum({value})" for name, value in COUNT_EXPRS.items()}
            )
        )
    )
    prior_folds_window = (
        f"{window_spec(CELL_KEY, ['fold_start'])} {ROWS_BEFORE_CURRENT}"
    )
    folds = counts.select(
        *aliased_columns(fold="explode(array(fold_start, known_in))")
    ).distinct()
    models = (
        _cross_join_cells(folds.withColumnRenamed("fold", "fold_start"))
        .join(
            counts.withColumns(exprs(fold_start="known_in")),
            ["fold_start", *CELL_KEY],
            "left",
        )
        .groupBy("fold_start", *CELL_KEY)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in COUNT_EXPRS}))
        .withColumns(
            exprs(
                **{
                    name: f"coalesce(sum({name}) OVER ({prior_folds_window}), 0)"
                    for name in COUNT_EXPRS
                }
            )
        )
        .select(
            "fold_start",
            *CELL_KEY,
            *aliased_columns(
                training_examples=f"sum(examples) OVER ({window_spec(['fold_start'])})",
                p_up=_smoothed_probability_expr(
                    "rises", "examples", str(strength), ["fold_start"]
                ),
                p_down=_smoothed_probability_expr(
                    "falls", "examples", str(strength), ["fold_start"]
                ),
            ),
        )
    )
    return examples_with_fold.join(
        broadcast_if_small(models), ["fold_start", *CELL_KEY]
    )


def compare_with_rules(
    minute_bars: DataFrame, period: int = MICROS_PER_DAY, edge: float = SIGNAL_EDGE
) -> DataFrame:
    """Compute out-of-sample metrics per period for the model and each rule-based strategy, on the same bars.

    A signal earns the next minute's return, negated for SELL; ``hit_rate`` is the fraction with a positive return.
    """
    minute_bars = materialize(minute_bars)
    predictions = predict_walk_forward(
        materialize(build_labelled_examples(minute_bars)), period
    )
    rule_signals = reduce(
        DataFrame.unionByName,
        (strategy(minute_bars) for strategy in STRATEGIES.values()),
    )
    direction = signed_by_side("1", "signal")
    rule_directions = (
        rule_signals.withColumns(exprs(ts=add_micros("ts", -MICROS_PER_MINUTE)))
        .groupBy("symbol", "ts")
        .agg(
            *aliased_columns(
                **{
                    name: f"max({direction}) FILTER (WHERE strategy = '{name}')"
                    for name in STRATEGIES
                }
            )
        )
    )
    direction_exprs = {
        "baseline_model": f"if(abs(p_up - p_down) >= {literal(edge)}, int(sign(p_up - p_down)), NULL)",
        **{name: name for name in STRATEGIES},
    }
    stack_args = ", ".join(
        f"'{name}', {expr} * next_return" for name, expr in direction_exprs.items()
    )
    return (
        predictions.join(rule_directions, ["symbol", "ts"], "left")
        .selectExpr(
            "*", f"stack({len(direction_exprs)}, {stack_args}) AS (strategy, earned)"
        )
        .groupBy("fold_start", "strategy")
        .agg(
            *aliased_columns(
                training_examples="max(training_examples) FILTER (WHERE strategy = 'baseline_model')",
                test_examples="count(*)",
                signal_count="count(earned)",
                hit_rate="avg(int(earned > 0))",
                mean_return="avg(earned)",
                total_return="coalesce(sum(earned), 0D)",
                log_loss=f"avg({LOG_LOSS}) FILTER (WHERE strategy = 'baseline_model')",
            )
        )
    )


def _direction_expr(before: str, after: str) -> str:
    return f"CASE WHEN {after} > {before} THEN 1 WHEN {after} < {before} THEN -1 ELSE 0 END"


def _cross_join_cells(df: DataFrame) -> DataFrame:
    """Repeat each row once per cell, so that cells without examples also get a prediction."""
    cells = list(product(*CELL_FEATURE_VALUES.values()))
    values = ", ".join(str(value) for cell in cells for value in cell)
    return df.selectExpr(
        "*", f"stack({len(cells)}, {values}) AS ({', '.join(CELL_KEY)})"
    )


def _smoothed_probability_expr(
    positives: str, total: str, strength: str, model_key: Sequence[str]
) -> str:
    """Build SQL for a cell's smoothed probability, which is strictly between 0 and 1."""
    move_window = window_spec([*model_key, "move"])
    prior = f"(sum({positives}) OVER ({move_window}) + 0.5D) / (sum({total}) OVER ({move_window}) + 1)"
    return f"({positives} + {strength} * {prior}) / ({total} + {strength})"
