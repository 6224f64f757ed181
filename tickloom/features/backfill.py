"""Backfill of features that are missing from the store or older than their input candles."""

import math
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.features.context import with_market_context
from tickloom.features.history import compute_indicator_history
from tickloom.features.indicators import (
    FEATURE_NAMES,
    HISTORY_BARS,
    SYMBOL_FEATURES,
    own_features,
)
from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.market import BAR_KEY
from tickloom.operators.chunks import CHUNK_ROWS
from tickloom.session import estimate_rows_per_task

COMPUTED_AT_COLUMNS = {name: f"{name}_at" for name in FEATURE_NAMES}


def with_computed_at_columns(bars: DataFrame, stored_features: DataFrame) -> DataFrame:
    """Add ``COMPUTED_AT_COLUMNS``: each feature's latest ``computed_at`` per bar, or null if never computed."""
    agg_exprs = {
        column: f"max(computed_at) FILTER (WHERE feature_name = '{name}')"
        for name, column in COMPUTED_AT_COLUMNS.items()
    }
    return bars.join(
        stored_features.groupBy(*BAR_KEY).agg(*aliased_columns(**agg_exprs)),
        list(BAR_KEY),
        "left",
    )


def find_features_to_backfill(
    bars: DataFrame, market_bars: DataFrame, now: datetime, history: int = HISTORY_BARS
) -> DataFrame:
    """Compute the non-null feature values that are ``missing`` from the store or ``outdated``.

    ``bars`` must be assigned to chunks, materialized, and have the columns from ``with_computed_at_columns``.
    ``market_bars`` holds the context symbols' bars. A feature is outdated if a candle in its window was created
    after the feature was last computed. The new ``computed_at`` is never earlier than the input candles'
    ``created_at``, so a rerun after writing the result finds nothing to backfill.
    """

    def with_features_and_inputs_at(chunk: DataFrame, series: str) -> DataFrame:
        timestamped_bars = chunk.withColumns(
            exprs(
                inputs_at=f"max(created_at) OVER ({series} ROWS {history - 1} PRECEDING)"
            )
        )
        return own_features(timestamped_bars, series, history)

    columns = [*SYMBOL_FEATURES, "inputs_at", *COMPUTED_AT_COLUMNS.values()]
    indicators = compute_indicator_history(
        bars,
        with_features_and_inputs_at,
        columns,
        history=history,
        tasks=_estimate_task_count(bars),
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {column}" for name, column in COMPUTED_AT_COLUMNS.items()
    )
    return (
        with_market_context(indicators, bars, market_bars)
        .selectExpr(
            *BAR_KEY,
            "inputs_at",
            f"stack({len(FEATURE_NAMES)}, {stack_args}) AS (feature_name, feature_value, stored_at)",
        )
        .filter(
            "feature_value IS NOT NULL AND (stored_at IS NULL OR stored_at < inputs_at)"
        )
        .select(
            *BAR_KEY,
            "feature_name",
            "feature_value",
            *aliased_columns(
                computed_at=f"greatest({literal(now)}, inputs_at)",
                reason="nvl2(stored_at, 'outdated', 'missing')",
            ),
        )
    )


def _estimate_task_count(bars: DataFrame) -> int:
    """Estimate how many tasks are needed to write the features, targeting half capacity since chunks are never split."""
    spark = bars.sparkSession
    bars_per_task = max(
        estimate_rows_per_task(spark) // (2 * len(FEATURE_NAMES)), CHUNK_ROWS
    )
    return max(
        math.ceil(bars.count() / bars_per_task), spark.sparkContext.defaultParallelism
    )
