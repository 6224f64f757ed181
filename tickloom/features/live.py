"""Live features for each symbol's latest candle."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.features.indicators import (
    CONTEXT_FEATURES,
    CONTEXT_RETURN_EXPR,
    FEATURE_NAMES,
    HISTORY_BARS,
    SYMBOL_FEATURES,
    own_features,
)
from tickloom.functions.sql import exprs, literal, aliased_columns, window_spec
from tickloom.market import BAR_KEY, SOURCE_SERIES_KEY
from tickloom.schemas import FEATURES


def compute_latest_indicators(
    latest_candles: DataFrame, history: int = HISTORY_BARS
) -> DataFrame:
    """Compute one wide row per series from ``get_latest_trusted_candles``, skipping series with fewer than two candles."""
    return (
        own_features(
            latest_candles.filter(f"recency <= {history}"),
            window_spec(SOURCE_SERIES_KEY, ["ts"]),
            history,
        )
        .filter("recency = 1 AND bar_count >= 2")
        .select(
            *BAR_KEY,
            "fallback",
            *SYMBOL_FEATURES,
            *aliased_columns(context_return=CONTEXT_RETURN_EXPR),
        )
    )


def build_feature_rows(
    indicators: DataFrame, market_indicators: DataFrame, now: datetime
) -> DataFrame:
    """Add market context to a single interval's latest indicators and unpivot to one row per non-null feature."""
    context_columns = {
        name: market_indicators.filter(f"symbol = {literal(symbol)}")
        .select("context_return")
        .scalar()
        for name, symbol in CONTEXT_FEATURES.items()
    }
    return (
        indicators.withColumns(context_columns)
        .unpivot(list(BAR_KEY), list(FEATURE_NAMES), "feature_name", "feature_value")
        .filter("feature_value IS NOT NULL")
        .withColumns(exprs(computed_at=literal(now)))
        .select(*FEATURES)
    )
