"""Queries on the append-only feature store, which may hold multiple versions of each value."""

from pyspark.sql import DataFrame

from tickloom.candles.reads import filter_by_intervals
from tickloom.features.indicators import FEATURE_NAMES
from tickloom.functions.sql import exprs, aliased_columns, struct_of
from tickloom.market import SERIES_KEY
from tickloom.operators.ranking import top_n_per_key
from tickloom.operators.running import as_of_join

# Sorts by bar timestamp, then computation time, so max() selects the latest version of the latest bar.
VERSIONED_VALUE = struct_of("ts", "computed_at", "feature_value")


def get_latest_feature_rows(features: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` rows per series, including recomputed versions, ranked in ``recency``."""
    order_by = ["ts DESC", "computed_at DESC", "feature_name", "feature_value"]
    return top_n_per_key(features, SERIES_KEY, order_by, limit).select(
        *SERIES_KEY, "recency", "ts", "feature_name", "feature_value", "computed_at"
    )


def get_latest_feature_vectors(features: DataFrame) -> DataFrame:
    """Return one wide row per series with its latest bar's features. Missing values are not forward-filled."""
    latest_exprs = {
        name: f"max({VERSIONED_VALUE}) FILTER (WHERE feature_name = '{name}')"
        for name in FEATURE_NAMES
    }
    value_exprs = {
        name: f"if({name}.ts = newest_ts, {name}.feature_value, NULL)"
        for name in FEATURE_NAMES
    }
    return (
        features.groupBy(*SERIES_KEY)
        .agg(*aliased_columns(newest_ts="max(ts)", **latest_exprs))
        .select(*SERIES_KEY, *aliased_columns(ts="newest_ts", **value_exprs))
    )


def get_point_in_time_features(
    decisions: DataFrame, features: DataFrame, interval: str = "1m"
) -> DataFrame:
    """Return the latest value of each feature available as of each decision (``event_id, symbol, ts``)."""
    interval_features = filter_by_intervals(features, [interval]).withColumns(
        exprs(known_from="greatest(ts, computed_at)")
    )
    availability = interval_features.groupBy("symbol", "feature_name").agg(
        *aliased_columns(first_known="min(known_from)")
    )
    lookup_keys = (
        decisions.join(availability, "symbol")
        .filter("first_known <= ts")
        .drop("first_known")
    )
    joined = as_of_join(
        lookup_keys,
        interval_features,
        ["symbol", "feature_name"],
        fact_time="known_from",
        best=VERSIONED_VALUE,
    )
    return joined.select(
        "event_id",
        "feature_name",
        *aliased_columns(feature_ts="best.ts"),
        "best.computed_at",
        "best.feature_value",
    )
