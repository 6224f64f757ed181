"""Data quality audits and distribution profiling for the feature store."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import is_finite, aliased_columns
from tickloom.functions.times import interval_length, add_micros, utc_date
from tickloom.market import BAR_KEY
from tickloom.operators.ranking import latest_per_key

FEATURE_KEY = (*BAR_KEY, "feature_name")

# Accuracy for percentile_approx; the relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 500


def audit_feature_store(features: DataFrame) -> DataFrame:
    """Count recomputed, conflicting, non-finite and premature (computed before bar close) values per interval and feature."""
    key_stats = features.groupBy(*FEATURE_KEY).agg(
        *aliased_columns(
            copies="count(*)",
            recomputed="min(computed_at) <> max(computed_at)",
            conflicting="min(feature_value) <> max(feature_value)",
            non_finite=f"count_if(NOT {is_finite('feature_value')})",
            premature=f"count_if(computed_at < {add_micros('ts', interval_length())})",
        )
    )
    return key_stats.groupBy("bar_interval", "feature_name").agg(
        *aliased_columns(
            row_count="sum(copies)",
            key_count="count(*)",
            recomputed_keys="count_if(recomputed)",
            conflicting_keys="count_if(conflicting)",
            non_finite_rows="sum(non_finite)",
            premature_rows="sum(premature)",
        )
    )


def compute_daily_distributions(features: DataFrame) -> DataFrame:
    """Compute the daily range and approximate quantiles of each feature across all symbols.

    Only the latest version of each value is used, and non-finite values are excluded.
    """
    group_keys = ["bar_interval", "feature_name"]
    return (
        latest_per_key(features, FEATURE_KEY, ("computed_at", "feature_value"))
        .filter(is_finite("feature_value"))
        .groupBy(*group_keys, *aliased_columns(bar_date=utc_date("ts")))
        .agg(
            *aliased_columns(
                value_count="count(*)",
                min_value="min(feature_value)",
                estimates=f"percentile_approx(feature_value, array(0.05, 0.5, 0.95), {PERCENTILE_ACCURACY})",
                max_value="max(feature_value)",
            )
        )
        .select(
            *group_keys,
            "bar_date",
            "value_count",
            "min_value",
            *aliased_columns(
                p05="estimates[0]", p50="estimates[1]", p95="estimates[2]"
            ),
            "max_value",
        )
    )
