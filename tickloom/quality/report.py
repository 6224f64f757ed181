"""Per-symbol data quality report for the candles that analytics would read."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.ohlc import HAS_OHLC_VIOLATION
from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.functions.times import minutes_between
from tickloom.market import SOURCE_SERIES_KEY

CANDLE_CHECK_LIMIT = 100


@dataclass(frozen=True)
class QualityLimits:
    """Completeness and freshness thresholds per symbol, and the maximum number of invalid event IDs to report."""

    expected_candles: int = 1
    max_age_minutes: int = 10
    listed_ids: int = 10


DEFAULT_LIMITS = QualityLimits()


def check_symbols(
    latest_candles: DataFrame,
    symbols: DataFrame,
    now: datetime,
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check the completeness, uniqueness, freshness and price bounds of each symbol's candles.

    ``latest_candles`` is the output of ``get_latest_trusted_candles`` for one interval.
    Every symbol gets a row, even if it has no candles.
    """
    metrics = latest_candles.groupBy(*SOURCE_SERIES_KEY).agg(
        *aliased_columns(
            candles="count(*)",
            times="size(collect_set(ts))",
            latest_ts="max(ts)",
            invalid=f"sort_array(collect_list(struct(recency, event_id)) FILTER (WHERE {HAS_OHLC_VIOLATION}))",
        )
    )
    age_minutes = minutes_between("latest_ts", literal(now))
    return (
        symbols.join(metrics, "symbol", "left")
        .select(
            "symbol",
            *aliased_columns(
                candle_count="coalesce(candles, 0)",
                complete=f"coalesce(candles, 0) >= {limits.expected_candles}",
                duplicates="coalesce(candles - times, 0)",
                latest_ts="latest_ts",
                age_minutes=f"round({age_minutes}, 2)",
                fresh=f"({age_minutes} <= {limits.max_age_minutes}) IS TRUE",
                invalid_count="coalesce(array_size(invalid), 0L)",
                invalid_ids=f"concat_ws(',', slice(invalid.event_id, 1, {limits.listed_ids}))",
            ),
        )
        .withColumns(
            exprs(
                all_passed="complete AND fresh AND duplicates = 0 AND invalid_count = 0"
            )
        )
    )
