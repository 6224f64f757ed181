"""Reconcile the vendor's official candles with those calculated from ticks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.candles.reads import IS_OFFICIAL, IS_RECONCILED, get_version_columns
from tickloom.functions.ohlc import (
    DEFAULT_TOLERANCE,
    Tolerance,
    allowed_difference,
    candles_agree,
)
from tickloom.functions.sql import exprs, literal, aliased_columns, is_in, struct_of
from tickloom.functions.times import utc_date
from tickloom.market import (
    BAR_KEY,
    CALCULATED,
    COVERAGE_TARGET,
    OFFICIAL,
    OHLCV,
    RECONCILED,
    SERIES_KEY,
)
from tickloom.messages.formats import CANDLE_FORMAT, conforms_to_format
from tickloom.schemas import CANDLES

# The official candle takes precedence when present.
PREFERRED_CANDLE = "coalesce(official, calculated)"


def pair_status(tolerance: Tolerance = DEFAULT_TOLERANCE) -> str:
    """Return a SQL expression for the reconciliation status of an ``official`` and ``calculated`` pair."""
    return f"""CASE WHEN calculated IS NULL THEN 'raw_only'
                    WHEN official IS NULL THEN 'calculated_only'
                    WHEN {candles_agree("official", "calculated", tolerance)} THEN 'matched'
                    ELSE 'corrected' END"""


def pair_latest_versions(
    candles: DataFrame,
    is_official: str,
    version_columns: Sequence[str],
    fields: Sequence[str] = ("event_id", *OHLCV),
) -> DataFrame:
    """Return one row per bar, with the latest version of each side in ``official`` and ``calculated``.

    A single aggregation both deduplicates the versions and replaces a full outer join.
    """
    latest_version_expr = f"max_by({struct_of(*fields)}, {struct_of(*version_columns)})"
    return candles.groupBy(*BAR_KEY).agg(
        *aliased_columns(
            official=f"{latest_version_expr} FILTER (WHERE {is_official})",
            calculated=f"{latest_version_expr} FILTER (WHERE NOT ({is_official}))",
        )
    )


def pair_sources(candles: DataFrame) -> DataFrame:
    """Pair the current official and calculated candles of a versioned candle table."""
    source_candles = candles.filter(is_in("source", (OFFICIAL, CALCULATED)))
    return pair_latest_versions(
        source_candles, IS_OFFICIAL, get_version_columns(candles)
    )


def reconcile(
    pairs: DataFrame, now: datetime, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return one reconciled candle per pair, with ``has_official`` and ``valid`` flags."""
    results = pairs.select(
        *BAR_KEY,
        *aliased_columns(
            **{field: f"{PREFERRED_CANDLE}.{field}" for field in ("event_id", *OHLCV)},
            source=literal(RECONCILED),
            created_at=literal(now),
            reconciliation_status=pair_status(tolerance),
            has_official="official IS NOT NULL",
        ),
    )
    return results.select(
        *CANDLES,
        "has_official",
        *aliased_columns(valid=conforms_to_format(CANDLE_FORMAT, CANDLES)),
    )


def count_outcomes(results: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count results by status, with invalid ones as ``missing``, and check coverage against its target.

    Coverage is the fraction of official candles that are not counted as ``raw_only`` (no calculated counterpart).
    """
    status_counts = {
        status: f"count_if(valid AND reconciliation_status = '{status}')"
        for status in ("matched", "corrected", "raw_only", "calculated_only")
    }
    return (
        results.groupBy(*group_by)
        .agg(
            *aliased_columns(
                **status_counts,
                missing="count_if(NOT valid)",
                raw_total="count_if(has_official)",
            )
        )
        .withColumns(exprs(coverage="try_divide(raw_total - raw_only, raw_total)"))
        .withColumns(exprs(passed=f"(coverage >= {literal(COVERAGE_TARGET)}) IS TRUE"))
    )


def count_daily_outcomes(results: DataFrame) -> DataFrame:
    """Apply ``count_outcomes`` per series and UTC date."""
    return count_outcomes(
        results.withColumns(exprs(bar_date=utc_date("ts"))), [*SERIES_KEY, "bar_date"]
    )


def find_discrepancies(pairs: DataFrame) -> DataFrame:
    """Return one row per pair and field where the official and calculated values differ beyond the tolerance."""

    def build_comparison_struct(field: str) -> str:
        official = f"official.{field}"
        calculated = f"calculated.{field}"
        return f"""struct('{field}' AS field_name, {official} AS official_value, {calculated} AS calculated_value,
            {calculated} - {official} AS difference, {allowed_difference(field, official, calculated)} AS allowed)"""

    return (
        pairs.filter(f"NOT {candles_agree('official', 'calculated')}")
        .selectExpr(
            *BAR_KEY, f"inline(array({', '.join(map(build_comparison_struct, OHLCV))}))"
        )
        .filter("abs(difference) > allowed")
    )


def compute_reconciliation_backlog(candles: DataFrame) -> DataFrame:
    """Count, per series and date, the bars that were never reconciled or have since received newer input."""
    bar_update_times = candles.groupBy(*BAR_KEY).agg(
        *aliased_columns(
            input_at=f"max(created_at) FILTER (WHERE {is_in('source', (OFFICIAL, CALCULATED))})",
            reconciled_at=f"max(created_at) FILTER (WHERE {IS_RECONCILED})",
        )
    )
    return (
        bar_update_times.filter(
            "input_at > reconciled_at OR input_at IS NOT NULL AND reconciled_at IS NULL"
        )
        .groupBy(*SERIES_KEY, *aliased_columns(bar_date=utc_date("ts")))
        .agg(
            *aliased_columns(
                never_reconciled="count_if(reconciled_at IS NULL)",
                outdated="count(reconciled_at)",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        )
    )


def compute_replay_agreement(replayed: DataFrame, candles: DataFrame) -> DataFrame:
    """Count, per series and date, how many stored calculated candles a tick replay reproduces."""
    stored = candles.filter(f"source = {literal(CALCULATED)}").withColumns(
        exprs(_replayed="FALSE")
    )
    combined = stored.unionByName(
        replayed.withColumns(exprs(_replayed="TRUE")), allowMissingColumns=True
    )
    pairs = pair_latest_versions(
        combined, "_replayed", get_version_columns(candles), OHLCV
    )
    status_by_column = {
        "agreeing": "matched",
        "differing": "corrected",
        "replay_only": "raw_only",
        "stored_only": "calculated_only",
    }
    return (
        pairs.withColumns(exprs(status=pair_status()))
        .groupBy(*SERIES_KEY, *aliased_columns(bar_date=utc_date("ts")))
        .agg(
            *aliased_columns(
                **{
                    column: f"count_if(status = '{status}')"
                    for column, status in status_by_column.items()
                }
            )
        )
        .withColumns(
            exprs(
                reproduced_share="try_divide(agreeing, agreeing + differing + stored_only)"
            )
        )
    )
