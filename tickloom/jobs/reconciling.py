"""Candle reconciliation jobs. Repeated or overlapping runs still leave one candle per key."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.candles.reads import filter_by_intervals
from tickloom.candles.reconciliation import count_outcomes, pair_sources, reconcile
from tickloom.functions.ohlc import DEFAULT_TOLERANCE, Tolerance
from tickloom.market import LIVE_INTERVALS, RECONCILED, RECONCILIATION_STATUSES
from tickloom.messages.encoding import (
    encode_candle_messages,
    encode_quarantine_messages,
)
from tickloom.messages.formats import CANDLE_FORMAT
from tickloom.operators.reuse import materialize
from tickloom.schemas import CANDLES
from tickloom.sources.datasets import filter_time_range
from tickloom.sources.store import Store
from tickloom.sources.tables import filter_symbols

logger = logging.getLogger(__name__)

DEFAULT_LOOKBACK = timedelta(minutes=10)


class ReconciliationResult(NamedTuple):
    """The valid reconciled candles, and the run's status counts and coverage."""

    candles: DataFrame
    summary: dict[str, int | float | bool | None]


def reconcile_recent(
    store: Store,
    candles: DataFrame,
    now: datetime,
    symbols: DataFrame | None = None,
    intervals: Sequence[str] = LIVE_INTERVALS,
    lookback: timedelta = DEFAULT_LOOKBACK,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> ReconciliationResult:
    """Reconcile the lookback window and write the results to the candle table, the lake and the reconciled topic."""
    writer = "reconcile_recent"
    recent_candles = filter_symbols(
        filter_by_intervals(filter_time_range(candles, now - lookback, now), intervals),
        symbols,
    )
    result = reconcile_versions(store, recent_candles, now, writer, tolerance)
    store.candle_lake(RECONCILED).append(result.candles)
    store.topics.publish(encode_candle_messages(result.candles), writer)
    return result


def reconcile_stored(
    store: Store,
    now: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    intervals: Sequence[str] = LIVE_INTERVALS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> ReconciliationResult:
    """Rerun reconciliation on the candle table's full history or a time range. Reconciled candles are not published."""
    history = filter_by_intervals(
        filter_time_range(store.candles.versions(), start, end), intervals
    )
    return reconcile_versions(store, history, now, "reconcile_stored", tolerance)


def reconcile_versions(
    store: Store,
    candles: DataFrame,
    now: datetime,
    writer: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> ReconciliationResult:
    """Reconcile the given candle versions and upsert the results into the candle table. Empty input writes nothing."""
    reconciled = materialize(reconcile(pair_sources(candles), now, tolerance))
    valid_candles = reconciled.filter("valid").select(*CANDLES)
    summary = count_outcomes(reconciled).first().asDict()
    if any(summary[status] for status in RECONCILIATION_STATUSES):
        store.candles.upsert(valid_candles, writer, materialized=True)
    if summary["missing"]:
        reason = "the reconciled candle breaks the candle schema"
        store.topics.publish(
            encode_quarantine_messages(
                reconciled.filter("NOT valid"), CANDLE_FORMAT, reason
            ),
            writer,
        )
    logger.info("%s: %s", writer, summary)
    return ReconciliationResult(valid_candles, summary)
