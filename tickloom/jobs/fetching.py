"""Jobs that publish landed vendor bars as official candles."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.candles.backfill import get_requested_bars, resolve_requests
from tickloom.candles.vendor import DEFAULT_OVERLAP, get_recent_bars
from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.market import LIVE_INTERVALS
from tickloom.messages.encoding import (
    encode_invalid_bar_messages,
    encode_candle_messages,
    encode_error_messages,
)
from tickloom.operators.reuse import materialize
from tickloom.schemas import BACKFILL_REQUESTS
from tickloom.sources.folders import conform_to_schema
from tickloom.sources.store import Store
from tickloom.sources.tables import filter_symbols

logger = logging.getLogger(__name__)


class FetchResult(NamedTuple):
    """The published candles, their count, and the number of quarantined bars."""

    candles: DataFrame
    published: int
    skipped: int


class BackfillResult(NamedTuple):
    """The fetch result and the rejected requests, each with its ``reason``."""

    fetch: FetchResult
    refused: DataFrame


def fetch_recent(
    store: Store,
    vendor_bars: DataFrame,
    now: datetime,
    symbols: DataFrame | None = None,
    intervals: Sequence[str] = LIVE_INTERVALS,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> FetchResult:
    """Publish the latest bars. The overlap lets a completed bar replace a previously published partial one."""
    return _publish(
        store,
        filter_symbols(get_recent_bars(vendor_bars, intervals, now, overlap), symbols),
        now,
        "fetch",
    )


def run_backfills(
    store: Store, requests: DataFrame, vendor_bars: DataFrame, now: datetime
) -> BackfillResult:
    """Publish each requested bar once. Rejected requests go to the error topic without failing the job."""
    rejection_reasons = (
        resolve_requests(requests)
        .filter("refusal IS NOT NULL")
        .select("request_id", *aliased_columns(reason="refusal"))
    )
    rejected_requests = materialize(requests.join(rejection_reasons, "request_id"))
    if count := rejected_requests.count():
        request_json = f"to_json(struct({', '.join(BACKFILL_REQUESTS)}))"
        errors = rejected_requests.select(
            "reason",
            *aliased_columns(
                message_id="request_id", rejected_at=literal(now), original=request_json
            ),
        )
        store.topics.publish(encode_error_messages(errors), "backfill")
        logger.warning("backfill refused %d requests", count)
    return BackfillResult(
        _publish(store, get_requested_bars(requests, vendor_bars), now, "backfill"),
        rejected_requests,
    )


def backfill(
    store: Store,
    vendor_bars: DataFrame,
    now: datetime,
    symbols: Sequence[str],
    interval: str,
    start: datetime,
    end: datetime | None = None,
) -> BackfillResult:
    """Run a single backfill request. ``end`` defaults to ``now``."""
    request = store.spark.range(1, numPartitions=1).select(
        *aliased_columns(
            request_id="id",
            symbols_param=literal(",".join(symbols)),
            bar_interval=literal(interval),
            start_date=literal(start.isoformat()),
            end_date=literal(end and end.isoformat()),
            requested_at=literal(now),
        )
    )
    return run_backfills(
        store, conform_to_schema(request, BACKFILL_REQUESTS), vendor_bars, now
    )


def _publish(
    store: Store, bars: DataFrame, now: datetime, producer: str
) -> FetchResult:
    bars = materialize(bars.withColumns(exprs(created_at=literal(now))))
    candles = bars.filter("valid")
    store.topics.publish(
        encode_candle_messages(candles, message_id="bar_id").unionByName(
            encode_invalid_bar_messages(bars)
        ),
        producer,
    )
    result = FetchResult(
        candles, *bars.selectExpr("count_if(valid)", "count_if(NOT valid)").first()
    )
    logger.info(
        "%s published %d candles and skipped %d bars",
        producer,
        result.published,
        result.skipped,
    )
    return result
