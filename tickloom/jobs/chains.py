"""End-to-end pipelines that start from raw vendor data."""

import math
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.candles.building import build_candles
from tickloom.candles.reads import IS_RECONCILED, filter_by_intervals
from tickloom.candles.vendor import get_final_bars
from tickloom.features.serving import get_latest_feature_vectors
from tickloom.functions.sql import EPOCH, exprs, literal, aliased_columns
from tickloom.functions.times import MICROS_PER_MINUTE, floor_time, add_micros
from tickloom.jobs.analytics import run_hourly_analytics
from tickloom.jobs.reconciling import ReconciliationResult, reconcile_versions
from tickloom.market import (
    BAR_KEY,
    CALCULATED_TOPIC,
    INTERVAL_MINUTES,
    LIVE_INTERVALS,
    OFFICIAL_TOPIC,
    TICK_TOPIC,
)
from tickloom.messages.encoding import (
    encode_invalid_bar_messages,
    encode_error_messages,
)
from tickloom.messages.feed import extract_ticks, dead_letters, read_frames
from tickloom.operators.reuse import broadcast_if_small, cached, materialize
from tickloom.session import use_small_partitions
from tickloom.sources.folders import conform_to_schema
from tickloom.sources.store import Store
from tickloom.sources.topics import FULL_BACKLOG
from tickloom.streaming.archives import candle_archiver
from tickloom.streaming.candle_builder import candle_builder
from tickloom.streaming.ingestion import bar_ingestor, tick_ingestor
from tickloom.streaming.service import MicroBatch, StreamingService

# Every live candle falls within a single epoch-aligned window of this length.
REBUILD_WINDOW_MICROS = (
    math.lcm(*(INTERVAL_MINUTES[interval] for interval in LIVE_INTERVALS))
    * MICROS_PER_MINUTE
)


def publish_dead_letters(store: Store, frames: DataFrame) -> DataFrame:
    """Publish the rejected frames of a recorded feed to the error topic, and return them."""
    rejected_frames = materialize(dead_letters(read_frames(frames)))
    store.topics.publish(
        encode_error_messages(rejected_frames), "dead_letters", retry_since=EPOCH
    )
    return rejected_frames


def load_and_reconcile(
    store: Store, frames: DataFrame, vendor_bars: DataFrame, now: datetime
) -> ReconciliationResult:
    """Load a recorded feed's ticks and errors, build its candles and reconcile them with the vendor's bars.

    This is the batch path, so late ticks are never dropped. Affected candles are rebuilt from all stored ticks,
    and only affected bars are reconciled. Reruns do not duplicate ticks or errors. If the vendor's latest response
    for a bar is invalid, it supersedes valid responses in the same load, but not a candle stored by an earlier load.
    """
    writer = "batch_load"
    with use_small_partitions(store.spark):
        parsed_frames = materialize(
            read_frames(frames).withColumns(
                exprs(payload="if(reason IS NULL, NULL, payload)")
            )
        )
        bars = materialize(
            get_final_bars(filter_by_intervals(vendor_bars, LIVE_INTERVALS))
        )
        ticks = conform_to_schema(extract_ticks(parsed_frames), store.ticks.schema)
        new_ticks = combined_ticks = store.ticks.missing(ticks, EPOCH)
        if store.ticks.exists():
            new_ticks = materialize(new_ticks)
            combined_ticks = new_ticks.unionByName(
                _read_ticks_in_affected_candles(store, ticks)
            )

        calculated_candles = build_candles(
            combined_ticks, LIVE_INTERVALS, ("ts", "message_id")
        )
        schema = store.candles.version_log().schema
        candles = materialize(
            conform_to_schema(
                calculated_candles.withColumns(
                    exprs(created_at=literal(now), revision="tick_count")
                ),
                schema,
            ).union(
                conform_to_schema(
                    bars.filter("valid").withColumns(exprs(revision="bar_id")), schema
                )
            )
        )
    versions = (
        candles.union(store.candles.versions_of(candles.select(*BAR_KEY)))
        if store.candles.exists()
        else candles
    )
    if not (parsed_frames.isEmpty() and bars.isEmpty()):
        errors = encode_error_messages(dead_letters(parsed_frames)).union(
            encode_invalid_bar_messages(bars)
        )
        store.topics.publish(errors, writer, retry_since=EPOCH)
        store.ticks.append(new_ticks, materialized=True)
        store.candles.upsert(candles, writer, materialized=True)
    return reconcile_versions(store, versions, now, writer)


def reconcile_arrivals(store: Store, now: datetime) -> None:
    """Incrementally reconcile the bars that received an official or calculated version since the last call.

    They are processed in a single micro-batch, because each batch reads all stored versions for the times it covers.
    """
    job_name = "reconcile_arrivals"

    def reconcile_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as affected_keys:
            reconcile_versions(
                store, store.candles.versions_of(affected_keys), now, job_name
            )

    new_versions = filter_by_intervals(
        store.candles.stream(files_per_batch=None), LIVE_INTERVALS
    ).filter(f"NOT {IS_RECONCILED}")
    StreamingService(
        job_name, new_versions.select(*BAR_KEY), reconcile_batch, store.checkpoints
    ).drain()


def catch_up(
    store: Store,
    frames: DataFrame,
    vendor_bars: DataFrame,
    symbols: DataFrame,
    now: datetime,
) -> DataFrame:
    """Process the frame and bar streams end to end, and return each symbol's quality status and feature vector.

    The streaming stages resume from their checkpoints and the downstream stages are safe to rerun, so after
    an interruption at any point, calling this again with the same store completes the run.

    The archiver processes its backlog in a single batch. Every batch adds a file to nearly every lake partition,
    so with fixed-size batches the file count would grow quadratically with the backlog.
    """
    tick_ingestor(store, frames).drain()
    bar_ingestor(store, filter_by_intervals(vendor_bars, LIVE_INTERVALS)).drain()
    candle_builder(
        store, store.topics.stream(TICK_TOPIC, subscription=FULL_BACKLOG)
    ).drain()
    candle_archiver(
        store,
        store.topics.stream(
            OFFICIAL_TOPIC, CALCULATED_TOPIC, subscription=FULL_BACKLOG
        ),
    ).drain()
    reconcile_arrivals(store, now)
    summary = run_hourly_analytics(store, store.candles.versions(), symbols, now)
    feature_vectors = get_latest_feature_vectors(
        filter_by_intervals(store.features.read(), ["1m"]).filter(
            f"computed_at = {literal(now)}"
        )
    )
    return summary.join(feature_vectors.drop("bar_interval"), "symbol", "left")


def _read_ticks_in_affected_candles(store: Store, ticks: DataFrame) -> DataFrame:
    """Read the stored ticks that share a symbol and rebuild window with any of the given ticks."""
    window_start = floor_time("ts", REBUILD_WINDOW_MICROS)
    windows = broadcast_if_small(
        ticks.select("symbol", *aliased_columns(window=window_start)).distinct()
    )
    bounds = windows.select(
        *aliased_columns(
            ts=f"explode(array(window, {add_micros('window', REBUILD_WINDOW_MICROS - 1)}))"
        )
    )
    candidate_ticks = store.ticks.around(bounds).withColumns(exprs(window=window_start))
    return candidate_ticks.join(windows, ["symbol", "window"], "left_semi").select(
        *ticks.columns
    )
