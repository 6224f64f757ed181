"""Run a streaming query, either until it is stopped or once over all available data."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.sql import exprs, literal
from tickloom.session import is_local, scoped_settings
from tickloom.sources import files
from tickloom.sources.datasets import KeyedTable

logger = logging.getLogger(__name__)

FLUSH_SECONDS = 10
COMPACT_EVERY_BATCHES = 360
WARNINGS_OBSERVATION = "warnings"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

# Safety margin for storage whose file modification times are coarse or come from different clocks.
CLOCK_SKEW_MARGIN = timedelta(minutes=5)


class MicroBatch(NamedTuple):
    """A micro-batch. ``retry_since`` is set if a previous attempt may have already written output."""

    rows: DataFrame
    number: int
    retry_since: datetime | None


class RunProgress(NamedTuple):
    """Row counts for a run. ``late_rows`` is counted after partial aggregation, so it is a lower bound."""

    input_rows: int
    late_rows: int


@dataclass(frozen=True)
class StreamingService:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    Non-zero metrics observed under the name ``WARNINGS_OBSERVATION`` are logged as warnings.
    """

    name: str
    rows: DataFrame
    handle: Callable[[MicroBatch], None]
    checkpoints: str
    output_mode: str = "append"

    def drain(self) -> RunProgress:
        """Process everything that has arrived since the last run, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self._report(query, set())

    def serve(self, stop_event: Event, flush_seconds: int = FLUSH_SECONDS) -> None:
        """Trigger a micro-batch every ``flush_seconds`` until ``stop_event`` is set, then drain the remaining input."""
        query = self._start(processingTime=f"{flush_seconds} seconds")
        reported_batches: set[tuple[int, str]] = set()
        try:
            while not stop_event.is_set() and not query.awaitTermination(1):
                self._report(query, reported_batches)
            _await_running_batch(query)
            self._report(query, reported_batches)
        finally:
            query.stop()
        self.drain()

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        spark = self.rows.sparkSession
        checkpoint_path = f"{self.checkpoints}/{self.name}"
        offset_log_times = {
            entry.name: entry.modified_at
            for entry in files.glob_entries(spark, f"{checkpoint_path}/offsets/*")
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            first_planned_at = offset_log_times.get(str(batch_id))
            self.handle(
                MicroBatch(
                    batch_df,
                    batch_id,
                    first_planned_at and first_planned_at - CLOCK_SKEW_MARGIN,
                )
            )

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        with scoped_settings(spark, _get_stream_settings(spark)):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger_options)
                .start()
            )

    def _report(
        self, query: StreamingQuery, reported_batches: set[tuple[int, str]]
    ) -> RunProgress:
        """Log and return the progress of batches not yet in ``reported_batches``, updating that set in place."""
        recent_batches = {
            (batch.batchId, batch.timestamp): batch for batch in query.recentProgress
        }
        new_batches = [
            batch
            for key, batch in recent_batches.items()
            if key not in reported_batches
        ]
        reported_batches.clear()
        reported_batches.update(recent_batches)
        progress = RunProgress(
            input_rows=sum(batch.numInputRows for batch in new_batches),
            late_rows=sum(
                state.numRowsDroppedByWatermark
                for batch in new_batches
                for state in batch.stateOperators
            ),
        )
        if progress.input_rows:
            logger.info("%s read %d rows", self.name, progress.input_rows)
        if progress.late_rows:
            logger.warning(
                "%s dropped at least %d late rows", self.name, progress.late_rows
            )
        for warning_counts in filter(
            None,
            (batch.observedMetrics.get(WARNINGS_OBSERVATION) for batch in new_batches),
        ):
            for metric_name, count in warning_counts.asDict().items():
                if count:
                    logger.warning(
                        "%s saw %d %s", self.name, count, metric_name.replace("_", " ")
                    )
        return progress


def upsert_batch(table: KeyedTable, batch: MicroBatch) -> None:
    """Idempotently upsert a batch's rows into the table, using the batch number as their revision.

    The table is compacted periodically. Larger tables accumulate more files before compaction, which keeps the
    amortized cost per batch constant.
    """
    table.upsert(batch.rows.withColumns(exprs(revision=literal(batch.number))))
    if (batch.number + 1) % COMPACT_EVERY_BATCHES == 0 and table.is_fragmented():
        table.compact()


def _await_running_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch to finish. Stopping the query would cancel it, which is safe but wasteful."""

    def get_last_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress.timestamp

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        time.sleep(0.05)


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for a streaming query.

    On a cluster, the state store defaults to RocksDB so that state can grow beyond the heap. In local mode,
    shuffle partitions are capped at the core count because a stream keeps one state store per partition.
    RocksDB row count tracking is off by default, since it requires a lookup before every write and delete.
    """
    row_tracking_settings = {
        TRACK_STATE_ROWS_SETTING: spark.conf.get(TRACK_STATE_ROWS_SETTING, "false")
    }
    if not is_local(spark):
        return {
            **row_tracking_settings,
            STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, ROCKSDB_PROVIDER),
        }
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        **row_tracking_settings,
        "spark.sql.shuffle.partitions": str(
            min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        ),
    }
