"""Simulate candle builder restarts at given times and capture the candles it would have published."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, literal
from tickloom.functions.times import in_range
from tickloom.market import ALLOWED_LATENESS_SECONDS, TICK_TOPIC
from tickloom.schemas import OHLCV_FIELDS
from tickloom.sources.store import Store
from tickloom.sources.topics import FULL_BACKLOG
from tickloom.streaming.candle_builder import build_closed_candles
from tickloom.streaming.service import MicroBatch, RunProgress, StreamingService

DRILL_CANDLE_SCHEMA = {
    "symbol": "string",
    "ts": "timestamp",
    **OHLCV_FIELDS,
    "tick_count": "bigint",
    "run_number": "int",
}


class DrillResult(NamedTuple):
    """The published 1-minute candles, tagged by run number, and each run's input and late row counts."""

    candles: DataFrame
    runs: list[RunProgress]


def run_restart_drill(
    messages: DataFrame,
    restart_times: Sequence[datetime],
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DrillResult:
    """Replay a recorded message log through the candle builder in a scratch store, restarting at each given time."""
    store = Store.scratch(messages.sparkSession)
    candle_log = store.log("drill_candles", DRILL_CANDLE_SCHEMA)
    tick_messages = messages.filter(f"topic = {literal(TICK_TOPIC)}")

    def append_batch(run_number: int, batch: MicroBatch) -> None:
        candle_log.append(
            batch.rows.withColumns(exprs(run_number=literal(run_number))),
            batch.retry_since,
        )

    candles = build_closed_candles(
        store.topics.stream(TICK_TOPIC, subscription=FULL_BACKLOG),
        ["1m"],
        lateness_seconds,
    )
    runs = []
    for run_number, (start, end) in enumerate(
        pairwise([None, *sorted(restart_times), None]), start=1
    ):
        store.topics.publish(
            tick_messages.filter(in_range("published_at", start, end)), "recording"
        )
        runs.append(
            StreamingService(
                "candle_builder",
                candles,
                partial(append_batch, run_number),
                store.checkpoints,
            ).drain()
        )
    return DrillResult(candle_log.read().select(*DRILL_CANDLE_SCHEMA), runs)
