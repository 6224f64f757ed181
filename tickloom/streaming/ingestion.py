"""Streaming services that ingest vendor data and publish it to topics."""

from pyspark.sql import DataFrame

from tickloom.candles.vendor import normalized_bars
from tickloom.messages.encoding import encode_bar_messages
from tickloom.messages.feed import encode_feed_messages, read_frames
from tickloom.sources.store import Store
from tickloom.streaming.service import MicroBatch, StreamingService


def tick_ingestor(store: Store, frames: DataFrame) -> StreamingService:
    """Parse feed frames, publishing ticks to the tick topic and invalid frames to the error topic."""
    name = "tick_ingestor"

    def publish_batch(batch: MicroBatch) -> None:
        store.topics.publish(
            encode_feed_messages(read_frames(batch.rows)), name, batch.retry_since
        )

    return StreamingService(name, frames, publish_batch, store.checkpoints)


def bar_ingestor(store: Store, fetched: DataFrame) -> StreamingService:
    """Publish each valid vendor bar as an official candle, and route invalid bars to the error topic.

    Candles are versioned by fetch time, so the latest valid bar takes precedence regardless of batch boundaries.
    """
    name = "bar_ingestor"

    def publish_batch(batch: MicroBatch) -> None:
        store.topics.publish(
            encode_bar_messages(normalized_bars(batch.rows)), name, batch.retry_since
        )

    return StreamingService(name, fetched, publish_batch, store.checkpoints)
