"""Streaming services that deduplicate records from at-least-once sources."""

from functools import partial

from pyspark.sql import DataFrame

from tickloom.functions.sql import EPOCH, exprs, aliased_columns, is_in
from tickloom.functions.times import MICROS_PER_HOUR, slot
from tickloom.market import SIDES, TICK_DEDUP_KEY
from tickloom.messages.decoding import decode_priced_ticks
from tickloom.operators.reuse import cached
from tickloom.schemas import TICKS
from tickloom.sources.datasets import Dataset, KeyedTable
from tickloom.sources.store import Store
from tickloom.streaming.service import MicroBatch, StreamingService, upsert_batch
from tickloom.trading.records import COMMISSION, signed_by_side

SALT_BUCKETS = 32


def passed_ticks(store: Store) -> Dataset:
    """Return the output dataset of ``tick_deduplicator``, partitioned by event-time hour."""
    schema = {column: TICKS[column] for column in TICK_DEDUP_KEY}
    partition_exprs = {"epoch_hour": slot("ts", MICROS_PER_HOUR)}
    path = f"{store.root}/tables/passed_ticks"
    sort_columns = ("symbol", "ts")
    return Dataset(
        store.spark,
        path,
        schema,
        partition_exprs,
        sort_columns,
        identity=TICK_DEDUP_KEY,
        time_column="ts",
    )


def tick_deduplicator(store: Store, messages: DataFrame) -> StreamingService:
    """Write each distinct tick exactly once, regardless of how late it or its duplicates arrive.

    Duplicates share an event time, so each batch is checked against the matching hourly output partitions.
    The output dataset is the only state: executors keep none, and replaying a batch is idempotent.
    """

    def append_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as ticks:
            passed_ticks(store).append(ticks, retry_since=EPOCH)

    return StreamingService(
        "tick_deduplicator",
        decode_priced_ticks(messages).select(*TICK_DEDUP_KEY),
        append_batch,
        store.checkpoints,
    )


def holdings(store: Store) -> KeyedTable:
    """Return the table maintained by ``portfolio_keeper``."""
    schema = {
        "symbol": "string",
        "trade_count": "bigint",
        "net_quantity": "double",
        "commission": "double",
        "cash_flow": "double",
        "last_trade_ts": "timestamp",
    }
    return store.table("holdings", schema, ["symbol"])


def portfolio_keeper(store: Store, trades: DataFrame) -> StreamingService:
    """Maintain holdings and cash per symbol. Trade ids never expire from state, so late duplicates are always dropped."""
    fills = _deduplicate_with_salt(trades.filter(is_in("side", SIDES)), "trade_id")
    totals = fills.groupBy("symbol").agg(
        *aliased_columns(
            trade_count="count(*)",
            net_quantity=f"sum({signed_by_side('quantity')})",
            commission=f"sum({COMMISSION})",
            cash_flow=f"-sum({signed_by_side('quantity * price')} + {COMMISSION})",
            last_trade_ts="max(ts)",
        )
    )
    return StreamingService(
        "portfolio_keeper",
        totals,
        partial(upsert_batch, holdings(store)),
        store.checkpoints,
        "update",
    )


def _deduplicate_with_salt(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate within salt buckets and then across them, so a hot key does not overload one task."""
    salted = df.withColumns(exprs(lane=f"pmod(spark_partition_id(), {SALT_BUCKETS})"))
    return salted.dropDuplicates([key, "lane"]).drop("lane").dropDuplicates([key])
