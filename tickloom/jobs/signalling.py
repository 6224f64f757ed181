"""Jobs that publish signals and orders, and train the baseline model."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.candles.reads import get_trusted_minute_bars
from tickloom.functions.sql import exprs, literal
from tickloom.market import ORDER_TOPIC, SIGNAL_TOPIC
from tickloom.messages.encoding import encode, encode_quarantine_messages
from tickloom.messages.formats import (
    ORDER,
    SIGNAL_FORMAT,
    MessageFormat,
    conforms_to_format,
)
from tickloom.operators.reuse import materialize
from tickloom.schemas import to_ddl
from tickloom.sources.store import Store
from tickloom.trading import model
from tickloom.trading.risk import RiskLimits, check_orders
from tickloom.trading.strategies import STRATEGIES


def publish_signals(store: Store, candles: DataFrame, strategy: str) -> DataFrame:
    """Run one of ``STRATEGIES`` over the trusted 1-minute bars, and publish and return its valid signals."""
    signals = STRATEGIES[strategy](get_trusted_minute_bars(candles))
    return (
        _publish_valid(store, signals, SIGNAL_FORMAT, SIGNAL_TOPIC, strategy)
        .filter("valid")
        .drop("valid")
    )


def publish_orders(
    store: Store,
    signals: DataFrame,
    positions: DataFrame,
    trades: DataFrame,
    candles: DataFrame,
    limits: RiskLimits,
) -> DataFrame:
    """Apply the risk rules to the signals, publish the orders, and upsert each decision with its reason."""
    orders = check_orders(
        signals, positions, trades, get_trusted_minute_bars(candles), limits
    )
    decisions = _publish_valid(store, orders, ORDER, ORDER_TOPIC, "risk").drop("valid")
    store.table("risk_decisions", dict(decisions.dtypes), ["order_id"], "ts").upsert(
        decisions
    )
    return decisions


def train_model(
    store: Store,
    examples: DataFrame,
    validation_start: datetime,
    training_cutoff: datetime,
) -> str:
    """Train the baseline model and save it with its settings and validation loss. Returns the model path."""
    path = f"{store.root}/models/next_bar_direction/{training_cutoff:%Y%m%d}-{uuid.uuid4().hex[:12]}"
    model.train(examples, validation_start, training_cutoff).write.json(path)
    return path


def load_model(store: Store, path: str) -> DataFrame:
    """Load a model saved by ``train_model``."""
    return store.spark.read.schema(to_ddl(model.MODEL_SCHEMA)).json(path)


def _publish_valid(
    store: Store,
    records: DataFrame,
    message_format: MessageFormat,
    topic: str,
    producer: str,
) -> DataFrame:
    """Publish records that conform to the format and quarantine the rest. Returns all records with a ``valid`` flag."""
    validated = materialize(
        records.withColumns(
            exprs(valid=conforms_to_format(message_format, records.columns))
        )
    )
    quarantine_messages = encode_quarantine_messages(
        validated.filter("NOT valid"),
        message_format,
        f"the record is not fit for {topic}",
    )
    store.topics.publish(
        encode(validated.filter("valid"), message_format, literal(topic)).unionByName(
            quarantine_messages
        ),
        producer,
    )
    return validated
