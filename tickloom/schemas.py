"""Explicit schemas for the input tables. The library never uses schema inference."""

from collections.abc import Mapping

Schema = Mapping[str, str]

OHLCV_FIELDS: Schema = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
}

FEED_FRAMES: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

MESSAGES: Schema = {
    "message_id": "bigint",
    "topic": "string",
    "message_key": "string",
    "payload": "string",
    "published_at": "timestamp",
}

VENDOR_BARS: Schema = {
    "bar_id": "bigint",
    "symbol": "string",
    "bar_interval": "string",
    "bar_time": "string",
    **OHLCV_FIELDS,
    "fetched_at": "timestamp",
}

WATCHLISTS: Schema = {"list_name": "string", "symbol": "string"}

BACKFILL_REQUESTS: Schema = {
    "request_id": "bigint",
    "symbols_param": "string",
    "symbols_variable": "string",
    "symbols_default": "string",
    "bar_interval": "string",
    "start_date": "string",
    "end_date": "string",
    "requested_at": "timestamp",
}

TICKS: Schema = {
    "event_id": "string",
    "symbol": "string",
    "ts": "timestamp",
    "ingestion_timestamp": "timestamp",
    "price": "double",
    "volume": "double",
    "bid": "double",
    "ask": "double",
    "source": "string",
}

CANDLES: Schema = {
    "event_id": "string",
    "symbol": "string",
    "bar_interval": "string",
    "ts": "timestamp",
    **OHLCV_FIELDS,
    "source": "string",
    "created_at": "timestamp",
    "reconciliation_status": "string",
}

CANDLE_VERSIONS: Schema = {**CANDLES, "ingest_seq": "bigint"}

FEATURES: Schema = {
    "symbol": "string",
    "ts": "timestamp",
    "bar_interval": "string",
    "feature_name": "string",
    "feature_value": "double",
    "computed_at": "timestamp",
}

SIGNALS: Schema = {
    "event_id": "string",
    "symbol": "string",
    "ts": "timestamp",
    "strategy": "string",
    "signal": "string",
    "confidence": "double",
    "price": "double",
    "features": "string",
    "created_at": "timestamp",
}

ORDERS: Schema = {
    "ingest_seq": "bigint",
    "order_id": "string",
    "symbol": "string",
    "ts": "timestamp",
    "side": "string",
    "quantity": "double",
    "order_type": "string",
    "limit_price": "double",
    "status": "string",
    "strategy": "string",
}

TRADES: Schema = {
    "trade_id": "string",
    "order_id": "string",
    "symbol": "string",
    "ts": "timestamp",
    "side": "string",
    "quantity": "double",
    "price": "double",
    "commission": "double",
}

POSITIONS: Schema = {
    "ingest_seq": "bigint",
    "symbol": "string",
    "quantity": "double",
    "average_entry_price": "double",
    "current_price": "double",
    "unrealized_pnl": "double",
    "updated_at": "timestamp",
}

ACCOUNTS: Schema = {
    "account_id": "bigint",
    "symbols": "array<string>",
    "capital": "double",
    "order_fraction": "double",
    "max_position_value": "double",
    "max_exposure": "double",
    "max_daily_loss": "double",
    "max_open_positions": "bigint",
    "max_daily_orders": "bigint",
    "cooldown_seconds": "bigint",
}

TABLES: Mapping[str, Schema] = {
    "feed_messages": FEED_FRAMES,
    "topic_messages": MESSAGES,
    "fetched_bars": VENDOR_BARS,
    "watchlists": WATCHLISTS,
    "backfill_requests": BACKFILL_REQUESTS,
    "market_ticks": TICKS,
    "market_candles": CANDLE_VERSIONS,
    "market_features": FEATURES,
    "market_signals": SIGNALS,
    "market_orders": ORDERS,
    "market_trades": TRADES,
    "market_positions": POSITIONS,
    "account_limits": ACCOUNTS,
}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
