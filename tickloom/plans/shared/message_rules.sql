-- Per message format: each field, whether it must be present, its JSON type and its rule.
SELECT * FROM (VALUES
    ('tick', ['event_id', 'source'], true, 'text', 'length', '(?s).+'),
    ('tick', ['symbol'], true, 'text', 'pattern', '[A-Z0-9.-]+'),
    ('tick', ['timestamp', 'ingestion_timestamp'], true, 'time', NULL, NULL),
    ('tick', ['price'], true, 'number', 'range', NULL),
    ('tick', ['volume', 'bid', 'ask'], false, 'number or null', 'range', NULL),
    ('candle', ['event_id'], true, 'text', 'length', '(?s).+'),
    ('candle', ['symbol'], true, 'text', 'pattern', '[A-Z0-9.-]+'),
    ('candle', ['interval'], true, 'text', 'enum', '1m|5m|15m|30m|1h|1d'),
    ('candle', ['timestamp', 'created_at'], true, 'time', NULL, NULL),
    ('candle', ['open', 'high', 'low', 'close', 'volume'], true, 'number', 'range', NULL),
    ('candle', ['source'], true, 'text', 'enum', 'yahoo_finance|spark_streaming|reconciled'),
    ('candle', ['reconciliation_status'], false, 'text', 'enum', 'matched|corrected|calculated_only|raw_only'),
    ('signal', ['event_id', 'strategy'], true, 'text', 'length', '(?s).+'),
    ('signal', ['symbol'], true, 'text', 'pattern', '[A-Z0-9.-]+'),
    ('signal', ['timestamp'], true, 'time', NULL, NULL),
    ('signal', ['signal'], true, 'text', 'enum', 'BUY|SELL|HOLD'),
    ('signal', ['confidence', 'price'], true, 'number', 'range', NULL),
    ('signal', ['features'], false, 'object', NULL, NULL),
    ('signal', ['expected_holding_period'], false, 'text', NULL, NULL),
    ('order', ['order_id'], true, 'text', 'length', '(?s).+'),
    ('order', ['symbol'], true, 'text', 'pattern', '[A-Z0-9.-]+'),
    ('order', ['timestamp'], true, 'time', NULL, NULL),
    ('order', ['side'], true, 'text', 'enum', 'BUY|SELL'),
    ('order', ['quantity'], true, 'number', 'range', NULL),
    ('order', ['order_type'], true, 'text', 'enum', 'MARKET|LIMIT|STOP'),
    ('order', ['status'], true, 'text', 'enum', 'PENDING|FILLED|CANCELLED|REJECTED'),
    ('order', ['limit_price'], false, 'number or null', 'range', NULL),
    ('order', ['strategy'], false, 'text', NULL, NULL),
    ('trade', ['trade_id', 'order_id'], true, 'text', 'length', '(?s).+'),
    ('trade', ['symbol'], true, 'text', 'pattern', '[A-Z0-9.-]+'),
    ('trade', ['timestamp'], true, 'time', NULL, NULL),
    ('trade', ['side'], true, 'text', 'enum', 'BUY|SELL'),
    ('trade', ['quantity', 'price'], true, 'number', 'range', NULL),
    ('trade', ['commission'], false, 'number or null', 'range', NULL),
    ('position', ['symbol'], true, 'text', 'pattern', '[A-Z0-9.-]+'),
    ('position', ['quantity', 'unrealized_pnl'], true, 'number', NULL, NULL),
    ('position', ['average_entry_price', 'current_price'], true, 'number', 'range', NULL),
    ('position', ['updated_at'], true, 'time', NULL, NULL)
) rules(format, fields, required, kind, rule, pattern)
