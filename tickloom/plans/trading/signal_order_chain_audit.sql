SELECT order_id, o.symbol, o.strategy, o.ts AS submitted_at, event_id AS signal_id,
       (epoch_us(o.ts) - epoch_us(s.ts)) / 1e6 AS delay_seconds,
       CASE WHEN event_id IS NOT NULL THEN 'backed' WHEN o.strategy = '' THEN 'manual' ELSE 'unbacked' END AS verdict
FROM (SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, ingest_seq) = 1) o
LEFT JOIN market_signals s
    ON s.symbol = o.symbol AND s.strategy = o.strategy AND signal = side AND s.ts BETWEEN o.ts - INTERVAL 60 SECOND
        AND o.ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.ts DESC, event_id DESC) = 1
