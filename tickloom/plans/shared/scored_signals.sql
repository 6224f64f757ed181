SELECT s.event_id, strategy, confidence, s.ts, b.ts AS entry_ts, open AS entry_price, exit_price,
       if(open > 0, (exit_price - open) / open * if(signal = 'BUY', 1, -1), NULL) AS forward_return
FROM (SELECT DISTINCT * FROM market_signals WHERE signal IN ('BUY', 'SELL')) s
ASOF LEFT JOIN (SELECT *, lead(close, 4) OVER (PARTITION BY symbol ORDER BY ts) AS exit_price
    FROM {{trusted_minutes}}) b
    ON s.symbol = b.symbol AND s.ts <= b.ts
