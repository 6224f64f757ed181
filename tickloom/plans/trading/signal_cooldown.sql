WITH RECURSIVE signals AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, strategy ORDER BY ts, event_id) AS place
    FROM (SELECT DISTINCT event_id, symbol, strategy, ts FROM market_signals WHERE signal IN ('BUY', 'SELL'))
),
walk AS (
    SELECT *, true AS accepted, event_id AS last_id, ts AS last_ts FROM signals WHERE place = 1
    UNION ALL
    SELECT s.*, s.ts >= last_ts + INTERVAL 300 SECOND AS waited, if(waited, s.event_id, last_id),
        if(waited, s.ts, last_ts)
    FROM walk w JOIN signals s ON s.symbol = w.symbol AND s.strategy = w.strategy AND s.place = w.place + 1
)
SELECT event_id, symbol, strategy, ts, accepted, if(accepted, NULL, last_id) AS blocked_by FROM walk
