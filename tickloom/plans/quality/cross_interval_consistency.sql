WITH candles AS {{current_candles}},
rolled AS (
    SELECT five.ingest_seq, count(m.ts) AS minute_count, arg_min(m.open, m.ts) AS open, max(m.high) AS high,
           min(m.low) AS low, arg_max(m.close, m.ts) AS close, sum(m.volume) AS volume
    FROM candles five
    LEFT JOIN candles m ON m.symbol = five.symbol AND m.source = five.source AND m.bar_interval = '1m'
                       AND m.ts >= five.ts AND m.ts < five.ts + INTERVAL 5 MINUTE
    WHERE five.bar_interval = '5m'
    GROUP BY five.ingest_seq
)
SELECT symbol, source, ts, minute_count,
       CASE WHEN minute_count < 5 THEN 'incomplete' WHEN {{sides_agree}}
           THEN 'consistent' ELSE 'inconsistent' END AS verdict
FROM candles a JOIN rolled b USING (ingest_seq)
