WITH ranges AS (
    SELECT *, unnest(list_distinct(symbols)) AS symbol,
           86400000000 * CASE WHEN bar_interval IN ('5m', '15m', '30m') THEN 30 WHEN bar_interval = '1h' THEN 300
                              WHEN bar_interval = '1d' THEN 3650 ELSE 7 END AS step
    FROM {{requests}} WHERE range_end > range_start
),
chunks AS (
    SELECT request_id, symbol, make_timestamptz(micros) AS chunk_start,
           least(make_timestamptz(micros + step), range_end) AS chunk_end, bar_interval
    FROM (SELECT *, unnest(range(epoch_us(range_start), epoch_us(range_end), step)) AS micros FROM ranges)
)
SELECT *, (SELECT count(DISTINCT ts) FROM {{normalized_bars}} b
           WHERE b.symbol = c.symbol AND b.bar_interval = c.bar_interval AND ts >= chunk_start
               AND ts < chunk_end) AS bar_count
FROM chunks c
