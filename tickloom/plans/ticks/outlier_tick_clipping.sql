WITH RECURSIVE passes AS (
    SELECT symbol, ts, ingestion_timestamp, price, 0 AS clip_round, false AS removed FROM market_ticks
    UNION ALL
    SELECT symbol, ts, ingestion_timestamp, price, clip_round + 1,
           abs(price - avg(price) OVER peers) > 4 * stddev_pop(price) OVER peers + 1e-2
    FROM passes
    WHERE NOT removed AND clip_round < 10
    WINDOW peers AS (PARTITION BY symbol, date_trunc('hour', ts))
)
SELECT * EXCLUDE (removed) FROM passes WHERE removed
