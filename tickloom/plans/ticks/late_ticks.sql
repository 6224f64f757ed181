SELECT symbol, ts, ingestion_timestamp, price,
       max(ts) OVER (PARTITION BY symbol ORDER BY epoch_us(ingestion_timestamp)
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
       (epoch_us(newest_seen) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM market_ticks
QUALIFY behind_seconds > 10
