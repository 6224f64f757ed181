-- The deciding positive price of each symbol and instant.
SELECT symbol, ts, last(price ORDER BY ingestion_timestamp, price) AS price FROM market_ticks
    WHERE price > 0 GROUP BY symbol, ts
