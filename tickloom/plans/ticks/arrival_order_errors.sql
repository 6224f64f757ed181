SELECT symbol, date_trunc('minute', t.ts) AS ts,
       first(price ORDER BY t.ts, ingestion_timestamp, price) AS event_open,
       last(price ORDER BY t.ts, ingestion_timestamp, price) AS event_close,
       first(price ORDER BY ingestion_timestamp, t.ts, price) AS arrival_open,
       last(price ORDER BY ingestion_timestamp, t.ts, price) AS arrival_close,
       greatest(abs(event_open - arrival_open), abs(event_close - arrival_close)) > 1e-2 + 1e-9 AS beyond_tolerance
FROM market_ticks t
GROUP BY 1, 2
HAVING event_open <> arrival_open OR event_close <> arrival_close
