SELECT symbol, bar_interval, source, sum(inserts)::BIGINT AS row_count, count(*) AS key_count,
    row_count - key_count AS duplicates,
       count(*) FILTER (contents > 1) AS revised_keys, count(*) FILTER (newest_contents > 1) AS ambiguous_keys,
       duplicates = 0 AS passed
FROM (
    SELECT symbol, bar_interval, source, ts, count(*) AS inserts, count(DISTINCT content) AS contents,
           count(DISTINCT content) FILTER (newest) AS newest_contents
    FROM (
        SELECT *, [open, high, low, close, volume] AS content,
               created_at = max(created_at) OVER (PARTITION BY symbol, bar_interval, source, ts) AS newest
        FROM market_candles
    )
    GROUP BY ALL
)
GROUP BY 1, 2, 3
