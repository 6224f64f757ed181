SELECT symbol, sum(copies)::BIGINT AS row_count, sum(ticks)::BIGINT AS tick_count, count(*) AS id_count,
       count(*) FILTER (ticks > 1) AS shared_ids, max(ticks) AS max_ticks_per_id,
       (tick_count - id_count) / tick_count AS lost_share
FROM (
    SELECT symbol, {{event_id}} AS id, count(*) AS copies, count(DISTINCT (ts, price, volume)) AS ticks
    FROM market_ticks GROUP BY ALL
)
GROUP BY symbol
