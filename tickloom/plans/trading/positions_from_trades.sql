WITH RECURSIVE fills AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, trade_id) AS place FROM {{executions}}
        WHERE quantity > 0
),
ledger AS (
    SELECT DISTINCT symbol, 0::BIGINT AS place, 0::DOUBLE AS held, 0::DOUBLE AS average, 0::DOUBLE AS realized
        FROM fills
    UNION ALL
    SELECT f.symbol, f.place, if(abs(held + bought) <= 1e-9, 0, held + bought) AS remaining,
           CASE WHEN remaining = 0 THEN 0
                WHEN held * bought >= 0 THEN (held * average + bought * price) / remaining
                WHEN held * remaining > 0 THEN average ELSE price END,
           realized - fee + if(held * bought < 0, least(abs(held), quantity) * (price - average) * sign(held), 0)
    FROM ledger l JOIN fills f ON f.symbol = l.symbol AND f.place = l.place + 1
)
SELECT trade_id, symbol, ts, held AS position_quantity, average AS average_entry_price, realized AS realized_pnl
FROM fills JOIN ledger USING (symbol, place)
