WITH decided AS (
    SELECT *, close - max(high) OVER earlier AS above, min(low) OVER earlier - close AS below,
        greatest(above, below) AS move,
           CASE WHEN place <= 20 THEN NULL WHEN above > 0 THEN 'BUY' WHEN below > 0 THEN 'SELL' END AS signal
    FROM {{trusted_minutes}}
    WINDOW earlier AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM {{as_signals momentum_breakout}}
