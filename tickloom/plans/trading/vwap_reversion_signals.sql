WITH states AS (
    SELECT *, sum(volume) OVER today AS traded, sum((high + low + close) / 3 * volume) OVER today / traded AS vwap,
           CASE WHEN traded <= 0 THEN NULL WHEN close < 0.995 * vwap - 1e-9 THEN 'BUY'
                WHEN close > 1.005 * vwap + 1e-9 THEN 'SELL' END AS state
    FROM {{trusted_minutes}}
    WINDOW today AS (PARTITION BY symbol, ts::DATE ORDER BY ts)
),
decided AS (
    SELECT *, close - vwap AS move, nullif(state, lag(state) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts)) AS signal
        FROM states
)
SELECT * FROM {{as_signals vwap_reversion}}
