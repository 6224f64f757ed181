WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS place, count(*) OVER (PARTITION BY symbol) AS total
    FROM {{current_candles}}
    WHERE source = 'reconciled' AND bar_interval = '1m' AND least(open, high, low, close) > 0
),
entries AS (
    SELECT s.*, b.place AS entry_place, b.ts AS entry_ts, b.open AS entry_price, if(signal = 'BUY', 1, -1) AS way,
           b.open * (1 - way * 0.005) AS stop, b.open * (1 + way * 0.01) AS target,
           row_number() OVER (PARTITION BY s.symbol, strategy ORDER BY s.ts, s.event_id) AS turn
    FROM (SELECT DISTINCT event_id, symbol, strategy, signal, ts FROM market_signals WHERE signal IN ('BUY', 'SELL')) s
    ASOF JOIN bars b ON b.symbol = s.symbol AND s.ts <= b.ts
),
outcomes AS MATERIALIZED (
    SELECT e.*, b.place AS exit_place, b.ts AS exit_ts,
           CASE WHEN way * (open - stop) <= 1e-9 THEN {price: open, reason: 'stop_loss'}
                WHEN way * (target - open) <= 1e-9 THEN {price: open, reason: 'take_profit'}
                WHEN way * (if(way = 1, low, high) - stop) <= 1e-9 THEN {price: stop, reason: 'stop_loss'}
                WHEN way * (target - if(way = 1, high, low)) <= 1e-9 THEN {price: target, reason: 'take_profit'}
                WHEN b.place = entry_place + 29 THEN {price: close, reason: 'holding_period'}
                WHEN b.place = total THEN {price: close, reason: 'end_of_data'} END AS exit
    FROM entries e JOIN bars b ON b.symbol = e.symbol AND b.place BETWEEN entry_place AND entry_place + 29
    WHERE exit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY b.place) = 1
),
walk AS (
    SELECT symbol, strategy, turn, true AS taken, exit_place AS held_until FROM outcomes WHERE turn = 1
    UNION ALL
    SELECT o.symbol, o.strategy, o.turn, entry_place > held_until AS free, if(free, exit_place, held_until)
    FROM walk w JOIN outcomes o ON o.symbol = w.symbol AND o.strategy = w.strategy AND o.turn = w.turn + 1
)
SELECT event_id, symbol, strategy, signal, entry_ts, entry_price, exit_ts, exit.price AS exit_price,
       exit.reason AS exit_reason,
       10000 / entry_price * (way * (exit_price - entry_price) - 0.0003 * (entry_price + exit_price)) AS pnl
FROM outcomes JOIN walk USING (symbol, strategy, turn)
WHERE taken
