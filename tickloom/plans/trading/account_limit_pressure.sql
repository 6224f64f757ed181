WITH orders AS (
    SELECT *, ts::DATE AS trade_date, if(signal = 'BUY', 1, -1) * floor(capital * order_fraction / price) AS bought
    FROM (SELECT *, unnest(list_distinct(symbols)) AS symbol FROM account_limits)
    JOIN (SELECT DISTINCT event_id, symbol, ts, signal, price FROM market_signals) USING (symbol)
    WHERE signal IN ('BUY', 'SELL') AND price > 0 AND capital * order_fraction / price >= 1
),
holdings AS (
    SELECT *, sum(bought) OVER holding AS after, after - bought AS held, lag(price, 1, 0) OVER holding AS last_price,
           (epoch_us(ts) - epoch_us(lag(ts) OVER holding)) / 1e6 AS pause
    FROM orders
    WINDOW holding AS (PARTITION BY account_id, trade_date, symbol ORDER BY ts, event_id)
),
books AS (
    SELECT *, count(*) OVER book AS orders, round(abs(after) * price, 6) AS position_value,
           round(sum(abs(after) * price - abs(held) * last_price) OVER book, 6) AS exposure,
           sum((after <> 0)::INT - (held <> 0)::INT) OVER book AS open_positions,
           round(sum(held * (last_price - price)) OVER book, 6) AS loss
    FROM holdings
    WINDOW book AS (PARTITION BY account_id, trade_date ORDER BY ts, event_id)
),
judged AS (
    SELECT *, pause < cooldown_seconds AS hasty, orders > max_daily_orders AS busy,
           position_value > max_position_value AS large, exposure > max_exposure AS exposed,
           open_positions > max_open_positions AS wide, loss > max_daily_loss AS losing
    FROM books
)
SELECT account_id, trade_date, count(*) AS order_count, max(position_value) AS peak_position_value,
       max(exposure) AS peak_exposure, max(open_positions)::BIGINT AS peak_open_positions, max(loss) AS peak_loss,
       concat_ws(',', if(bool_or(hasty), 'cooldown_seconds', NULL), if(bool_or(busy), 'max_daily_orders', NULL),
                 if(bool_or(large), 'max_position_value', NULL), if(bool_or(exposed), 'max_exposure', NULL),
                 if(bool_or(wide), 'max_open_positions', NULL), if(bool_or(losing), 'max_daily_loss', NULL))
           AS broken_limits,
       min(ts) FILTER (hasty OR busy OR large OR exposed OR wide OR losing) AS first_breach_at
FROM judged
GROUP BY account_id, trade_date
