WITH fills AS (
    SELECT t.*, t.ts::DATE AS filled_on, coalesce(strategy, '') AS strategy
    FROM {{executions}} t LEFT JOIN {{current_orders}} USING (order_id)
),
equities AS (
    SELECT strategy, trade_date, count(*) FILTER (filled_on = trade_date) AS trade_count,
           sum(bought * (coalesce(m.price, f.price) - f.price) - fee) AS equity
    FROM (SELECT * FROM fills JOIN (SELECT DISTINCT filled_on AS trade_date FROM fills) ON filled_on <= trade_date) f
    ASOF LEFT JOIN {{market_prices}} m ON m.symbol = f.symbol AND m.ts < (trade_date + 1)::TIMESTAMPTZ
    GROUP BY 1, 2
)
SELECT *, equity - lag(equity, 1, 0) OVER so_far AS pnl, greatest(max(equity) OVER so_far, 0) - equity AS drawdown
FROM equities
WINDOW so_far AS (PARTITION BY strategy ORDER BY trade_date)
