SELECT trade_id, symbol, tick_ts, tick_price, 10000 * worse_by / tick_price AS slippage_bps,
    worse_by * quantity AS slippage_cost
FROM (
    SELECT t.*, p.ts >= t.ts - INTERVAL 120 SECOND AS recent, if(recent, p.ts, NULL) AS tick_ts,
           if(recent, p.price, NULL) AS tick_price, (t.price - tick_price) * if(side = 'BUY', 1, -1) AS worse_by
    FROM {{executions}} t ASOF LEFT JOIN {{market_prices}} p ON p.symbol = t.symbol AND p.ts <= t.ts
)
