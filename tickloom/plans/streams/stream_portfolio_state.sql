SELECT symbol, count(*) AS trade_count, sum(bought) AS net_quantity, sum(fee) AS commission,
       -sum(bought * price) - sum(fee) AS cash_flow, max(ts) AS last_trade_ts
FROM {{executions}}
GROUP BY symbol
