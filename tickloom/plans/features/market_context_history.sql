WITH bars AS (SELECT symbol, bar_interval, ts, context_return FROM {{indicators}})
SELECT b.symbol, b.bar_interval, b.ts, spy.context_return AS context_spy_return_1,
    qqq.context_return AS context_qqq_return_1
FROM bars b
ASOF LEFT JOIN (SELECT * FROM bars WHERE symbol = 'SPY') spy ON spy.bar_interval = b.bar_interval AND spy.ts <= b.ts
ASOF LEFT JOIN (SELECT * FROM bars WHERE symbol = 'QQQ') qqq ON qqq.bar_interval = b.bar_interval AND qqq.ts <= b.ts
