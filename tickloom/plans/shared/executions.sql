SELECT DISTINCT *, if(side = 'BUY', quantity, -quantity) AS bought, coalesce(commission, 0) AS fee
FROM market_trades
WHERE side IN ('BUY', 'SELL')
