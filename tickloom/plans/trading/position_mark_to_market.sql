SELECT p.symbol, quantity, coalesce(price, current_price) AS mark_price, coalesce(ts, updated_at) AS marked_at,
       quantity * mark_price AS market_value, quantity * (mark_price - average_entry_price) AS unrealized_pnl,
       abs(market_value) / nullif(sum(abs(market_value)) OVER (), 0) AS exposure_share
FROM {{current_positions}} p
LEFT JOIN (SELECT * FROM {{market_prices}} QUALIFY ts = max(ts) OVER (PARTITION BY symbol)) m ON m.symbol = p.symbol
    AND ts >= updated_at
WHERE quantity <> 0
