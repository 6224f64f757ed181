SELECT order_id, status, o.quantity AS ordered_quantity, count(trade_id) AS trade_count,
       coalesce(sum(t.quantity), 0) AS filled_quantity,
       if(filled_quantity > 0, sum(t.quantity * price) / filled_quantity, NULL) AS average_price,
       coalesce(sum(commission), 0) AS commission,
       CASE WHEN status IS NULL THEN 'unknown_order'
            WHEN bool_or(t.symbol <> o.symbol OR t.side <> o.side) THEN 'mismatch'
            WHEN filled_quantity - o.quantity > 1e-9 THEN 'overfilled'
            WHEN status = 'FILLED' AND o.quantity - filled_quantity > 1e-9 THEN 'underfilled'
            ELSE 'ok' END AS finding
FROM {{current_orders}} o FULL JOIN (SELECT DISTINCT * FROM market_trades) t USING (order_id)
GROUP BY 1, 2, 3
