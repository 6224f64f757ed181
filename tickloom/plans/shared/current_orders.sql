SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, ingest_seq DESC) = 1
