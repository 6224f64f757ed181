SELECT * EXCLUDE (ingest_seq) FROM market_positions
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, ingest_seq DESC) = 1
