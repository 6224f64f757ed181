SELECT *, symbol IN (SELECT symbol FROM fetched_bars) AS has_bars
FROM (SELECT request_id, generate_subscripts(symbols, 1)::INT AS ordinal, unnest(symbols) AS symbol, origin
    FROM {{requests}})
