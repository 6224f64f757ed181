SELECT b.*, count(*) AS request_count
FROM {{official_bars}} b
JOIN (SELECT *, unnest(list_distinct(symbols)) AS symbol FROM {{requests}}) r
    ON r.symbol = b.symbol AND r.bar_interval = b.bar_interval AND ts >= range_start AND ts < range_end
GROUP BY ALL
