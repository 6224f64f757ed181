60000000::BIGINT * CASE bar_interval WHEN '5m' THEN 5 WHEN '15m' THEN 15 WHEN '30m' THEN 30
                                     WHEN '1h' THEN 60 WHEN '1d' THEN 1440 ELSE 1 END
